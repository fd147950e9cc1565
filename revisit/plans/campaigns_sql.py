"""DuckDB reference queries for the campaign jobs."""

LOOKALIKE_PROSPECTS_SQL = """
    WITH vectors AS (
        SELECT *, sqrt(list_dot_product(embedding, embedding)) AS norm FROM merchant_vectors WHERE norm > 0),
    lookalikes AS (
        SELECT a.merchant_id, b.merchant_id AS lookalike_id,
               list_dot_product(a.embedding, b.embedding) / (a.norm * b.norm) AS similarity
        FROM vectors a JOIN vectors b ON a.merchant_id != b.merchant_id
        QUALIFY row_number() OVER (PARTITION BY a.merchant_id ORDER BY similarity DESC, b.merchant_id) <= 10),
    buyers AS (
        SELECT merchant_id, user_id, count(DISTINCT lookalike_id)::INT AS lookalike_count, count(*) AS purchases,
               max(similarity) AS best_similarity
        FROM lookalikes JOIN user_log ON seller_id = lookalike_id AND action_type = 2
        GROUP BY ALL)
    SELECT merchant_id,
           (row_number() OVER (merchant ORDER BY lookalike_count DESC, purchases DESC, user_id))::INT AS list_rank,
           user_id, lookalike_count, purchases, best_similarity, count(*) OVER merchant AS prospect_count
    FROM buyers b
    WHERE NOT EXISTS (FROM user_log l WHERE l.user_id = b.user_id AND l.seller_id = b.merchant_id)
    WINDOW merchant AS (PARTITION BY merchant_id)
    QUALIFY list_rank <= 20"""
