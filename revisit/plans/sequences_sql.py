"""DuckDB reference queries for the encoding and history jobs."""

from revisit.plans.features_sql import (
    CANDIDATES,
    CLEAN_LOG,
    FEATURE_MATRIX_SQL,
    FEATURE_NAMES,
    unpivot_sql,
)

ACTION_CODE = "CASE WHEN action_type BETWEEN 0 AND 3 THEN action_type + 1 END"
NUMBERED_LOG = "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_seq) AS entry_no FROM user_log"

_USER_CODES = "SELECT user_id, (rank() OVER (ORDER BY user_id) - 1)::INT AS user_code FROM user_log GROUP BY user_id"
_MERCHANT_CODES = """
    SELECT seller_id AS merchant_id, (rank() OVER (ORDER BY seller_id))::INT AS merchant_code
    FROM user_log GROUP BY seller_id"""
_JOIN_CODES = f"LEFT JOIN ({_USER_CODES}) USING (user_id) LEFT JOIN ({_MERCHANT_CODES}) USING (merchant_id)"


def vocabulary_ids_sql(table: str) -> str:
    """Build SQL that unpivots the id columns of ``table`` into one row per action and vocabulary."""
    return f"""
    SELECT unnest(['user', 'item', 'category', 'brand', 'merchant']) AS vocabulary,
           unnest([user_id, item_id, cat_id, coalesce(brand_id, 0), seller_id]) AS raw_id, log_seq
    FROM {table}"""


ID_VOCABULARIES_SQL = f"""
    SELECT vocabulary, (rank() OVER (PARTITION BY vocabulary ORDER BY raw_id) - (vocabulary != 'merchant')::INT)::INT
               AS code,
           raw_id
    FROM ({vocabulary_ids_sql("user_log")}) GROUP BY vocabulary, raw_id
    UNION ALL SELECT 'merchant', 0, 0"""

LOG_ENCODED_SQL = f"""
    SELECT log_seq, (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_code,
           (dense_rank() OVER (ORDER BY item_id) - 1)::INT AS item_code,
           (dense_rank() OVER (ORDER BY cat_id) - 1)::INT AS cat_code,
           (dense_rank() OVER (ORDER BY seller_id))::INT AS merchant_code,
           (dense_rank() OVER (ORDER BY coalesce(brand_id, 0)) - 1)::INT AS brand_code,
           time_stamp, {ACTION_CODE} AS action_code
    FROM user_log"""

CANDIDATES_ENCODED_SQL = f"""
    SELECT *, user_code IS NULL OR (origin != 'profile' AND merchant_code IS NULL) AS has_unknown
    FROM (SELECT origin, row_id AS row_key, user_id, merchant_id FROM ({CANDIDATES})
          UNION ALL SELECT 'profile', user_id, user_id, NULL FROM user_info)
    {_JOIN_CODES}"""

USER_HISTORIES_SQL = f"""
    SELECT user_id, count(*) AS total_rows, least(count(*), 500)::INT AS kept_rows,
           list_resize(list(merchant_code ORDER BY log_seq), 500, 0) AS hist_merchant_id,
           list_resize(list({ACTION_CODE} ORDER BY log_seq), 500, 0) AS hist_action_type
    FROM user_log JOIN ({_MERCHANT_CODES}) ON merchant_id = seller_id GROUP BY user_id"""

RECENT_ITEM_HISTORIES_SQL = f"""
    SELECT user_id, least(count(*), 500)::INT AS kept_rows, max(action_day) AS last_day,
           list_resize(list(item_id ORDER BY action_day, log_seq)[-kept_rows:], 500, 0) AS hist_item_id,
           list_resize(list(cat_id ORDER BY action_day, log_seq)[-kept_rows:], 500, 0) AS hist_cate_id
    FROM ({CLEAN_LOG}) WHERE action_day IS NOT NULL GROUP BY user_id"""

HISTORY_COVERAGE_SQL = f"""
    WITH users AS (SELECT count(*) AS n FROM user_log GROUP BY user_id),
    first_visits AS (
        SELECT min(entry_no) AS entry_no
        FROM ({CANDIDATES}) c JOIN ({NUMBERED_LOG}) l ON l.user_id = c.user_id AND seller_id = merchant_id
        GROUP BY origin, row_id)
""" + " UNION ALL ".join(
    f"""
    SELECT {length} AS max_length, count(*) AS user_count, count(*) FILTER (n > {length}) AS cut_users,
           coalesce(sum(n - least(n, {length})), 0)::BIGINT AS lost_rows,
           1 - avg(least(n, {length})) / {length} AS padding_share,
           (SELECT count(*) FROM first_visits WHERE entry_no > {length}) AS blind_candidates
    FROM users""" for length in (50, 100, 200, 500, 1000)
)

_ENCODED_MATRIX = (
    f"SELECT *, 3 AS action_type FROM ({FEATURE_MATRIX_SQL}) {_JOIN_CODES}"
)
SEQUENCE_MATRIX_SQL = f"""
    SELECT m.*, list_resize(coalesce(hist_merchant_id, []), 500, 0) AS hist_merchant_id,
           list_resize(coalesce(hist_action_type, []), 500, 0) AS hist_action_type
    FROM ({_ENCODED_MATRIX}) m LEFT JOIN ({USER_HISTORIES_SQL}) USING (user_id)"""

FEATURE_SPEC_SQL = f"""
    WITH inputs AS (
        SELECT unnest({FEATURE_NAMES}) AS feature, 'dense' AS kind, NULL AS embedding_table
        UNION ALL VALUES ('user_code', 'sparse', 'user_code'), ('merchant_code', 'sparse', 'merchant_code'),
            ('action_type', 'sparse', 'action_type'), ('hist_merchant_id', 'sequence', 'merchant_code'),
            ('hist_action_type', 'sequence', 'action_type')),
    counts AS (
        SELECT feature, count(DISTINCT value) AS n
        FROM ({unpivot_sql(_ENCODED_MATRIX, [*FEATURE_NAMES, "user_code", "merchant_code", "action_type"])})
        WHERE origin = 'train' GROUP BY feature)
    SELECT i.feature, kind, CASE WHEN kind != 'sequence' THEN coalesce(own.n, 0) END AS distinct_values,
           CASE embedding_table WHEN 'user_code' THEN (SELECT count(DISTINCT user_id) FROM user_log)
                WHEN 'merchant_code' THEN (SELECT count(DISTINCT seller_id) + 1 FROM user_log)
                WHEN 'action_type' THEN 5 END AS vocabulary_size,
           CASE WHEN shared.n > 10000 THEN 10 WHEN shared.n > 1000 THEN 8 WHEN kind != 'dense' THEN 4 END
               AS embedding_dim,
           embedding_table, CASE WHEN kind = 'sequence' THEN 500 END AS max_length,
           i.feature IN ('merchant_code', 'action_type') AS is_attention_key
    FROM inputs i
    LEFT JOIN counts own ON own.feature = i.feature
    LEFT JOIN counts shared ON shared.feature = embedding_table"""

MODEL_INPUTS_SQL = """
    WITH arranged AS (
        SELECT sample_id, label, [user_code, coalesce(gender, 2), item_id, cate_id] AS sparse_inputs,
               [if(isfinite(pay_score), pay_score, 0)] AS dense_inputs,
               [coalesce(hist_item_id[i], 0) FOR i IN [1, 2, 3, 4]] AS items,
               [coalesce(hist_cate_id[i], 0) FOR i IN [1, 2, 3, 4]] AS cats,
               coalesce(len(hist_item_id), 0) != coalesce(len(hist_cate_id), 0) AS uneven
        FROM item_samples)
    SELECT sample_id, label, sparse_inputs, dense_inputs, items AS hist_item_id, cats AS hist_cate_id,
           len([i FOR i IN [1, 2, 3, 4] IF items[i] != 0 AND cats[i] != 0])::INT AS live_positions,
           CASE WHEN list_min(sparse_inputs || items || cats) < 0 THEN 'negative_code'
                WHEN sparse_inputs[3] = 0 OR sparse_inputs[4] = 0 THEN 'masked_candidate'
                WHEN uneven THEN 'length_mismatch'
                WHEN [code = 0 FOR code IN items] != [code = 0 FOR code IN cats] THEN 'mask_mismatch' END AS problem
    FROM arranged"""
