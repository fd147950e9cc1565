"""DuckDB reference queries for the saved tree ensemble jobs. Trees are traversed with a recursive CTE."""

from revisit.plans.evaluation_sql import AUC_FROM_RANKS, SPLIT_TAIL_SQL, mid_rank_sql
from revisit.plans.features_sql import FEATURE_NAMES, feature_matrix_sql

_INPUTS = ["user_id", "merchant_id", *FEATURE_NAMES]
_NODES = """
    SELECT tree_no, generate_subscripts(nodes, 1)::INT - 1 AS node_no, unnest(nodes, recursive := true),
           (rank() OVER (ORDER BY tree_no))::INT AS round_no
    FROM tree_model"""


def _visited_nodes_sql(pairs_sql: str) -> str:
    """Build SQL that returns one row per distinct pair and node on its decision paths."""
    feature_value = (
        "CASE feature "
        + " ".join(f"WHEN '{name}' THEN m.{name}" for name in _INPUTS)
        + " END"
    )
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({_NODES}),
    matrix AS MATERIALIZED ({feature_matrix_sql(f"SELECT DISTINCT user_id, merchant_id FROM ({pairs_sql})")}),
    visits AS (
        SELECT user_id, merchant_id, unnest((SELECT list(tree_no) FROM tree_model)) AS tree_no, 0 AS node_no,
               NULL::INT AS parent_no
        FROM matrix
        UNION ALL
        SELECT user_id, merchant_id, tree_no, if({feature_value} < threshold, below, not_below), node_no
        FROM visits JOIN nodes USING (tree_no, node_no) JOIN matrix m USING (user_id, merchant_id)
        WHERE feature IS NOT NULL)
    FROM visits JOIN nodes USING (tree_no, node_no)"""


def score_pairs_sql(pairs_sql: str, round_filter: str = "true") -> str:
    """Build SQL that adds ``margin`` and ``prob`` to each pair, using the saved trees that match ``round_filter``."""
    return f"""
    SELECT p.*, coalesce(leaves, 0) AS margin, 1 / (1 + exp(-margin)) AS prob
    FROM ({pairs_sql}) p
    LEFT JOIN (SELECT user_id, merchant_id, sum(leaf) AS leaves FROM ({_visited_nodes_sql(pairs_sql)}) WHERE {round_filter}
               GROUP BY user_id, merchant_id) USING (user_id, merchant_id)"""


_TEST_PAIRS = "SELECT row_id, user_id, merchant_id FROM test_pairs"
SAVED_TREE_SUBMISSION_SQL = score_pairs_sql(_TEST_PAIRS)

_RUNNING_SCORES = f"""
    SELECT round_no, subset, label, sum(leaf) OVER (PARTITION BY row_id ORDER BY round_no) AS score
    FROM ({SPLIT_TAIL_SQL}) JOIN ({_visited_nodes_sql("FROM train_pairs")}) USING (user_id, merchant_id)
    WHERE feature IS NULL"""
SAVED_TREE_AUC_CURVE_SQL = f"""
    SELECT round_no, subset, count(*) AS row_count, count(*) FILTER (label = 1) AS positives, {AUC_FROM_RANKS} AS auc
    FROM ({mid_rank_sql(_RUNNING_SCORES, "score", "round_no, subset")}) GROUP BY round_no, subset"""

SAVED_TREE_EARLY_STOP_SQL = f"""
    WITH curve AS (
        SELECT round_no, coalesce(auc, 0.5) AS auc
        FROM (SELECT DISTINCT round_no FROM ({_NODES}))
        LEFT JOIN (FROM ({SAVED_TREE_AUC_CURVE_SQL}) WHERE subset = 'valid') USING (round_no)),
    progress AS (SELECT round_no, arg_max(round_no, (auc, -round_no)) OVER (ORDER BY round_no) AS best FROM curve),
    ending AS MATERIALIZED (
        FROM progress WHERE round_no = best + 10 OR round_no = (SELECT count(*) FROM curve) ORDER BY round_no LIMIT 1)
    SELECT row_id, user_id, merchant_id, (SELECT best FROM ending) AS best_round,
           (SELECT round_no FROM ending) AS stop_round, prob
    FROM ({score_pairs_sql(_TEST_PAIRS, "round_no <= (SELECT best FROM ending)")})"""

SAVED_TREE_CONTRIBUTIONS_SQL = f"""
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT n.*, coalesce(reaching, 0) AS reaching
        FROM ({_NODES}) n
        LEFT JOIN (SELECT tree_no, node_no, count(*) AS reaching
                   FROM train_pairs JOIN ({_visited_nodes_sql("FROM train_pairs")}) USING (user_id, merchant_id)
                   GROUP BY tree_no, node_no) USING (tree_no, node_no)),
    descents AS (
        SELECT tree_no, node_no AS top_no, node_no, 1::DOUBLE AS weight FROM counted
        UNION ALL
        SELECT d.tree_no, top_no, child.node_no, weight * if(split.reaching = 0, 0.5, child.reaching / split.reaching)
        FROM descents d JOIN counted split USING (tree_no, node_no)
        JOIN counted child ON child.tree_no = d.tree_no AND child.node_no IN (split.below, split.not_below)),
    expected AS (
        SELECT tree_no, top_no AS node_no, sum(weight * leaf) AS value
        FROM descents JOIN counted USING (tree_no, node_no) GROUP BY tree_no, top_no),
    totals AS (
        SELECT user_id, merchant_id, split.feature, sum(entered.value - own.value) AS contribution
        FROM ({_visited_nodes_sql(_TEST_PAIRS)}) v
        JOIN expected entered USING (tree_no, node_no)
        JOIN expected own ON own.tree_no = v.tree_no AND own.node_no = parent_no
        JOIN counted split ON split.tree_no = v.tree_no AND split.node_no = parent_no
        GROUP BY user_id, merchant_id, split.feature)
    SELECT row_id,
           (row_number() OVER (PARTITION BY row_id ORDER BY round(abs(contribution), 12) DESC, feature))::INT
               AS reason_no,
           user_id, merchant_id, feature, contribution
    FROM test_pairs JOIN totals USING (user_id, merchant_id) QUALIFY reason_no <= 3"""

AUC_BY_MERCHANT_SQL = f"""
    SELECT merchant_id, count(*) AS row_count, count(*) FILTER (label = 1) AS positives, avg(prob) AS mean_prob,
           {AUC_FROM_RANKS} AS auc
    FROM ({mid_rank_sql(score_pairs_sql("FROM train_pairs"), "margin", "merchant_id")}) GROUP BY merchant_id"""

SCORE_DECILES_SQL = f"""
    WITH placed AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY margin DESC, row_id) - 1) // count(*) OVER () + 1 AS tenth
        FROM ({score_pairs_sql("FROM train_pairs")}))
    SELECT tenth::INT AS decile, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
           avg(prob) AS mean_prob, avg(label) AS label_rate,
           avg(label) / (SELECT nullif(avg(label), 0) FROM train_pairs) AS lift,
           sum(sum(label)) OVER (ORDER BY tenth) / (SELECT nullif(sum(label), 0) FROM train_pairs) AS captured_share
    FROM placed GROUP BY tenth"""

TOP_CANDIDATES_PER_MERCHANT_SQL = f"""
    SELECT merchant_id, (row_number() OVER (PARTITION BY merchant_id ORDER BY margin DESC, user_id))::INT AS list_rank,
           user_id, prob, count(*) OVER (PARTITION BY merchant_id) AS candidate_count
    FROM ({score_pairs_sql("SELECT DISTINCT user_id, merchant_id FROM test_pairs")}) QUALIFY list_rank <= 20"""
