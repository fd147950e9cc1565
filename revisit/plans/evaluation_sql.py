"""DuckDB reference queries for the evaluation jobs."""

SPLIT_TAIL_SQL = """
    SELECT row_id, user_id, merchant_id, label, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
           CASE WHEN row_no < 4 * count(*) OVER () // 5 THEN 'train' ELSE 'valid' END AS subset
    FROM train_pairs"""

_FROM_VALID_SAMPLES = "FROM item_samples WHERE NOT isnan(pay_score)"
_SKIPPED_ROWS = "(SELECT count(*) FROM item_samples) - count(*) AS skipped_rows"

# The Mann-Whitney form of AUC. Requires the label and mid_rank columns.
AUC_FROM_RANKS = """(sum(mid_rank) FILTER (label = 1) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def mid_rank_sql(source_query: str, score_col: str, partition_by: str = "true") -> str:
    """Build a query that adds ``mid_rank``, each score's rank within its partition, using the average rank for ties."""
    return f"""
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col})
              + (count(*) OVER (PARTITION BY {partition_by}, {score_col}) - 1) / 2 AS mid_rank
    FROM ({source_query})"""


ROC_AUC_SQL = f"""
    SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, {_SKIPPED_ROWS},
           {AUC_FROM_RANKS} AS auc
    FROM ({mid_rank_sql(_FROM_VALID_SAMPLES, "pay_score")})"""

LOG_LOSS_SQL = f"""
    WITH clipped AS (
        SELECT label, pay_score, least(greatest(pay_score, 1e-7), 1 - 1e-7) AS p,
               least(greatest(avg(label) OVER (), 1e-7), 1 - 1e-7) AS base
        {_FROM_VALID_SAMPLES})
    SELECT count(*) AS used_rows, {_SKIPPED_ROWS}, count(*) FILTER (p != pay_score) AS clipped_rows,
           avg(-ln(if(label = 1, p, 1 - p))) AS loss, avg(-ln(if(label = 1, base, 1 - base))) AS baseline_loss
    FROM clipped"""

THRESHOLD_REPORT_SQL = f"""
    WITH steps AS (
        SELECT DISTINCT dense_rank() OVER downwards AS step_no, pay_score AS threshold,
               (sum(label) OVER downwards)::BIGINT AS true_positives,
               (sum(1 - label) OVER downwards)::BIGINT AS false_positives,
               (sum(label) OVER ())::BIGINT - true_positives AS false_negatives,
               (sum(1 - label) OVER ())::BIGINT - false_positives AS true_negatives
        {_FROM_VALID_SAMPLES} WINDOW downwards AS (ORDER BY pay_score DESC))
    SELECT *, true_positives / (true_positives + false_positives) AS precision_rate,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
           false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate
    FROM steps"""
