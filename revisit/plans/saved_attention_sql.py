"""DuckDB reference queries for the jobs that use the saved attention network."""

from revisit.plans.features_sql import CANDIDATES
from revisit.plans.sequences_sql import NUMBERED_LOG


def _embedding_lookup_sql(query: str) -> str:
    """Build SQL that adds ``vector``, the concatenated ``merchant_id`` and ``action_type`` embeddings, to ``query``."""
    action_embeddings = (
        "(SELECT kernel FROM network_layers WHERE layer_name = 'action_embedding')"
    )
    return f"""
    SELECT r.*, embedding IS NOT NULL AS has_vector,
           list_resize(coalesce(embedding, []), 8, 0)
               || if(action_type BETWEEN 0 AND 3, {action_embeddings}[action_type + 2], [0, 0, 0, 0]) AS vector
    FROM ({query}) r LEFT JOIN merchant_vectors USING (merchant_id)"""


def _forward_pass_sql(query: str, *layers: str) -> str:
    """Build SQL that passes the list column ``x`` through dense layers, with ReLU after all but the last."""
    for layer in layers:
        units_sql = f"""(
            SELECT [{{'weights': [inputs[j] FOR inputs IN kernel], 'bias': bias[j]}} FOR j IN range(1, len(bias) + 1)]
            FROM network_layers WHERE layer_name = '{layer}')"""
        output_expr = "list_dot_product(x, unit.weights) + unit.bias"
        output_expr = (
            output_expr if layer == layers[-1] else f"greatest({output_expr}, 0)"
        )
        query = f"""SELECT * EXCLUDE (units) REPLACE ([{output_expr} FOR unit IN units] AS x)
                   FROM (SELECT *, {units_sql} AS units FROM ({query}))"""
    return query


_ENTRIES = (
    f"SELECT *, seller_id AS merchant_id FROM ({NUMBERED_LOG}) WHERE entry_no <= 500"
)
EMBEDDING_LOOKUP_SQL = f"""
    SELECT user_id, entry_no::INT AS entry_no, merchant_id, has_vector, vector AS embedding
    FROM ({_embedding_lookup_sql(_ENTRIES)})"""

_POOLED_COLUMNS = [f"p{dim}" for dim in range(1, 13)]


def _attention_pooling_sql(pairs_sql: str) -> str:
    """Build SQL that adds the candidate vector ``q``, ``history_length`` and the pooled history to each pair."""
    attention_inputs_sql = f"""
        SELECT c.* EXCLUDE (action_type, has_vector, vector), vector AS q, embedding AS k,
               q || k || [q[i] - k[i] FOR i IN range(1, 13)] || [q[i] * k[i] FOR i IN range(1, 13)] AS x
        FROM ({_embedding_lookup_sql(f"SELECT *, 2 AS action_type FROM ({pairs_sql})")}) c
        LEFT JOIN ({EMBEDDING_LOOKUP_SQL}) USING (user_id)"""
    sum_exprs = ", ".join(
        f"coalesce(sum(x[1] * k[{i}]), 0) AS {name}"
        for i, name in enumerate(_POOLED_COLUMNS, 1)
    )
    return f"""
    SELECT * EXCLUDE (k, x), count(k)::INT AS history_length, {sum_exprs}
    FROM ({_forward_pass_sql(attention_inputs_sql, "att_hidden", "att_out")}) GROUP BY ALL"""


ATTENTION_POOL_SQL = (
    f"SELECT * EXCLUDE (label, q) FROM ({_attention_pooling_sql(CANDIDATES)})"
)

_HEAD_INPUTS = f"""
    SELECT *, [{", ".join(_POOLED_COLUMNS)}] || q AS x
    FROM ({_attention_pooling_sql("SELECT row_id, user_id, merchant_id FROM test_pairs")})"""
SAVED_ATTENTION_SCORES_SQL = f"""
    SELECT row_id, user_id, merchant_id, 1 / (1 + exp(-x[1])) AS prob
    FROM ({_forward_pass_sql(_HEAD_INPUTS, "dense_1", "dense_2", "dense_out")})"""
