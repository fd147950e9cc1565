"""DuckDB reference queries for the input jobs."""

from revisit.plans.features_sql import CANDIDATES, CLEAN_LOG

LOG_CLEAN_SQL = f"""
    SELECT log_seq, user_id, item_id, cat_id, merchant_id, brand_id, action_time,
           CASE WHEN action_time IS NOT NULL THEN 'ok' WHEN time_stamp IS NULL THEN 'missing' ELSE 'malformed' END
               AS time_status,
           action_type
    FROM ({CLEAN_LOG})"""

_SAME_PAIR = "other.user_id = r.user_id AND other.merchant_id = r.merchant_id"
_UNLOGGED_USER = "user_id NOT IN (SELECT user_id FROM log)"
_CHECKS = {
    "time_null": ("log", "time_stamp IS NULL"),
    "time_malformed": ("log", "time_stamp IS NOT NULL AND action_time IS NULL"),
    "brand_null": ("user_log", "brand_id IS NULL"),
    "action_invalid": ("log", "coalesce(action_type, -1) NOT BETWEEN 0 AND 3"),
    "log_repeated": (
        "user_log",
        "row_number() OVER (PARTITION BY user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type) > 1",
    ),
    "profile_code_invalid": (
        "user_info",
        "age_range NOT BETWEEN 0 AND 8 OR gender NOT BETWEEN 0 AND 2",
    ),
    "profile_unlogged": ("user_info", _UNLOGGED_USER),
    "user_unlogged": ("pairs", _UNLOGGED_USER),
    "merchant_unlogged": ("pairs", "merchant_id NOT IN (SELECT merchant_id FROM log)"),
    "pair_unlogged": ("pairs", f"NOT EXISTS (FROM log other WHERE {_SAME_PAIR})"),
    "profile_missing": ("pairs", "user_id NOT IN (SELECT user_id FROM user_info)"),
    "pair_repeated": (
        "pairs",
        "row_number() OVER (PARTITION BY user_id, merchant_id) > 1",
    ),
    "label_conflict": (
        "train_pairs",
        f"EXISTS (FROM train_pairs other WHERE {_SAME_PAIR} AND other.label != r.label)",
    ),
    "test_in_train": (
        "test_pairs",
        f"EXISTS (FROM train_pairs other WHERE {_SAME_PAIR})",
    ),
}
INPUT_VALIDATION_SQL = f"WITH log AS ({CLEAN_LOG}), pairs AS ({CANDIDATES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS bad_rows
    FROM (SELECT {condition} AS fails FROM {table} r)"""
    for name, (table, condition) in _CHECKS.items()
)

PACKED_ACTIVITY_UNPACK_SQL = """
    WITH pieces AS (
        SELECT row_id, generate_subscripts(entries, 1)::INT AS entry_no, user_id, merchant_id,
               split(unnest(entries), ':') AS f
        FROM (SELECT *, split(activity_log, '#') AS entries FROM aux_labels WHERE activity_log != '')),
    checked AS (
        SELECT *, len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]{1,18}') AND regexp_full_match(f[2], '-?[0-9]{1,18}')
                  AND regexp_full_match(f[3], '|-?[0-9]{1,18}') AND regexp_full_match(f[5], '|-?[0-9]{1,9}')
                  AS is_valid,
               CASE WHEN is_valid THEN f END AS v
        FROM pieces)
    SELECT row_id, entry_no, user_id, merchant_id, is_valid, v[1]::BIGINT AS item_id, v[2]::BIGINT AS cat_id,
           nullif(v[3], '')::BIGINT AS brand_id, nullif(v[4], '') AS time_stamp, nullif(v[5], '')::INT AS action_type
    FROM checked"""

EXPORT_RECONCILIATION_SQL = f"""
    WITH pieces AS (
        SELECT *, row_number() OVER (PARTITION BY row_id, item_id, cat_id, brand_id, time_stamp, action_type) AS copy
        FROM ({PACKED_ACTIVITY_UNPACK_SQL})),
    actions AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, seller_id, item_id, cat_id, brand_id, nullif(time_stamp, ''), action_type) AS copy
        FROM user_log),
    matches AS (
        SELECT row_id FROM pieces p JOIN actions a USING (user_id, item_id, cat_id, copy)
        WHERE merchant_id = seller_id AND p.brand_id IS NOT DISTINCT FROM a.brand_id
          AND p.time_stamp IS NOT DISTINCT FROM nullif(a.time_stamp, '')
          AND p.action_type IS NOT DISTINCT FROM a.action_type),
    pairs AS ({CANDIDATES})
    SELECT row_id, r.user_id, merchant_id,
           (SELECT count(*) FROM pieces p WHERE p.row_id = r.row_id AND is_valid) AS packed_rows,
           (SELECT count(*) FROM pieces p WHERE p.row_id = r.row_id AND NOT is_valid) AS invalid_pieces,
           (SELECT count(*) FROM user_log l WHERE l.user_id = r.user_id AND seller_id = r.merchant_id) AS log_rows,
           (SELECT count(*) FROM matches m WHERE m.row_id = r.row_id) AS matched_rows,
           CASE WHEN r.label = -1 THEN NOT EXISTS (FROM pairs other WHERE {_SAME_PAIR})
                ELSE EXISTS (FROM pairs other WHERE {_SAME_PAIR} AND other.label IS NOT DISTINCT FROM r.label)
           END AS label_agrees,
           coalesce(r.age_range, 0) = coalesce(u.age_range, 0) AND coalesce(r.gender, 2) = coalesce(u.gender, 2)
               AS profile_agrees
    FROM aux_labels r LEFT JOIN user_info u ON u.user_id = r.user_id"""

# CTEs that extract each uploaded file's header and join it to that file's data lines.
UPLOADS = """
    lines AS (
        SELECT file_name, line_id, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
               rtrim(if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text), chr(13)) AS content,
               split(replace(content, '"', ''), ',') AS fields
        FROM csv_lines),
    headers AS (
        SELECT file_name, split_part(file_name, '/', 1) AS dataset, fields AS header FROM lines WHERE is_header),
    data_lines AS (FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND content != '')"""


def field(name: str) -> str:
    """Return a SQL expression for the raw text of field ``name``, which is null if the header lacks it."""
    return f"fields[list_position(header, '{name}')]"


def is_integer(name: str, allow_empty: bool) -> str:
    """Return a SQL predicate that checks whether field ``name`` can be parsed as an integer."""
    max_digits = 18 if name.endswith("_id") else 9
    return f"regexp_full_match({field(name)}, '-?[0-9]{{1,{max_digits}}}([.][0-9]+)?{'|' if allow_empty else ''}')"


def integer(name: str) -> str:
    """Return a SQL expression that casts field ``name`` to an integer, truncating any fractional part."""
    return f"TRY_CAST(split_part({field(name)}, '.', 1) AS {'BIGINT' if name.endswith('_id') else 'INT'})"


CSV_TYPE_INFERENCE_SQL = f"""
    WITH {UPLOADS},
    names AS (
        SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers),
    cells AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS value
        FROM data_lines WHERE len(fields) = len(header))
    SELECT file_name, column_no, column_name,
           CASE WHEN column_name = 'time_stamp' THEN 'text'
                WHEN count(*) FILTER (value != '') = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '|-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '|-?[0-9]+([.][0-9]+)?')) THEN 'float'
                ELSE 'text' END AS inferred_type,
           count(*) FILTER (value != '') AS filled_values, count(*) FILTER (value = '') AS empty_values
    FROM names LEFT JOIN cells USING (file_name, column_no) GROUP BY file_name, column_no, column_name"""
