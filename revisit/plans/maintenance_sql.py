"""DuckDB reference queries that fully recompute the results of the maintenance jobs."""

from revisit.plans.features_sql import clean_actions_sql, merchant_profiles_sql
from revisit.plans.inputs_sql import UPLOADS, integer, is_integer
from revisit.plans.sequences_sql import vocabulary_ids_sql

_ACTION = (
    "log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type"
)
LOG_MERGE_SQL = f"""
    SELECT DISTINCT ON (log_seq) *
    FROM (SELECT {_ACTION}, false AS from_feed FROM user_log UNION ALL SELECT {_ACTION}, true FROM log_feed)
    ORDER BY log_seq, from_feed"""
MERGED_LOG = clean_actions_sql(f"({LOG_MERGE_SQL})")

MERCHANT_FEATURES_REFRESH_SQL = f"""
    FROM ({merchant_profiles_sql(MERGED_LOG)})
    NATURAL JOIN (SELECT merchant_id, count(*) FILTER (from_feed) AS added_rows FROM ({MERGED_LOG}) GROUP BY ALL)"""

PROFILE_UPSERT_SQL = f"""
    WITH {UPLOADS},
    versions AS (
        SELECT {integer("user_id")} AS user_id, {integer("age_range")} AS age_range, {integer("gender")} AS gender,
               line_id
        FROM data_lines
        WHERE starts_with(file_name, 'user_info/') AND len(fields) = len(header) AND {is_integer("user_id", False)}
              AND {is_integer("age_range", True)} AND {is_integer("gender", True)}
        UNION ALL SELECT user_id, age_range, gender, NULL FROM user_info),
    latest AS (SELECT DISTINCT ON (user_id) * FROM versions ORDER BY user_id, line_id DESC NULLS LAST)
    SELECT n.user_id, n.age_range, n.gender,
           CASE WHEN o.user_id IS NULL THEN 'inserted'
                WHEN n.age_range IS DISTINCT FROM o.age_range OR n.gender IS DISTINCT FROM o.gender THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM latest n LEFT JOIN user_info o ON o.user_id = n.user_id"""

VOCABULARY_EXTEND_SQL = f"""
    WITH ids AS (
        SELECT vocabulary, raw_id, bool_and(delivered) AS is_new, min(log_seq) AS first_seen
        FROM (SELECT *, false AS delivered FROM ({vocabulary_ids_sql("user_log")})
              UNION ALL SELECT *, true FROM ({vocabulary_ids_sql("log_feed")}))
        GROUP BY vocabulary, raw_id)
    SELECT vocabulary, raw_id,
           (row_number() OVER (PARTITION BY vocabulary ORDER BY is_new, if(is_new, first_seen, raw_id))
               - (vocabulary != 'merchant')::INT)::INT AS code,
           is_new
    FROM ids"""
