"""DuckDB reference queries for the reporting jobs."""

from revisit.plans.features_sql import (
    CLEAN_LOG,
    FEATURE_MATRIX_SQL,
    FEATURE_NAMES,
    unpivot_sql,
    join_profiles_sql,
)

FEATURE_SUMMARY_SQL = f"""
    SELECT origin, feature, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_count,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           CASE WHEN count(DISTINCT value) > 1 THEN stddev_pop(value) ELSE 0 END AS deviation,
           CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) > 1 THEN corr(value, label) END
               AS label_correlation
    FROM ({unpivot_sql(FEATURE_MATRIX_SQL, FEATURE_NAMES)}) GROUP BY origin, feature"""

LABEL_RATES_BY_PROFILE_SQL = f"""
    SELECT coalesce(age_range::VARCHAR, 'all') AS age_group, coalesce(gender::VARCHAR, 'all') AS gender_group,
           count(*) AS pair_rows, count(DISTINCT user_id) AS user_count, count(*) FILTER (label = 1) AS positives,
           avg(label) AS label_rate
    FROM ({join_profiles_sql("FROM train_pairs")}) GROUP BY CUBE (age_range, gender) HAVING count(*) > 0"""

MERCHANT_AUDIENCE_SQL = f"""
    SELECT seller_id AS merchant_id, age_range, gender, count(*) AS row_count, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (action_type = 2) AS buyers, visitors / min(reach) AS visitor_share
    FROM ({join_profiles_sql("FROM user_log")})
    JOIN (SELECT seller_id, count(DISTINCT user_id) AS reach FROM user_log GROUP BY seller_id) USING (seller_id)
    GROUP BY seller_id, age_range, gender"""

MERCHANT_RETURN_RATES_SQL = f"""
    WITH visits AS (
        SELECT merchant_id, count(*) FILTER (action_type = 2) AS purchases,
               count(DISTINCT action_day) FILTER (action_type = 2) AS purchase_days
        FROM ({CLEAN_LOG}) GROUP BY merchant_id, user_id)
    SELECT merchant_id, count(*) AS visitors, count(*) FILTER (purchases > 0) AS buyers,
           count(*) FILTER (purchase_days > 1) AS returning_buyers, buyers / visitors AS buy_rate,
           coalesce(returning_buyers / nullif(buyers, 0), 0) AS return_rate
    FROM visits GROUP BY merchant_id"""

MERCHANT_MONTHLY_PIVOT_SQL = f"""
    WITH months AS (
        SELECT merchant_id, coalesce(month(action_day), 0)::INT AS month_no, count(*) AS row_count,
               {", ".join(f"(sum(1) FILTER (action_type = {n}))::BIGINT AS action_{n}" for n in range(4))},
               (sum(1) FILTER (coalesce(action_type, -1) NOT BETWEEN 0 AND 3))::BIGINT AS action_other
        FROM ({CLEAN_LOG}) GROUP BY merchant_id, month_no)
    SELECT m.*, CASE WHEN m.month_no > 1 THEN m.row_count - coalesce(earlier.row_count, 0) END AS row_change
    FROM months m
    LEFT JOIN months earlier ON earlier.merchant_id = m.merchant_id AND earlier.month_no = m.month_no - 1"""
