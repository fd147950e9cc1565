"""DuckDB reference queries for the feature jobs."""

_PADDED_TIME_STAMP = "CASE WHEN regexp_full_match(time_stamp, '[0-9]{3,4}') THEN lpad(time_stamp, 4, '0') END"


def clean_actions_sql(source: str) -> str:
    """Return SQL that renames ``seller_id``, fills null brands and parses the timestamp as both a time and a date."""
    return f"""
    SELECT * EXCLUDE (seller_id, brand_id, digits), seller_id AS merchant_id, coalesce(brand_id, 0) AS brand_id,
           CASE WHEN digits[1:2] < '24' THEN try_strptime('19000101' || digits, '%Y%m%d%H%M') END AS action_time,
           try_strptime('2025' || digits, '%Y%m%d')::DATE AS action_day
    FROM (SELECT *, {_PADDED_TIME_STAMP} AS digits FROM {source})"""


def action_counts_sql(*aliases: str) -> str:
    """Return SELECT expressions that count action types 0 to 3."""
    aliases = aliases or tuple(f"action_{action}" for action in range(4))
    return ", ".join(
        f"count(*) FILTER (action_type = {action}) AS {alias}"
        for action, alias in enumerate(aliases)
    )


def user_profiles_sql(log_sql: str, time_column: str = "action_time") -> str:
    """Return SQL that computes user features from a cleaned log."""
    return f"""
    SELECT user_id, count(*) AS u1, count(DISTINCT item_id) AS u2, count(DISTINCT cat_id) AS u3,
           count(DISTINCT merchant_id) AS u4, count(DISTINCT brand_id) AS u5,
           coalesce(epoch(max({time_column}) - min({time_column})) / 3600, 0) AS u6,
           {action_counts_sql("u7", "u8", "u9", "u10")}, coalesce(u9 / nullif(u7, 0), 0) AS r1
    FROM ({log_sql}) GROUP BY user_id"""


def merchant_profiles_sql(log_sql: str) -> str:
    """Return SQL that computes merchant features from a cleaned log."""
    return f"""
    SELECT merchant_id, count(*) AS m1, count(DISTINCT user_id) AS m2, count(DISTINCT item_id) AS m3,
           count(DISTINCT cat_id) AS m4, count(DISTINCT brand_id) AS m5,
           {action_counts_sql("m6", "m7", "m8", "m9")}, coalesce(m8 / nullif(m6, 0), 0) AS r2
    FROM ({log_sql}) GROUP BY merchant_id"""


def pair_profiles_sql(log_sql: str) -> str:
    """Return SQL that computes user-merchant pair features from a cleaned log."""
    return f"""
    SELECT user_id, merchant_id, count(*) AS um1, count(DISTINCT item_id) AS um2, count(DISTINCT cat_id) AS um3,
           count(DISTINCT brand_id) AS um4, {action_counts_sql("um5", "um6", "um7", "um8")},
           coalesce(epoch(max(action_time) - min(action_time)) / 3600, 0) AS um9,
           coalesce(um7 / nullif(um5, 0), 0) AS r3
    FROM ({log_sql}) GROUP BY user_id, merchant_id"""


BEHAVIOUR_FEATURE_NAMES = [
    f"{prefix}{n}"
    for prefix, count in (("u", 10), ("m", 10), ("um", 9), ("r", 3))
    for n in range(1, count + 1)
]
_ONE_HOT_CONDITIONS = {f"age_{n}": f"age_range = {n}" for n in range(9)} | {
    f"g_{n}": f"gender = {n}" for n in range(3)
}
FEATURE_NAMES = [*BEHAVIOUR_FEATURE_NAMES, *_ONE_HOT_CONDITIONS]

CLEAN_LOG = clean_actions_sql("user_log")
CANDIDATES = """
    SELECT 'train' AS origin, row_id, user_id, merchant_id, label FROM train_pairs
    UNION ALL SELECT 'test', row_id, user_id, merchant_id, NULL FROM test_pairs"""
_NON_CANDIDATES = "SELECT merchant_id, count(*) AS m10 FROM aux_labels WHERE label = -1 GROUP BY merchant_id"


def join_profiles_sql(source_sql: str) -> str:
    """Return SQL that left-joins ``source_sql`` to the user profiles."""
    return f"""
    SELECT r.*, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
           p.user_id IS NOT NULL AS has_profile
    FROM ({source_sql}) r LEFT JOIN user_info p ON p.user_id = r.user_id"""


def feature_matrix_sql(pairs_sql: str, log_sql: str = CLEAN_LOG) -> str:
    """Return SQL that adds the 44 features to ``pairs_sql``."""
    return f"""
    SELECT c.* EXCLUDE (age_range, gender, has_profile),
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in BEHAVIOUR_FEATURE_NAMES)},
           {", ".join(f"({condition})::INT AS {name}" for name, condition in _ONE_HOT_CONDITIONS.items())}
    FROM ({join_profiles_sql(pairs_sql)}) c
    LEFT JOIN ({user_profiles_sql(log_sql)}) USING (user_id)
    LEFT JOIN ({merchant_profiles_sql(log_sql)}) USING (merchant_id)
    LEFT JOIN ({_NON_CANDIDATES}) USING (merchant_id)
    LEFT JOIN ({pair_profiles_sql(log_sql)}) USING (user_id, merchant_id)"""


USER_FEATURES_SQL = user_profiles_sql(CLEAN_LOG)
PAIR_FEATURES_SQL = pair_profiles_sql(CLEAN_LOG)
CANDIDATE_PROFILES_SQL = join_profiles_sql(CANDIDATES)
FEATURE_MATRIX_SQL = feature_matrix_sql(CANDIDATES)

MERCHANT_FEATURES_SQL = f"""
    SELECT merchant_id, coalesce(COLUMNS('^m[0-9]+$'), 0), coalesce(r2, 0) AS r2
    FROM ({merchant_profiles_sql(CLEAN_LOG)}) FULL JOIN ({_NON_CANDIDATES}) USING (merchant_id)"""

FEATURES_BEFORE_CUTOFF_SQL = " UNION ALL ".join(
    feature_matrix_sql(
        f"SELECT {cutoff} AS cutoff, * FROM ({CANDIDATES})",
        f"FROM ({CLEAN_LOG}) WHERE action_day < {cutoff}",
    )
    for cutoff in ("DATE '2025-09-01'", "DATE '2025-11-01'", "DATE '2025-11-11'")
)

TREE_INPUTS_SQL = f"""
    SELECT origin, row_id, label, [user_id, merchant_id, {", ".join(FEATURE_NAMES)}]::DOUBLE[] AS inputs
    FROM ({FEATURE_MATRIX_SQL})"""


def _z_score_sql(name: str) -> str:
    def train_stat_sql(agg_func: str) -> str:
        return f"{agg_func}({name}) FILTER (origin = 'train') OVER ()"

    return f"""CASE WHEN {train_stat_sql("min")} < {train_stat_sql("max")}
        THEN ({name} - {train_stat_sql("avg")}) / {train_stat_sql("stddev_pop")} ELSE 0 END AS {name}"""


DENSE_STANDARDIZED_SQL = f"""
    SELECT origin, row_id, {", ".join(map(_z_score_sql, FEATURE_NAMES))} FROM ({FEATURE_MATRIX_SQL})"""

PROFILE_ONE_HOT_SQL = f"""
    WITH candidates AS ({CANDIDATE_PROFILES_SQL}),
    observed AS (
        SELECT 'age_' AS prefix, age_range AS code FROM candidates UNION SELECT 'g_', gender FROM candidates),
    cells AS (
        SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
        FROM (SELECT *, (SELECT list(prefix || code ORDER BY prefix, code) FROM observed) AS names FROM candidates))
    SELECT origin, row_id, column_name, column_no, (column_name IN ('age_' || age_range, 'g_' || gender))::INT AS flag
    FROM cells"""

CATALOG_FEATURES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {column} AS entity_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT merchant_id) AS merchant_count, {action_counts_sql()},
           coalesce(action_2 / nullif(action_0, 0), 0) AS buy_click_ratio
    FROM ({CLEAN_LOG}) GROUP BY {column}"""
    for grain, column in (
        ("item", "item_id"),
        ("category", "cat_id"),
        ("brand", "brand_id"),
    )
)

USER_CATEGORY_FEATURES_SQL = f"""
    SELECT user_id, cat_id, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
           count(DISTINCT seller_id) AS merchant_count, {action_counts_sql()},
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS user_share,
           (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, cat_id))::INT AS preference_rank
    FROM user_log GROUP BY user_id, cat_id"""

PAIR_CALENDAR_SPANS_SQL = f"""
    WITH log AS ({CLEAN_LOG})
    SELECT user_id, merchant_id, min(action_day) AS first_day, max(action_day) AS last_day,
           (max(action_day) - min(action_day))::INT AS span_days,
           ((SELECT max(action_day) FROM log) - max(action_day))::INT AS idle_days,
           count(DISTINCT action_day) AS active_days,
           count(DISTINCT action_day) FILTER (action_type = 2) AS purchase_days
    FROM log GROUP BY user_id, merchant_id"""

CANDIDATE_AFFINITY_SQL = f"""
    WITH log AS ({CLEAN_LOG}),
    users AS (
        SELECT user_id, count(*) AS n, list(DISTINCT cat_id) AS cats, list(DISTINCT brand_id) AS brands
        FROM log GROUP BY user_id),
    merchants AS (
        SELECT merchant_id, count(*) AS n, list(DISTINCT cat_id) AS cats, list(DISTINCT brand_id) AS brands
        FROM log GROUP BY merchant_id),
    pairs AS (
        SELECT user_id, merchant_id, count(*) AS n, rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC) AS place
        FROM log GROUP BY user_id, merchant_id)
    SELECT origin, row_id, user_id, merchant_id,
           coalesce(p.n / u.n, 0) AS user_share, coalesce(p.n / m.n, 0) AS merchant_share, place::INT AS merchant_rank,
           coalesce(len(list_intersect(u.cats, m.cats)) / list_unique(u.cats || m.cats), 0) AS category_overlap,
           coalesce(len(list_intersect(u.brands, m.brands)) / list_unique(u.brands || m.brands), 0) AS brand_overlap
    FROM ({CANDIDATES})
    LEFT JOIN users u USING (user_id)
    LEFT JOIN merchants m USING (merchant_id)
    LEFT JOIN pairs p USING (user_id, merchant_id)"""


def unpivot_sql(matrix_sql: str, columns: list[str]) -> str:
    """Return SQL that unpivots ``columns`` of ``matrix_sql`` into (``feature``, ``value``) rows."""
    return f"SELECT *, unnest({columns}) AS feature, unnest([{', '.join(columns)}]::DOUBLE[]) AS value FROM ({matrix_sql})"
