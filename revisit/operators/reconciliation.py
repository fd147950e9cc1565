"""Row-level reconciliation of the packed export against the log, profile and candidate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.operators.candidates import PROFILE_DEFAULTS, with_profile
from revisit.operators.skew import Salts, compute_salts, lookup
from revisit.schema import NOT_A_CANDIDATE, PAIR_KEYS, TABLE_SCHEMAS, require_columns
from revisit.sources.packed import ENTRY_FIELDS, unpack_activity
from revisit.sources.workspace import materialize

COUNT_COLUMNS = ("packed_rows", "invalid_pieces", "log_rows", "matched_rows")
# Maps each mismatch type to the SQL condition that detects it in an exported row.
MISMATCH_CONDITIONS = {
    "invalid_pieces": "invalid_pieces > 0",
    "actions_not_in_log": "packed_rows > matched_rows",
    "actions_not_in_export": "log_rows > matched_rows",
    "label": "NOT label_agrees",
    "profile": "NOT profile_agrees",
}

_LABEL_MATCH_SQL = f"""CASE
    WHEN export_label IS NULL THEN test_rows > 0
    WHEN export_label = 0 THEN train_negatives > 0
    WHEN export_label = 1 THEN train_positives > 0
    ELSE export_label = {NOT_A_CANDIDATE} AND train_rows + test_rows = 0
END"""


def _count_logged_actions(log: DataFrame, export: DataFrame) -> DataFrame:
    """Count occurrences of each distinct action in the raw log, for exported pairs only.

    Empty timestamps are treated as null because the export cannot distinguish the two.
    """
    # Keep log_seq because salts are derived from the whole row, and a hot pair may repeat the same action.
    actions = log.withColumnRenamed("seller_id", "merchant_id").select(
        "log_seq", *PAIR_KEYS, *ENTRY_FIELDS
    )
    pairs = export.select(*PAIR_KEYS).distinct()
    pair_actions = lookup(
        actions, pairs, PAIR_KEYS, "left_semi", compute_salts(actions, PAIR_KEYS)
    )
    pair_actions = pair_actions.withColumn(
        "time_stamp", F.expr("nullif(time_stamp, '')")
    )
    return pair_actions.groupBy(*PAIR_KEYS, *ENTRY_FIELDS).agg(
        F.expr("count(*) AS logged")
    )


def _with_action_counts(
    df: DataFrame, export: DataFrame, log: DataFrame, salts: Salts
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, aggregating both sides per distinct action first to avoid join fan-out."""
    log_counts = materialize(_count_logged_actions(log, export))
    entries = unpack_activity(export)
    action_keys = [*PAIR_KEYS, *ENTRY_FIELDS]
    export_counts = materialize(
        entries.groupBy("row_id", "is_valid", *action_keys).agg(
            F.expr("count(*) AS packed")
        )
    )
    joined = lookup(
        export_counts,
        log_counts,
        action_keys,
        salts=compute_salts(export_counts, [*PAIR_KEYS, "item_id"]),
    )
    per_row = joined.groupBy("row_id").agg(
        F.expr("sum(packed) FILTER (WHERE is_valid) AS packed_rows"),
        F.expr("sum(packed) FILTER (WHERE NOT is_valid) AS invalid_pieces"),
        F.expr(
            "sum(least(packed, coalesce(logged, 0))) FILTER (WHERE is_valid) AS matched_rows"
        ),
    )
    per_pair = log_counts.groupBy(*PAIR_KEYS).agg(F.expr("sum(logged) AS log_rows"))
    return (
        lookup(df, per_pair, PAIR_KEYS, salts=salts)
        .join(per_row, "row_id", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )


def _with_candidate_counts(
    df: DataFrame, candidates: DataFrame, salts: Salts
) -> DataFrame:
    conditions = {
        "train_rows": "origin = 'train'",
        "train_negatives": "label = 0",
        "train_positives": "label = 1",
        "test_rows": "origin = 'test'",
    }
    candidate_counts = candidates.groupBy(*PAIR_KEYS).agg(
        *(F.expr(f"count_if({c}) AS {name}") for name, c in conditions.items())
    )
    return lookup(df, candidate_counts, PAIR_KEYS, salts=salts).fillna(
        0, list(conditions)
    )


def reconcile(
    export: DataFrame, log: DataFrame, user_info: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compare each exported row with the raw log, the user profiles and the combined train and test ``candidates``.

    ``matched_rows`` is the size of the multiset intersection of the row's valid entries and its pair's log rows.
    A label of 0 or 1 matches if the pair has that label in train, a null label if the pair is in test, and -1 if
    the pair is in neither table. Profiles are compared after filling missing values with defaults on both sides.
    A pair that is exported several times is compared in full each time.
    """
    require_columns(export, TABLE_SCHEMAS["aux_labels"], "the packed export")
    export_exprs = (
        f"{column} AS export_{column}" for column in ("label", *PROFILE_DEFAULTS)
    )
    df = export.fillna(PROFILE_DEFAULTS).selectExpr("row_id", *PAIR_KEYS, *export_exprs)
    salts = compute_salts(df, PAIR_KEYS)
    df = _with_candidate_counts(with_profile(df, user_info, salts), candidates, salts)
    profile_match_sql = " AND ".join(
        f"export_{column} = {column}" for column in PROFILE_DEFAULTS
    )
    match_flags = {
        "label_agrees": F.expr(_LABEL_MATCH_SQL),
        "profile_agrees": F.expr(profile_match_sql),
    }
    return _with_action_counts(df, export, log, salts).withColumns(match_flags)


def disagreements(reconciled: DataFrame) -> DataFrame:
    """Return the rows from :func:`reconcile` that have any mismatch, listing the mismatch types in ``differences``."""
    mismatches = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in MISMATCH_CONDITIONS.items()
            )
        )
    )
    return reconciled.withColumn("differences", mismatches).filter(
        "size(differences) > 0"
    )
