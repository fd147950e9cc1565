"""Incremental table update jobs. Each is safe to rerun on the same ``output_dir``, even after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.operators.activity import MERCHANT
from revisit.operators.candidates import require_unique_profiles
from revisit.operators.cleaning import clean_log
from revisit.operators.encoding import fit_vocabularies, new_entries
from revisit.operators.incremental import IncrementalProfileStore
from revisit.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS
from revisit.sources.files import join
from revisit.sources.store import AppendTable, VersionedStore, AffectedKeys
from revisit.sources.tables import InputTables
from revisit.sources.uploads import extract_headers, parse_lines
from revisit.sources.workspace import materialize, resolve_output_folder


def log_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored ``user_log`` table, which is initialized from the batch log.

    Deduplicates on ``log_seq``: redelivered records are dropped, but repeated actions with a new ``log_seq`` are kept.
    """
    tables = InputTables(spark, data_dir)
    batch_log = tables["user_log"].selectExpr(
        *TABLE_SCHEMAS["user_log"], "false AS from_feed"
    )
    target = AppendTable(
        spark,
        join(resolve_output_folder(spark, output_dir, "log_merge"), "user_log"),
        "log_seq",
    )
    if not target.exists():
        target.append(batch_log)
    target.insert(
        tables["log_feed"].selectExpr(*TABLE_SCHEMAS["user_log"], "true AS from_feed")
    )
    return target.read(batch_log.schema)


def _with_upsert_outcome(profiles: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add an ``outcome`` of 'inserted', 'updated' or 'unchanged' to each profile, relative to ``baseline``."""
    previous = baseline.selectExpr("user_id", "struct(age_range, gender) AS before")
    outcome = """CASE WHEN before IS NULL THEN 'inserted'
        WHEN before.age_range <=> age_range AND before.gender <=> gender THEN 'unchanged' ELSE 'updated' END"""
    return profiles.join(previous, "user_id", "left").selectExpr(
        *REQUIRED_COLUMNS["user_info"], f"{outcome} AS outcome"
    )


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid uploaded record into the stored ``profiles`` table.

    Invalid lines are written to the ``rejected`` table. Returns every current profile with its ``outcome``
    relative to ``user_info``.
    """
    tables = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "profile_upsert")
    store = VersionedStore(spark, folder, {"profiles": "user_id"})
    if store.is_empty():
        store.commit({"profiles": require_unique_profiles(tables["user_info"])})

    raw_lines = tables["csv_lines"].filter("startswith(file_name, 'user_info/')")
    parsed_lines = materialize(
        parse_lines(raw_lines, extract_headers(raw_lines), ["user_info"])
    )
    rejected_lines = parsed_lines.filter("problem IS NOT NULL").select(
        "line_id", "file_name", "problem", "line_text"
    )
    AppendTable(spark, join(folder, "rejected"), "line_id").insert(rejected_lines)

    valid_by_user = parsed_lines.filter("problem IS NULL").groupBy("user_id")
    updates = valid_by_user.agg(
        *(
            F.max_by(column, "line_id").alias(column)
            for column in ("age_range", "gender")
        )
    )
    changes = _with_upsert_outcome(
        updates,
        store.current("profiles", ["user_id"], AffectedKeys.by(updates, "user_id")),
    )
    store.commit({"profiles": changes.filter("outcome != 'unchanged'").drop("outcome")})
    store.compact("profiles", ["user_id"])
    return _with_upsert_outcome(
        store.current("profiles", ["user_id"]), tables["user_info"]
    )


def merchant_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored merchant features from the feed, committing each arrival date in order."""
    tables = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "merchant_features")
    store = IncrementalProfileStore(
        spark, folder, MERCHANT, clean_log(tables["user_log"])
    )
    store.fold_in(clean_log(tables["log_feed"]), delivery=F.expr("date(received_at)"))
    return store.current().select("merchant_id", *MERCHANT.counts, "r2", "added_rows")


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new ids to the stored vocabularies, preserving the codes that trained models rely on."""
    tables = InputTables(spark, data_dir)
    store = VersionedStore(
        spark, resolve_output_folder(spark, output_dir, "vocabularies")
    )
    if store.is_empty():
        initial_entries = fit_vocabularies(clean_log(tables["user_log"]))
        store.commit(
            {"vocabularies": initial_entries.withColumn("is_new", F.lit(False))}
        )
    added_entries = new_entries(
        store.rows("vocabularies"), clean_log(tables["log_feed"])
    )
    store.commit({"vocabularies": added_entries.withColumn("is_new", F.lit(True))})
    return store.rows("vocabularies").select("vocabulary", "raw_id", "code", "is_new")
