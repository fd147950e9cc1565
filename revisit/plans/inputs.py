"""Jobs that ingest, validate, convert and sample the input data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.numbers import DEFAULT_SEED, deterministic_uniform
from revisit.operators.candidates import union_pairs
from revisit.operators.cleaning import clean_log, report_malformed_times
from revisit.operators.reconciliation import COUNT_COLUMNS, disagreements, reconcile
from revisit.operators.validation import check_inputs, raise_on_blocking_findings
from revisit.schema import REQUIRED_COLUMNS, ORDER_COLUMNS, PAIR_KEYS
from revisit.session import run_concurrently
from revisit.sources.csv_files import input_paths, read_text_columns, write_ordered
from revisit.sources.files import join
from revisit.sources.packed import unpack_activity
from revisit.sources.tables import InputTables, read_table, write_table
from revisit.sources.uploads import LEDGER, QUARANTINE, UploadLoader, infer_types
from revisit.sources.workspace import materialize, resolve_output_folder

# Maps each sampled table to its row count column in the result.
_SAMPLED_TABLES = {
    "user_log": "log_rows",
    "user_info": "profile_rows",
    "train_pairs": "train_rows",
    "test_pairs": "test_rows",
}


def load_uploads(
    spark: SparkSession, upload_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded CSV file into the table named after its folder, quarantining invalid lines.

    Returns one row per file with its loaded and rejected line counts. Reruns on the same
    ``output_dir`` load only new files.
    """
    loader = UploadLoader(spark, resolve_output_folder(spark, output_dir, "uploads"))
    loader.load(upload_dir)
    return loader.table(LEDGER)


def ingest_log_uploads(
    spark: SparkSession, upload_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploads under ``user_log/`` into a typed table, preserving leading zeros and row positions.

    Returns every data line: typed if it was loaded, or with its ``problem`` if it was quarantined.
    """
    loader = UploadLoader(
        spark, resolve_output_folder(spark, output_dir, "log_uploads"), ["user_log"]
    )
    loader.load(upload_dir)
    lines = loader.table("user_log").unionByName(
        loader.table(QUARANTINE), allowMissingColumns=True
    )
    return lines.select("file_name", "row_no", "problem", *REQUIRED_COLUMNS["user_log"])


def csv_type_inference(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the column types of each uploaded file to help detect schema drift between files.

    ``overrides`` sets explicit types by column name; by default it keeps timestamps as text.
    """
    overrides = {"time_stamp": "text"} if overrides is None else overrides
    return infer_types(read_table(spark, data_dir, "csv_lines"), overrides)


def input_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the input schemas and count the rows that fail each data quality check.

    If ``strict`` is set, malformed timestamps and ids missing from the log raise an error.
    """
    tables = InputTables(spark, data_dir)
    report = check_inputs(
        tables["user_log"],
        tables["user_info"],
        tables["train_pairs"],
        tables["test_pairs"],
    )
    if strict:
        report = materialize(report)
        raise_on_blocking_findings(report)
    return report


def log_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``clean_log`` with ``seller_id`` renamed to ``merchant_id``, null brands filled and timestamps parsed.

    If ``strict`` is set, a malformed timestamp raises an error and nothing is written.
    """
    log = read_table(spark, data_dir, "user_log")
    if strict:
        report_malformed_times(log, strict)
    id_columns = ["log_seq", "user_id", "item_id", "cat_id", "merchant_id", "brand_id"]
    cleaned_log = clean_log(log).select(
        *id_columns, "action_time", "time_status", "action_type"
    )
    return write_table(
        cleaned_log,
        join(resolve_output_folder(spark, output_dir, "log_clean"), "clean_log"),
    )


def packed_activity_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the packed ``activity_log`` strings of ``aux_labels`` into one row per action."""
    return unpack_activity(read_table(spark, data_dir, "aux_labels"))


def export_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the actions, label and profile in each row of the packed export against the other tables.

    Writes the ``disagreements`` table with the mismatched rows, what differs, and the values on both sides.
    """
    tables = InputTables(spark, data_dir)
    candidates = union_pairs(tables["train_pairs"], tables["test_pairs"])
    comparison = materialize(
        reconcile(
            tables["aux_labels"], tables["user_log"], tables["user_info"], candidates
        )
    )
    folder = resolve_output_folder(spark, output_dir, "export_reconciliation")
    write_table(disagreements(comparison), join(folder, "disagreements"))
    return comparison.select(
        "row_id", *PAIR_KEYS, *COUNT_COLUMNS, "label_agrees", "profile_agrees"
    )


def user_sample_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample users and write all of their rows as small CSV inputs for quick experiments.

    Sampling is deterministic by user id, so the tables stay consistent without a join. Returns each
    sampled user's row counts, read back from the written files.
    """
    paths = input_paths(resolve_output_folder(spark, output_dir, "sample"), "sample")

    def write_sample(table: str) -> DataFrame:
        sample = read_table(spark, data_dir, table).filter(
            deterministic_uniform("user_id", seed) < share
        )
        sort_key = ORDER_COLUMNS.get(table)
        write_ordered(
            sample,
            paths[table],
            sort_key or "user_id",
            [name for name in sample.columns if name != sort_key],
        )
        return read_text_columns(spark, paths[table]).selectExpr(
            "bigint(user_id) AS user_id", f"'{table}' AS source"
        )

    samples = run_concurrently(
        spark, *(partial(write_sample, table) for table in _SAMPLED_TABLES)
    )
    count_exprs = [
        F.expr(f"count_if(source = '{table}') AS {alias}")
        for table, alias in _SAMPLED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, samples).groupBy("user_id").agg(*count_exprs)
