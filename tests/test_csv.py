"""Test CSV inputs, uploads, outputs and end-to-end prediction jobs. Malformed lines are synthetic."""

import json
import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from revisit.plans.evaluation import split_random
from revisit.plans.inputs import ingest_log_uploads, load_uploads, user_sample_layout
from revisit.plans.saved_attention import saved_attention_scores
from revisit.plans.saved_trees import saved_tree_submission
from revisit.schema import InputError
from revisit.sources.store import VersionedStore
from revisit.sources.tables import read_table
from revisit.sources.uploads import QUARANTINE, UploadLoader
from tests.awkward import LOG_HEADER, UPLOADS
from tests.support import fail_once_after, collect_sorted_rows

# Force Spark to split even a small file into many input partitions.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def write_files(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def read_output(path):
    parts = [
        pd.read_csv(part_path, float_precision="round_trip")
        for part_path in sorted(path.glob("part-*")) or [path]
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def assert_prediction_file(path, scores_df):
    actual_pdf = read_output(path)
    expected_pdf = (
        scores_df.orderBy("row_id").select("user_id", "merchant_id", "prob").toPandas()
    )
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, check_exact=True)


def test_log_upload_rows_are_parsed_or_flagged_with_first_error(spark, tmp_path):
    ingested_df = ingest_log_uploads(spark, write_files(tmp_path / "up loads", UPLOADS))
    valid_rows = collect_sorted_rows(
        ingested_df.where("problem IS NULL").drop("problem")
    )
    invalid_rows = collect_sorted_rows(ingested_df.where("problem IS NOT NULL"))

    assert valid_rows == [
        ("user_log/2025 nov/a+b%20é.csv", 0, 1, 2, 3, 4, None, "0101", 2),
        ("user_log/plain.csv", 0, 1, 2, 3, 4, 5, "0511", 0),
        ("user_log/plain.csv", 1, 1, 2, 3, 4, 5, "0511", 0),
        ("user_log/plain.csv", 2, 1, 2, 3, 4, None, None, None),
        ("user_log/plain.csv", 3, -1, 2, 3, 0, 7, " 511 ", 2),
        ("user_log/plain.csv", 6, 123456789012345678, 2, 3, 4, 5, "a\rb", 0),
    ]
    assert {row[3:] for row in invalid_rows} == {(None,) * 7}
    assert [
        (Path(name).stem, row_no, problem) for name, row_no, problem, *_ in invalid_rows
    ] == [
        ("empty_header", 0, "missing_column"),
        ("empty_header", 1, "missing_column"),
        ("no_time", 0, "missing_column"),
        *(("plain", row_no, "bad_number") for row_no in (4, 5, 7, 8, 9)),
        ("plain", 10, "missing_id"),
        *(("plain", row_no, "field_count") for row_no in (11, 12, 13)),
        ("plain", 14, "bad_number"),
    ]


def test_large_upload_preserves_row_order_across_partitions(spark, tmp_path, configure):
    configure(SMALL_PARTITION_SETTINGS)
    lines = [
        LOG_HEADER,
        *(f"{n},2,3,4,5,0511,0" + "\n" * (n % 7 == 0) for n in range(2000)),
    ]
    ingested_df = ingest_log_uploads(
        spark, write_files(tmp_path, {"user_log/large.csv": lines})
    )
    assert collect_sorted_rows(ingested_df, "row_no", "user_id") == [
        (n, n) for n in range(2000)
    ]


def test_uploads_are_loaded_exactly_once_after_crash_or_rerun(
    spark, tmp_path, monkeypatch
):
    uploads_dir = write_files(tmp_path / "uploads", UPLOADS)
    tables_dir = f"{tmp_path}/tables"
    fail_once_after(monkeypatch, VersionedStore, "commit")
    with pytest.raises(StreamingQueryException):
        load_uploads(spark, uploads_dir, tables_dir)
    load_uploads(spark, uploads_dir, tables_dir)
    write_files(
        tmp_path / "uploads",
        {"train_pairs/b.csv": ["label,merchant_id,user_id", "1,8,9"]},
    )

    counts_by_file = {
        name: counts
        for name, _, *counts in load_uploads(spark, uploads_dir, tables_dir).collect()
    }

    assert sorted(counts_by_file) == sorted(
        {*UPLOADS, "train_pairs/b.csv"} - {"notes/readme.csv"}
    )
    assert counts_by_file["user_log/plain.csv"] == [5, 10] and counts_by_file[
        "user_log/header_only.csv"
    ] == [0, 0]
    loader = UploadLoader(spark, tables_dir)
    assert collect_sorted_rows(loader.table("train_pairs")) == [
        ("train_pairs/a.csv", 0, 1, 2, 1),
        ("train_pairs/a.csv", 2, 1, 2, 0),
        ("train_pairs/b.csv", 0, 9, 8, 1),
    ]
    quarantined_rows = collect_sorted_rows(loader.table(QUARANTINE))
    assert len(quarantined_rows) == sum(
        rejected_count for _, rejected_count in counts_by_file.values()
    )
    assert ("train_pairs/a.csv", 1, "missing_id", "1,2,") in quarantined_rows


def test_rejects_upload_paths_that_spark_treats_as_hidden(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "2025/_d/e.csv", "_SUCCESS"]
    uploads_dir = write_files(
        tmp_path, {f"user_log/{name}": [LOG_HEADER] for name in names}
    )
    with pytest.raises(
        InputError, match="names: user_log/.c.csv, user_log/2025/_d, user_log/_b.csv$"
    ):
        load_uploads(spark, uploads_dir)


def test_empty_upload_directory_loads_nothing(spark, tmp_path):
    assert load_uploads(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [saved_tree_submission, saved_attention_scores])
def test_saved_model_jobs_overwrite_prediction_file(spark, awkward_dir, tmp_path, job):
    path = tmp_path / "prediction.csv"
    path.write_text("earlier\n" * 1000)
    assert_prediction_file(path, job(spark, awkward_dir, str(path), single_file=True))
