"""Tests that the profile store initializes without intermediate writes and prefilters key lookups."""

from pyspark.sql import DataFrameWriter

from revisit.operators.activity import PAIR, build_activity_profile
from revisit.operators.cleaning import clean_log
from revisit.operators.incremental import IncrementalProfileStore
from revisit.sources import store
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows


def test_prefilter_prunes_most_stored_rows_for_scattered_keys(spark, monkeypatch):
    monkeypatch.setattr(store, "SIEVE_FROM_ROWS", 100)
    stored_df = spark.range(-20_000, 20_000).selectExpr("id AS key", "id % 3 AS kind")
    batch_df = stored_df.filter("key % 100 = 0").selectExpr("key", "int(kind) AS kind")
    assert collect_sorted_rows(
        store.AffectedKeys.by(batch_df, "key").matching(stored_df, ["key", "kind"])
    ) == collect_sorted_rows(batch_df)
    assert (
        400
        <= store._prefilter_by_keys(stored_df, batch_df, ["key", "kind"], 134).count()
        < 4000
    )


def test_initial_load_writes_only_store_tables(
    spark, tmp_path, monkeypatch, as_if_large
):
    actions = [
        (
            n,
            n % 40 if n % 3 else 0,
            n % 7,
            n % 5,
            n % 4,
            n % 2,
            f"05{10 + n % 20}",
            n % 4,
        )
        for n in range(300)
    ]
    log_df = clean_log(spark.createDataFrame(arrow_table("user_log", actions)))
    written_tables = set()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_tables.add(path.rpartition("/")[2])
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    profile_store = IncrementalProfileStore(spark, str(tmp_path), PAIR, log_df)
    assert written_tables == {"profiles", "members", "counted"}
    assert_same_rows(
        profile_store.current().drop("added_rows"), build_activity_profile(log_df, PAIR)
    )
