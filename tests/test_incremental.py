"""Test that incremental tables reach the same final state regardless of batching, replays or crashes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from revisit.operators.activity import PAIR
from revisit.operators.incremental import IncrementalProfileStore
from revisit.plans import features, maintenance, maintenance_sql, saved_trees
from revisit.plans.streams import follow_feed, open_feed_job
from revisit.schema import InputError
from revisit.sources.files import Files
from revisit.sources.store import AppendTable, VersionedStore, AffectedKeys
from revisit.sources.tables import create_small_dataframe
from tests import awkward
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_same_rows,
    fail_once_after,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

TABLES = awkward.make_tables()
FEED = TABLES["log_feed"]
DISTINCT_FEED = sorted(set(FEED))
MERGED_LOG = sorted({row[0]: row[:8] for row in [*FEED, *TABLES["user_log"]]}.values())


def test_upserts_compaction_and_filtered_reads_are_consistent(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), {"values": "key"})
    expected = {}
    rng = Random(1)
    for version in range(12):
        updates = {key: version for key in rng.sample(range(9), 3)}
        expected.update(updates)
        updates_df = create_small_dataframe(
            spark, updates.items(), "key int, version int"
        )
        store.commit({"values": updates_df, "journal": updates_df})
        store.compact("values", ["key"], after=4)
        store.compact("journal", after=5)

    reopened_store = VersionedStore(spark, str(tmp_path))
    assert list(tmp_path.glob("batch=*/values.merged")) and list(
        tmp_path.glob("batch=*/journal.merged")
    )
    assert collect_sorted_rows(reopened_store.rows("journal"), "version") == [
        (version,) for version in range(12) for _ in range(3)
    ]
    assert collect_sorted_rows(reopened_store.current("values", ["key"])) == sorted(
        expected.items()
    )
    keys_df = spark.createDataFrame([(2,), (2,), (99,), (None,)], "key int")
    assert collect_sorted_rows(
        reopened_store.current("values", ["key"], AffectedKeys.by(keys_df, "key"))
    ) == [(2, expected[2])]


def test_single_user_batch_skips_unrelated_files(spark, small_dir, tmp_path):
    log_df = features.read_clean_log(spark, small_dir)
    profile_store = IncrementalProfileStore(spark, str(tmp_path), PAIR, log_df)
    action = log_df.first()
    data_files = [
        path
        for table_name in ("profiles", "members")
        for path in tmp_path.glob(f"batch=0/{table_name}/*/part-*")
    ]
    unrelated_files = [
        path
        for path in data_files
        if action.user_id not in pq.ParquetFile(path).read()["user_id"].to_pylist()
    ]
    assert len(unrelated_files) > 0.9 * len(data_files)
    # Deliberately corrupt the unrelated files so that reading any of them would fail.
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))

    profile_store.fold_in(
        spark.createDataFrame([{**action.asDict(), "log_seq": 10**15}], log_df.schema)
    )

    for path, content in original_contents.items():
        path.write_bytes(content)
    updated_rows = collect_sorted_rows(
        profile_store.current().filter("added_rows > 0"),
        "user_id",
        "merchant_id",
        "added_rows",
    )
    assert updated_rows == [(action.user_id, action.merchant_id, 1)]


def test_outlier_key_does_not_widen_scan_range(spark):
    keys_df = spark.range(900_000, 1_000_000).union(spark.range(-3, -2))
    assert (
        spark.range(-10, 1_000_000)
        .filter(AffectedKeys.by(keys_df, "id").condition)
        .count()
        == 100_001
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.commit({"left": spark.range(2), "right": spark.range(2)})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {
                "left": spark.range(5, 9),
                "right": spark.range(1).filter("raise_error('stopped') IS NULL"),
            }
        )
    assert store.batches() == [0] and collect_sorted_rows(store.rows("left")) == [
        (0,),
        (1,),
    ]


def test_insert_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, f"{tmp_path}/table", "id", partition_by=["third"])
    df = spark.range(30).selectExpr("id", "int(id div 10) AS third")
    table.insert(df.filter("id < 5"))
    fail_once_after(monkeypatch, Files, "move")
    with pytest.raises(SimulatedCrash):
        table.insert(df)
    table.insert(df.union(df))
    assert_same_rows(table.read(df.schema), df)


@pytest.mark.parametrize(
    "name",
    ["log_merge", "profile_upsert", "merchant_features_refresh", "vocabulary_extend"],
)
def test_maintenance_jobs_recover_from_crash_and_are_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = getattr(maintenance, name)
    expected = run_sql(getattr(maintenance_sql, f"{name.upper()}_SQL"), awkward_dir)
    fail_once_after(monkeypatch, Files, "move", calls=2)
    with pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    if name == "profile_upsert":
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rejected"), "line_text"
        ) == [(",1,1",), ("1,556",), ("x,1,1",)]


def test_refresh_resumes_from_first_unapplied_date(
    spark, awkward_dir, tmp_path, monkeypatch
):
    dates = sorted({row[-1].date() for row in FEED})
    fail_once_after(monkeypatch, VersionedStore, "_publish", calls=3)
    with pytest.raises(SimulatedCrash):
        maintenance.merchant_features_refresh(spark, awkward_dir, f"{tmp_path}/store")

    applied_rows = [row for row in FEED if row[-1].date() in dates[:2]]
    partial_input_dir = write_tables(
        tmp_path / "early", user_log=TABLES["user_log"], log_feed=applied_rows
    )
    for input_dir, expected_batch_count in (
        (partial_input_dir, 3),
        (awkward_dir, len(dates) + 1),
    ):
        refreshed_df = maintenance.merchant_features_refresh(
            spark, input_dir, f"{tmp_path}/store"
        )
        assert_same_rows(
            refreshed_df,
            run_sql(maintenance_sql.MERCHANT_FEATURES_REFRESH_SQL, input_dir),
        )
        assert (
            len(VersionedStore(spark, f"{tmp_path}/store").batches())
            == expected_batch_count
        )


@pytest.fixture
def follow(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams the feed out of order, crashing once between a batch write and its checkpoint."""

    def run_streaming_job(name, sink=(VersionedStore, "_publish")):
        job_dirs = (f"{tmp_path}/feed", f"{tmp_path}/out", awkward_dir)
        (tmp_path / "feed").mkdir()
        open_feed_job(spark, name, *job_dirs[1:])
        for file_index in range(3):
            pq.write_table(
                arrow_table("log_feed", FEED[file_index::3]),
                tmp_path / "feed" / f"{file_index}.parquet",
            )
            if file_index == 1:
                fail_once_after(monkeypatch, *sink, calls=2)
                with pytest.raises(StreamingQueryException):
                    follow_feed(spark, name, *job_dirs, files_per_batch=1)
        return follow_feed(spark, name, *job_dirs, files_per_batch=1)

    return run_streaming_job


def test_log_landing(follow, tmp_path):
    landed_df = follow("log_landing", (AppendTable, "append"))
    expected = [
        (
            log_seq,
            (event_time or arrival_time).date(),
            bool(event_time) and (arrival_time - event_time).total_seconds() > 3600,
        )
        for log_seq, *_, event_time, arrival_time in DISTINCT_FEED
    ]
    assert (
        collect_sorted_rows(landed_df, "log_seq", "action_day", "is_late") == expected
    )
    partition_dirs = {
        path.name for path in (tmp_path / "out" / "actions").iterdir() if path.is_dir()
    }
    assert partition_dirs == {f"action_day={day}" for _, day, _ in expected}


def test_user_features(spark, follow, tmp_path):
    streamed_df = follow("user_features")
    batch_df = features.user_features(
        spark,
        write_tables(tmp_path / "batch", user_log=[row[:8] for row in DISTINCT_FEED]),
    )
    assert_same_rows(streamed_df.drop("u6"), batch_df.drop("u6"))
    assert list(tmp_path.glob("out/_checkpoints/profiles/state/*/*/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    for user_id, span_hours in streamed_df.select("user_id", "u6").collect():
        event_times = [row[8] for row in FEED if row[1] == user_id and row[8]]
        assert span_hours == pytest.approx(
            (
                (max(event_times) - min(event_times)).total_seconds() / 3600
                if event_times
                else 0
            ),
            abs=1e-12,
        )


def test_merchant_hourly(spark, follow, tmp_path):
    hourly_actions, expected_rejected = {}, []
    for (
        log_seq,
        user_id,
        _,
        _,
        merchant_id,
        _,
        _,
        action_type,
        event_time,
        arrival_time,
    ) in DISTINCT_FEED:
        if event_time is None or (arrival_time - event_time).total_seconds() > 86400:
            expected_rejected.append(
                (log_seq, "too_late" if event_time else "no_event_time")
            )
        else:
            hourly_actions.setdefault(
                (merchant_id, event_time.replace(minute=0, microsecond=0)), []
            ).append((user_id, action_type))
    expected = [
        (
            *key,
            len(rows),
            len({user_id for user_id, _ in rows}),
            sum(action_type == 2 for _, action_type in rows),
        )
        for key, rows in sorted(hourly_actions.items())
    ]

    hourly_df = follow("merchant_hourly")

    assert (
        collect_sorted_rows(
            hourly_df,
            "merchant_id",
            "hour_start",
            "row_count",
            "user_count",
            "action_2",
        )
        == expected
    )
    reopened_job = open_feed_job(spark, "merchant_hourly", f"{tmp_path}/out")
    assert (
        collect_sorted_rows(reopened_job.set_aside(), "log_seq", "reason")
        == expected_rejected
    )


def test_pair_features(spark, follow, tmp_path):
    streamed_df = follow("pair_features")
    batch_df = features.pair_features(
        spark, write_tables(tmp_path / "batch", user_log=MERGED_LOG)
    )
    assert_same_rows(streamed_df.drop("added_rows"), batch_df)
    assert streamed_df.groupBy().sum("added_rows").first()[0] == len(MERGED_LOG) - len(
        TABLES["user_log"]
    )


def test_histories(follow):
    expected = []
    for user_id in sorted({row[1] for row in MERGED_LOG}):
        latest_rows = [row for row in MERGED_LOG if row[1] == user_id][-500:]
        padding = [0] * (500 - len(latest_rows))
        action_codes = [
            row[7] + 1 if row[7] in range(4) else None for row in latest_rows
        ]
        expected.append(
            (
                user_id,
                len(latest_rows),
                latest_rows[-1][0],
                [row[4] for row in latest_rows] + padding,
                action_codes + padding,
            )
        )
    assert collect_sorted_rows(follow("histories")) == expected


def test_purchase_scores(spark, follow, tmp_path):
    purchases = [(row[0], row[1], row[4], None) for row in DISTINCT_FEED if row[7] == 2]
    batch_dir = write_tables(tmp_path / "batch", **{**TABLES, "test_pairs": purchases})
    batch_df = saved_trees.saved_tree_submission(spark, batch_dir)
    streamed_df = follow("purchase_scores", (AppendTable, "append"))
    assert_same_rows(
        streamed_df.drop("event_time"),
        batch_df.drop("margin").withColumnRenamed("row_id", "log_seq"),
    )


def test_open_feed_job_rejects_unknown_job_and_missing_input(spark, tmp_path):
    with pytest.raises(InputError, match="unknown streaming job"):
        open_feed_job(spark, "weather", str(tmp_path))
    with pytest.raises(InputError, match="needs a data folder with user_log"):
        open_feed_job(spark, "histories", str(tmp_path))
