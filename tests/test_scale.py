"""Tests that physical plans scale to large, skewed inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from revisit.operators import skew
from revisit.operators.histories import build_merchant_histories
from revisit.operators.matrix import FeatureTables
from revisit.operators.ordering import with_row_index
from revisit.operators.skew import compute_salts, top_n_per_key, lookup, split_hot_keys
from revisit.plans import features, reports
from revisit.schema import PAIR_KEYS
from revisit.sources.tables import InputTables
from revisit.sources.workspace import materialize, resolve_shared_folder
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 accounts for a third of the rows."""
    return spark.range(0, 30_000, numPartitions=10).selectExpr(
        "id", "IF(id % 3 = 0, 0, id div 10 + 1) AS key"
    )


def test_feature_plan_shuffles_log_once_without_python_udfs(
    spark, small_dir, final_plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(features.build_labelled_matrix(spark, small_dir))
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") == 1
    assert not re.search(
        "Python|SinglePartition|Cartesian|Broadcast|ObjectHashAggregate", plan
    )
    assert "EqualTo(label,-1)" in plan


def test_only_candidate_pairs_are_profiled(spark, awkward_dir, as_if_large):
    tables = InputTables(spark, awkward_dir)
    log_df = features.read_clean_log(spark, awkward_dir)
    candidates_df = tables["test_pairs"].where("row_id % 3 = 0")
    all_pairs_df = FeatureTables.build(log_df, tables["aux_labels"]).pairs
    expected_df = all_pairs_df.join(candidates_df, list(PAIR_KEYS), "left_semi")
    assert_same_rows(
        FeatureTables.build(log_df, tables["aux_labels"], candidates_df).pairs,
        expected_df,
    )
    assert 0 < expected_df.count() < all_pairs_df.count()


def test_candidate_semi_join_salts_hot_pairs(
    spark, awkward_dir, as_if_large, final_plan
):
    tables = InputTables(spark, awkward_dir)
    log_df = features.read_clean_log(spark, awkward_dir)
    pairs_df = FeatureTables.build(
        log_df, tables["aux_labels"], tables["train_pairs"]
    ).pairs
    assert re.search(r"SortMergeJoin.*_salt.*LeftSemi", final_plan(pairs_df))


def test_feature_matrix_is_written_once(spark, small_dir, monkeypatch):
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    matrix_df = features.feature_matrix(spark, small_dir)
    assert (
        sum(spark.read.parquet(path).count() for path in written_paths)
        == matrix_df.count()
    )


def test_report_scan_prunes_unused_columns(spark, small_dir, final_plan):
    plan = final_plan(reports.merchant_monthly_pivot(spark, small_dir))
    assert (
        "ReadSchema: struct<seller_id:bigint,time_stamp:string,action_type:int>" in plan
    )


def test_lookup_against_aggregate_uses_aqe_skew_join(skewed, final_plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in final_plan(skewed.join(key_counts_df, "key", "left"))
    assert "skew=true" in final_plan(lookup(skewed, key_counts_df, ["key"]))


def test_salted_lookup_balances_partitions(skewed, as_if_large):
    key_counts_df = skewed.groupBy("key").count()
    salts = compute_salts(skewed, ["key"])
    joined_df = lookup(skewed, key_counts_df, ["key"], salts=salts)
    assert list(salts["key"]) == [0]
    assert_same_rows(
        joined_df, skewed.join(key_counts_df, "key").select(joined_df.columns)
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < 1.5 * partition_sizes.mean()


def test_salts_all_hot_keys_in_each_join_column(spark, as_if_large):
    df = spark.range(6000).selectExpr("id", "id % 60 AS one", "id div 100 AS other")
    salts = compute_salts(df, ["one", "other"])
    assert [sorted(column_salts) for column_salts in salts.values()] == [
        list(range(60))
    ] * 2
    assert_same_rows(
        lookup(
            df, df.select("one", "other").distinct(), ["one", "other"], "inner", salts
        ),
        df,
    )


def test_split_hot_keys_preserves_all_rows(skewed, monkeypatch):
    assert split_hot_keys(skewed, "key")[1] is None
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2000)
    non_hot_df, hot_df = split_hot_keys(skewed, "key")
    assert (
        collect_sorted_rows(hot_df.groupBy("key").count()) == [(0, 10_000)]
        and non_hot_df.count() == 20_000
    )


def test_top_n_applies_partial_limit_before_each_shuffle(
    skewed, as_if_large, final_plan
):
    top_n_df = top_n_per_key(skewed, "key", [F.desc("id")], 2, "place")
    assert collect_sorted_rows(top_n_df.where("key < 2")) == [
        (7, 1, 2),
        (8, 1, 1),
        (29_994, 0, 2),
        (29_997, 0, 1),
    ]
    assert len(re.findall(r"WindowGroupLimit .* Partial", final_plan(top_n_df))) == 2


def test_row_index_distributes_tied_keys_across_partitions(skewed, as_if_large):
    indexed_df = with_row_index(skewed, ["key", F.desc("id")], "place")
    expected = sorted(collect_sorted_rows(skewed), key=lambda row: (row[1], -row[0]))
    assert [row[:2] for row in indexed_df.orderBy("place").collect()] == expected
    assert collect_sorted_rows(indexed_df, "place") == [
        (row_index,) for row_index in range(30_000)
    ]
    assert (
        indexed_df.where("key = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        resolve_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
