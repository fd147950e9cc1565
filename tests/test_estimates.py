"""Test that approximate aggregates and random splits stay within their error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from revisit.operators import sketches
from revisit.operators.splits import head_size, random_holdout
from revisit.plans import estimates, evaluation
from revisit.plans.features import build_labelled_matrix, read_clean_log
from revisit.schema import BEHAVIOUR_FEATURES
from revisit.sources.tables import read_table
from tests.support import pairwise_auc, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    error = np.abs(np.asarray(estimated) - np.asarray(exact))
    exact = np.asarray(exact)
    assert (error <= np.maximum(0.15 * exact, 3)).all()
    assert (error <= np.maximum(0.05 * exact, 1)).mean() >= 0.95


def test_merchant_distinct_counts(spark, folder):
    merchant_groups = read_clean_log(spark, folder).toPandas().groupby("merchant_id")
    estimates_pdf = (
        estimates.merchant_distincts_approx(spark, folder)
        .orderBy("merchant_id")
        .toPandas()
    )
    assert list(estimates_pdf.row_count) == list(merchant_groups.size())
    for estimate_column, id_column in zip(
        estimates_pdf.columns[2:],
        ["user_id", "item_id", "cat_id", "brand_id"],
        strict=True,
    ):
        assert_close_counts(
            estimates_pdf[estimate_column], merchant_groups[id_column].nunique()
        )


def test_trailing_reach_and_date_range_reach_from_stored_sketches(
    spark, folder, tmp_path
):
    log_pdf = read_clean_log(spark, folder).dropna(subset="action_day").toPandas()
    daily_users = (
        log_pdf.groupby(["merchant_id", "action_day"]).user_id.agg(set).to_dict()
    )
    reach_pdf = estimates.merchant_reach_rollup_approx(
        spark, folder, str(tmp_path)
    ).toPandas()
    assert len(reach_pdf) == len(daily_users) and reach_pdf.row_count.sum() == len(
        log_pdf
    )
    for window_days in (1, 7, 30):
        exact = [
            len(
                set().union(
                    *(
                        daily_users.get((merchant_id, day - timedelta(offset)), ())
                        for offset in range(window_days)
                    )
                )
            )
            for merchant_id, day in zip(reach_pdf.merchant_id, reach_pdf.action_day)
        ]
        assert_close_counts(reach_pdf[f"reach_{window_days}"], exact)

    date_range = (date(2025, 9, 1), date(2025, 11, 10))
    range_reach_df = sketches.estimate_reach_between(
        spark.read.parquet(f"{tmp_path}/daily_reach"), *date_range
    ).orderBy("merchant_id")
    exact = (
        log_pdf[log_pdf.action_day.between(*date_range)]
        .groupby("merchant_id")
        .user_id.nunique()
    )
    assert_close_counts(range_reach_df.toPandas().reach, exact)


def test_column_cardinalities(spark, folder):
    log_pdf = read_table(spark, folder, "user_log").toPandas()
    summaries = estimates.column_cardinality_approx(spark, folder).collect()
    assert len(summaries) == 5
    for name, null_count, max_id, estimate, embedding_dim in summaries:
        ids = log_pdf[name].fillna(0)
        assert (null_count, max_id) == (log_pdf[name].isna().sum(), ids.max())
        assert estimate == pytest.approx(ids.nunique(), rel=0.03, abs=2)
        assert embedding_dim == (
            10 if estimate > 10_000 else 8 if estimate > 1_000 else 4
        )


def assert_heavy_hitters_found(heavy_hitters_pdf, input_pdf, min_fraction=0.002):
    assert set(heavy_hitters_pdf.total_rows) == {len(input_pdf)}
    for name in input_pdf.columns:
        exact = input_pdf[name].value_counts()
        estimated = (
            heavy_hitters_pdf[heavy_hitters_pdf.column_name == name]
            .set_index("raw_id")
            .rows_estimate
        )
        assert set(exact[exact >= min_fraction * len(input_pdf)].index) <= set(
            estimated.index
        )
        assert exact[estimated.index].min() >= min_fraction / 2 * len(input_pdf)
        assert (
            estimated - exact[estimated.index]
        ).abs().max() <= min_fraction / 4 * len(input_pdf)


def test_heavy_keys(spark, folder):
    log_pdf = (
        read_table(spark, folder, "user_log")
        .select("user_id", "seller_id", "item_id")
        .toPandas()
    )
    assert_heavy_hitters_found(
        estimates.heavy_keys_approx(spark, folder).toPandas(), log_pdf
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, numPartitions=7).selectExpr(
        "IF(id % 500 < 20, -1 - id % 500, id) AS value"
    )
    assert_heavy_hitters_found(
        sketches.find_heavy_hitters(df, ["value"], 0.002).toPandas(), df.toPandas()
    )


def test_feature_quantiles(spark, folder):
    matrix_pdf = build_labelled_matrix(spark, folder).toPandas()
    quantiles = collect_sorted_rows(estimates.feature_quantiles_approx(spark, folder))
    assert [quantile[:2] for quantile in quantiles] == [
        (name, n) for name in sorted(BEHAVIOUR_FEATURES) for n in range(1, 32)
    ]
    for name, quantile_index, value in quantiles:
        target_rank = len(matrix_pdf) * quantile_index / 32
        tolerance = 0.002 * len(matrix_pdf) + 1
        assert (matrix_pdf[name] == value).any()
        assert (matrix_pdf[name] < value).sum() <= target_rank + tolerance and (
            matrix_pdf[name] <= value
        ).sum() >= target_rank - tolerance


def test_auc_bounds_contain_exact_value(spark, folder):
    samples_pdf = (
        read_table(spark, folder, "item_samples")
        .select("label", "pay_score")
        .toPandas()
        .dropna()
    )
    positives, negatives, estimate, lower, upper = estimates.roc_auc_approx(
        spark, folder
    ).first()
    assert (positives, negatives) == (
        samples_pdf.label.sum(),
        (1 - samples_pdf.label).sum(),
    )
    assert (
        lower - 1e-12
        <= pairwise_auc(samples_pdf.label, samples_pdf.pay_score)
        <= upper + 1e-12
    )
    assert 0 <= lower <= estimate <= upper <= min(1, lower + 0.005)


@pytest.mark.parametrize(
    "score",
    ["0.5D", "0.5D + id * 1e-15", "IF(id % 3 = 0, 0.3D, id * 1e-300)", "double(label)"],
)
def test_auc_bounds_stay_tight_for_tied_or_clustered_scores(spark, score):
    scores_df = (
        spark.range(6000)
        .selectExpr("id", "int(hash(id) > 0) AS label")
        .withColumn("score", F.expr(score))
    )
    *_, lower, upper = sketches.estimate_auc_with_bounds(
        scores_df, "score", 0.005
    ).first()
    scores_pdf = scores_df.toPandas()
    assert (
        lower - 1e-12
        <= pairwise_auc(scores_pdf.label, scores_pdf.score)
        <= upper + 1e-12
        and upper - lower <= 0.005
    )


def test_estimates_on_empty_tables(spark, empty_dir):
    assert estimates.roc_auc_approx(spark, empty_dir).first() == (
        0,
        0,
        None,
        None,
        None,
    )
    assert {
        row[1:]
        for row in estimates.column_cardinality_approx(spark, empty_dir).collect()
    } == {(0, None, 0, 4)}
    for job in (
        "heavy_keys",
        "merchant_distincts",
        "merchant_reach_rollup",
        "feature_quantiles",
    ):
        assert getattr(estimates, f"{job}_approx")(spark, empty_dir).isEmpty()


def test_random_split_holds_out_about_20_percent_of_each_segment(spark, folder):
    split_pdf = evaluation.split_random(spark, folder).orderBy("row_id").toPandas()
    midpoint = len(split_pdf) // 2
    for segment in (
        split_pdf,
        split_pdf[:midpoint],
        split_pdf[midpoint:],
        split_pdf[split_pdf.label == 0],
        split_pdf[split_pdf.label == 1],
    ):
        assert (
            abs((segment.subset == "valid").sum() - 0.2 * len(segment))
            <= 1.6 * math.sqrt(len(segment)) + 1
        )


def test_random_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_holdout_rows(df, seed):
        return collect_sorted_rows(df.where(random_holdout("id", seed=seed)))

    assert collect_holdout_rows(spark.range(500), 1) == collect_holdout_rows(
        spark.range(499, -1, -1).repartition(7), 1
    )
    assert collect_holdout_rows(spark.range(500), 1) != collect_holdout_rows(
        spark.range(500), 2
    )


def test_tail_split_has_no_rounding_error():
    assert all(
        head_size(row_count, 0.2) == 4 * row_count // 5
        for row_count in (*range(200), 10**17 + 5)
    )
    assert head_size(10, 0.9) == 1
