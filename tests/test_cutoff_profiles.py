"""Test that profiles for multiple cutoffs are built without replicating the log."""

from datetime import date
from random import Random

from pyspark.sql import functions as F

from revisit.operators import activity
from revisit.operators.cleaning import clean_log
from revisit.operators.matrix import FeatureTables
from tests.support import arrow_table, assert_same_rows


def test_cutoff_profiles_shuffle_each_action_once_and_match_truncated_log(
    spark, monkeypatch
):
    rng = Random(6)
    timestamps = [
        "511",
        "0531",
        "0601",
        "0602",
        "0630",
        "0701",
        "0731",
        "0801",
        "0231",
        None,
    ]
    actions = [
        (
            log_seq,
            *(rng.randrange(4) for _ in range(5)),
            rng.choice(timestamps),
            rng.choice([0, 1, 2, 3, None]),
        )
        for log_seq in range(150)
    ]
    log_df = clean_log(spark.createDataFrame(arrow_table("user_log", actions)))
    aux_labels_df = spark.createDataFrame(arrow_table("aux_labels", []))
    cutoffs = [date(2025, month, 1) for month in (8, 6, 7)]
    routed_row_counts = []
    original_user_routes = activity.user_routes

    def spy_user_routes(df):
        routed_row_counts.append(df.count())
        return original_user_routes(df)

    monkeypatch.setattr(activity, "user_routes", spy_user_routes)
    multi_cutoff_tables = FeatureTables.build(log_df, aux_labels_df, cutoffs=cutoffs)
    assert routed_row_counts == [
        log_df.filter(F.col("action_day") < max(cutoffs)).count()
    ]

    for cutoff in cutoffs:
        expected_tables = FeatureTables.build(
            log_df.filter(F.col("action_day") < cutoff), aux_labels_df
        )
        for table_name in ("users", "pairs", "merchants"):
            cutoff_df = (
                getattr(multi_cutoff_tables, table_name)
                .filter(F.col("cutoff") == cutoff)
                .drop("cutoff")
            )
            assert_same_rows(cutoff_df, getattr(expected_tables, table_name))
