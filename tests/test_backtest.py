"""Test the backtest's rows, labels, absence of temporal leakage, and accuracy."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from revisit.plans.backtest import MONTH_STARTS, repurchase_backtest
from revisit.sources.tables import write_table
from tests.support import data_dir, pairwise_auc, collect_sorted_rows, write_tables

JULY, AUGUST, SEPTEMBER, OCTOBER = MONTH_STARTS


def write_backtest_inputs(folder, actions):
    log_rows = [
        (log_seq, user_id, 1, 1, 10, 1, timestamp, action_type)
        for log_seq, (user_id, timestamp, action_type) in enumerate(actions)
    ]
    return write_tables(folder, user_log=log_rows, user_info=[], aux_labels=[])


def test_months_without_training_data_use_default_probability_and_are_reported(
    spark, tmp_path
):
    result_df = repurchase_backtest(
        spark,
        write_backtest_inputs(tmp_path / "in", [(1, "0915", 2)]),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(result_df) == [(OCTOBER, 1, 10, 0, 0.5)]
    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert [(month["rows"], month["auc"]) for month in report] == [
        (0, None),
        (0, None),
        (1, None),
    ]


def test_cutoffs_must_be_first_day_of_month(spark, small_dir):
    with pytest.raises(ValueError, match="first day of a month"):
        repurchase_backtest(spark, small_dir, cutoffs=[JULY, date(2025, 7, 15)])


def test_october_report_matches_predictions_and_auc_is_in_expected_range(
    spark, tmp_path
):
    result_df = repurchase_backtest(spark, data_dir("sf0.1"), str(tmp_path))
    october_pdf = result_df.where(F.col("cutoff") == OCTOBER).toPandas()
    october_report = json.loads((tmp_path / "report.json").read_text())[-1]
    assert (october_report["rows"], october_report["positives"]) == (
        len(october_pdf),
        october_pdf.label.sum(),
    )
    assert october_report["auc"] == pytest.approx(
        pairwise_auc(october_pdf.label, october_pdf.prob)
    )
    assert 0.68 <= october_report["auc"] <= 0.82
