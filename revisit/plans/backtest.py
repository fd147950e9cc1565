"""Monthly walk-forward backtest of the tree model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.models.trees.boosting import Fit
from revisit.models.trees.growth import BoostingParams
from revisit.models.trees.scoring import with_scores
from revisit.operators.cleaning import clean_log
from revisit.operators.matrix import with_features_at_cutoff
from revisit.operators.metrics import auc
from revisit.plans.trees import EARLY_STOPPING, fit_repurchase_trees
from revisit.schema import LOG_YEAR, PAIR_KEYS, PURCHASE
from revisit.session import run_concurrently
from revisit.sources.files import Files, join
from revisit.sources.tables import InputTables, write_table
from revisit.sources.workspace import materialize, resolve_output_folder

MONTH_STARTS = tuple(date(LOG_YEAR, month, 1) for month in (7, 8, 9, 10))

logger = logging.getLogger(__name__)


def label_buyers_at_cutoffs(log: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the user-merchant pairs in a cleaned log with a purchase before each ``cutoff``.

    ``label`` is 1 if the pair has another purchase in the month starting at the cutoff.
    """
    purchases = log.filter(f"action_type = {PURCHASE} AND action_day IS NOT NULL")
    pairs = purchases.groupBy(*PAIR_KEYS).agg(
        F.expr("collect_set(trunc(action_day, 'month')) AS months")
    )
    prior_buyers = pairs.withColumn("cutoff", F.explode(F.lit(list(cutoffs)))).filter(
        "array_min(months) < cutoff"
    )
    return prior_buyers.selectExpr(
        "cutoff", *PAIR_KEYS, "int(array_contains(months, cutoff)) AS label"
    )


def _fit_before_cutoff(
    matrix: DataFrame, cutoff: date, params: BoostingParams
) -> Fit | None:
    """Fit on the rows before ``cutoff``, or return None if there are none.

    Sampling and holdout assignment depend only on each row's own key, so later rows cannot affect the model.
    """
    history_df = matrix.filter(F.col("cutoff") < cutoff).withColumn(
        "row_id", F.xxhash64("cutoff", *PAIR_KEYS)
    )
    return None if history_df.isEmpty() else fit_repurchase_trees(history_df, params)


def _predict_at_cutoff(
    matrix: DataFrame, cutoff: date, fits: Mapping[date, Fit | None]
) -> DataFrame:
    df = matrix.filter(F.col("cutoff") == cutoff)
    if fit := fits.get(cutoff):
        df = with_scores(df, fit.best_ensemble)
    else:
        df = df.withColumn(
            "prob", F.lit(0.5 if cutoff in fits else None).cast("double")
        )
    return df.select("cutoff", *PAIR_KEYS, "label", "prob")


def _build_report(
    predictions: DataFrame, fits: Mapping[date, Fit | None]
) -> list[dict]:
    metrics = auc(predictions, "prob", ["cutoff"]).selectExpr(
        "cutoff", "positives + negatives", "positives", "auc"
    )
    by_cutoff = {cutoff: values for cutoff, *values in metrics.collect()}
    return [
        {
            "cutoff": cutoff.isoformat(),
            **dict(
                zip(("rows", "positives", "auc"), by_cutoff.get(cutoff, (0, 0, None)))
            ),
            "earlier_rows": fit.train_rows + fit.valid_rows if fit else 0,
            "best_round": fit.stop.best_round if fit else None,
        }
        for cutoff, fit in fits.items()
    ]


def repurchase_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = MONTH_STARTS,
    params: BoostingParams = EARLY_STOPPING,
) -> DataFrame:
    """Backtest the tree model on each month's repurchases, training only on earlier months.

    At each cutoff (the first day of a month), point-in-time features are built for every pair with a prior purchase.
    Trees are trained with early stopping on the rows of all earlier cutoffs, whose labels are known by then. The first
    cutoff only supplies training data and has a null ``prob``; a later cutoff with no training data gets 0.5.
    Writes ``predictions``, and ``report.json`` with the row count, positive count and AUC of each scored cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    if len(cutoffs) < 2 or any(cutoff.day != 1 for cutoff in cutoffs):
        raise ValueError(
            "a back-test needs two or more cutoffs, each the first day of a month"
        )
    tables = InputTables(spark, data_dir)
    log = clean_log(tables["user_log"])
    buyers = materialize(label_buyers_at_cutoffs(log, cutoffs))
    matrix = materialize(
        with_features_at_cutoff(
            buyers, log, tables["user_info"], tables["aux_labels"], cutoffs
        )
    )

    test_cutoffs = cutoffs[1:]
    fits = dict(
        zip(
            test_cutoffs,
            run_concurrently(
                spark,
                *(
                    partial(_fit_before_cutoff, matrix, cutoff, params)
                    for cutoff in test_cutoffs
                ),
            ),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "repurchase_backtest")
    predictions = reduce(
        DataFrame.unionByName,
        (_predict_at_cutoff(matrix, cutoff, fits) for cutoff in cutoffs),
    )
    predictions = write_table(predictions, join(folder, "predictions"))
    report = _build_report(predictions, fits)
    for month_metrics in report:
        logger.info(
            "back-test at %(cutoff)s: %(rows)d rows, %(positives)d positives, AUC %(auc)s",
            month_metrics,
        )
    Files(spark).write_json(join(folder, "report.json"), report)
    return predictions
