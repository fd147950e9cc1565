"""Jobs that apply the saved ensemble in the ``tree_model`` table without training new trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.models.trees.ensemble import Ensemble
from revisit.models.trees.growth import BoostingParams
from revisit.models.trees.refit import refit_leaves
from revisit.models.trees.scoring import (
    auc_by_round,
    get_top_feature_contributions,
    with_scores,
)
from revisit.models.trees.stopping import CHANCE_AUC, PATIENCE, early_stop
from revisit.operators.candidates import split_by_origin
from revisit.operators.metrics import auc, lift_by_decile
from revisit.operators.skew import top_n_per_key
from revisit.operators.splits import tail_holdout
from revisit.plans.features import (
    get_all_candidates,
    build_labelled_matrix,
    with_features,
)
from revisit.plans.predictions import prediction_path, publish_scores
from revisit.schema import PAIR_KEYS, TREE_INPUTS
from revisit.sources.tables import InputTables, read_table, create_small_dataframe
from revisit.sources.workspace import materialize, resolve_output_folder


def _load_ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    return Ensemble.from_table(read_table(spark, data_dir, "tree_model"), TREE_INPUTS)


def _build_train_test_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return split_by_origin(
        materialize(with_features(get_all_candidates(tables), tables))
    )


def saved_tree_submission(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score the test pairs with the saved ensemble and write the prediction file."""
    tables = InputTables(spark, data_dir)
    ensemble = _load_ensemble(spark, data_dir)
    scored_df = with_scores(
        with_features(tables["test_pairs"].select("row_id", *PAIR_KEYS), tables),
        ensemble,
    )
    path = prediction_path(spark, output_path, "saved_trees")
    return publish_scores(
        scored_df.select("row_id", *PAIR_KEYS, "margin", "prob"), path, single_file
    )


def saved_tree_auc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ensemble's AUC after each boosting round, holding out the last 20% of labelled pairs."""
    is_holdout = tail_holdout(read_table(spark, data_dir, "train_pairs"), "row_id")
    labelled_df = build_labelled_matrix(spark, data_dir).withColumn(
        "held_out", is_holdout
    )
    return auc_by_round(labelled_df, _load_ensemble(spark, data_dir))


def saved_tree_early_stop(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Score the test pairs with the saved ensemble truncated to the best round found by early stopping."""
    ensemble = _load_ensemble(spark, data_dir)
    train_df, test_df = _build_train_test_features(spark, data_dir)
    holdout_df = train_df.filter(tail_holdout(train_df, "row_id")).withColumn(
        "held_out", F.lit(True)
    )
    aucs = dict(
        auc_by_round(holdout_df, ensemble).select("round_no", "auc").dropna().collect()
    )
    stopping = early_stop(
        [
            aucs.get(round_no, CHANCE_AUC)
            for round_no in range(1, len(ensemble.trees) + 1)
        ],
        patience,
    )
    return with_scores(test_df, ensemble.first(stopping.best_round)).selectExpr(
        "row_id",
        *PAIR_KEYS,
        f"{stopping.best_round} AS best_round",
        f"{stopping.stop_round} AS stop_round",
        "prob",
    )


def saved_tree_leaf_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_size: float = BoostingParams.step_size,
) -> DataFrame:
    """Refit the saved ensemble's leaf values with its splits fixed, and save the result.

    This is cheaper than retraining. Returns one row per leaf with its old and new value and the
    number of labelled pairs that reach it.
    """
    ensemble = _load_ensemble(spark, data_dir)
    labelled_df = materialize(build_labelled_matrix(spark, data_dir))
    params = {"step_size": step_size, "l2": BoostingParams.l2}
    refitted, leaf_row_counts = refit_leaves(labelled_df, ensemble, "row_id", **params)
    refitted.save(
        spark, resolve_output_folder(spark, output_dir, "refitted_trees"), params
    )
    leaves = [
        (
            tree_no,
            node_no,
            row_count,
            tree.nodes[node_no].leaf,
            refitted.trees[tree_no].nodes[node_no].leaf,
        )
        for tree_no, tree in ensemble.trees.items()
        for node_no, row_count in zip(tree.leaves(), leaf_row_counts[tree_no])
    ]
    return create_small_dataframe(
        spark,
        leaves,
        "tree_no bigint, node_no int, row_count bigint, old_leaf double, new_leaf double",
    )


def saved_tree_contributions(
    spark: SparkSession, data_dir: str, reasons: int = 3
) -> DataFrame:
    """Explain each test pair's score with the largest feature contributions along its decision paths."""
    train_df, test_df = _build_train_test_features(spark, data_dir)
    contributions_df = get_top_feature_contributions(
        test_df,
        train_df,
        _load_ensemble(spark, data_dir),
        ["row_id", *PAIR_KEYS],
        reasons,
    )
    return contributions_df.select(
        "row_id", "reason_no", *PAIR_KEYS, "feature", "contribution"
    )


def auc_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per merchant on the labelled pairs to show where the saved ensemble underperforms."""
    scored_matrix_df = with_scores(
        build_labelled_matrix(spark, data_dir), _load_ensemble(spark, data_dir)
    )
    scores_df = materialize(
        scored_matrix_df.select("merchant_id", "label", "margin", "prob")
    )
    stats_df = scores_df.groupBy("merchant_id").agg(
        F.expr("count(*) AS row_count"), F.expr("avg(prob) AS mean_prob")
    )
    metrics_df = stats_df.join(auc(scores_df, "margin", ["merchant_id"]), "merchant_id")
    return metrics_df.select(
        "merchant_id", "row_count", "positives", "mean_prob", "auc"
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the saved ensemble's gains table: predicted and observed rates per score decile, highest first."""
    scored_df = with_scores(
        build_labelled_matrix(spark, data_dir), _load_ensemble(spark, data_dir)
    )
    return lift_by_decile(
        materialize(scored_df.select("row_id", "label", "margin", "prob"))
    )


def top_candidates_per_merchant(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return each merchant's highest-scoring users among the test pairs."""
    tables = InputTables(spark, data_dir)
    pairs_df = tables["test_pairs"].select(*PAIR_KEYS).distinct()
    scored_matrix_df = with_scores(
        with_features(pairs_df, tables), _load_ensemble(spark, data_dir)
    )
    scores_df = materialize(scored_matrix_df.select(*PAIR_KEYS, "margin", "prob"))
    top_df = top_n_per_key(
        scores_df, "merchant_id", [F.desc("margin"), "user_id"], size, "list_rank"
    )
    counts_df = scores_df.groupBy("merchant_id").agg(
        F.expr("count(*) AS candidate_count")
    )
    return top_df.join(counts_df, "merchant_id").select(
        "merchant_id", "list_rank", "user_id", "prob", "candidate_count"
    )
