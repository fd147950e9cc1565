"""Tests for gradient boosting against a brute-force reference, and for the tree training and refit jobs."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from revisit.models.trees.ensemble import Ensemble
from revisit.models.trees.scoring import with_scores
from revisit.plans import saved_trees
from revisit.plans.features import build_labelled_matrix
from revisit.schema import TREE_INPUTS, InputError
from revisit.sources.tables import read_table
from tests.support import arrow_table, collect_sorted_rows

INPUTS = ["a", "b", "c", "constant"]
HOLDOUT_CONDITION = "key >= 900"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    features = pd.DataFrame(
        {name: rng.integers(-20, 20, 1200) for name in "abc"}
    ).assign(constant=2.5)
    log_odds = (
        np.where(features.a > 3, 1.5, -1.0) + features.b * np.sign(features.a) / 15
    )
    return features.assign(
        key=features.index,
        label=(rng.random(1200) < 1 / (1 + np.exp(-log_odds))).astype(int),
    )


def predict_margins(spark, samples, ensemble):
    return (
        with_scores(spark.createDataFrame(samples), ensemble)
        .orderBy("key")
        .toPandas()
        .margin.to_numpy()
    )


def reference_tree_predictions(samples, depth, params):
    """Fit a tree by exhaustive search over features and thresholds, and return each sample's leaf value."""

    def score_node(node_samples):
        return node_samples.residual.sum() ** 2 / (
            node_samples.weight.sum() + params.l2
        )

    best_split, best_score = None, score_node(samples) + 1e-6
    for feature in INPUTS if depth else ():
        for threshold in sorted(set(samples[feature])):
            children = (
                samples[samples[feature] < threshold],
                samples[samples[feature] >= threshold],
            )
            meets_min_leaf_weight = (
                min(child.weight.sum() for child in children) >= params.min_leaf_weight
            )
            if meets_min_leaf_weight and sum(map(score_node, children)) > best_score:
                best_split, best_score = children, sum(map(score_node, children))
    if best_split:
        return pd.concat(
            [
                reference_tree_predictions(child, depth - 1, params)
                for child in best_split
            ]
        )
    return pd.Series(
        params.step_size * samples.residual.sum() / (samples.weight.sum() + params.l2),
        samples.index,
    )


def base_margin(samples):
    return (
        round(
            math.log((samples.label.sum() + 0.5) / ((1 - samples.label).sum() + 0.5))
            * 1024
        )
        / 1024
    )


def with_gradients(samples, margins):
    probability = 1 / (1 + np.exp(-margins))
    return samples.assign(
        residual=samples.label - probability, weight=probability * (1 - probability)
    )


def test_leaf_refit_matches_row_by_row_reference(spark, awkward_dir, tmp_path):
    samples = build_labelled_matrix(spark, awkward_dir).toPandas()
    margins, expected = np.zeros(len(samples)), []

    def find_leaf_index(row, nodes, node_index=0):
        while (node := nodes[node_index]).feature:
            node_index = (
                node.below if row[node.feature] < node.threshold else node.not_below
            )
        return node_index

    for tree_no, nodes in (
        read_table(spark, awkward_dir, "tree_model").orderBy("tree_no").collect()
    ):
        leaf_indices = np.array(
            [find_leaf_index(row, nodes) for _, row in samples.iterrows()]
        )
        gradients = with_gradients(samples, margins)
        for node_index, node in enumerate(nodes):
            if not node.feature:
                leaf_samples = gradients[leaf_indices == node_index]
                leaf_value = (
                    0.3 * leaf_samples.residual.sum() / (1 + leaf_samples.weight.sum())
                )
                margins[leaf_indices == node_index] += leaf_value
                expected.append(
                    (
                        tree_no,
                        node_index,
                        len(leaf_samples),
                        node.leaf,
                        pytest.approx(leaf_value),
                    )
                )

    assert (
        collect_sorted_rows(
            saved_trees.saved_tree_leaf_refit(spark, awkward_dir, str(tmp_path))
        )
        == expected
    )
    saved_ensemble = Ensemble.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        predict_margins(spark, samples.assign(key=samples.index), saved_ensemble),
        margins,
    )


def test_leaf_refit_without_labels_returns_zeros(spark, empty_dir):
    assert set(
        collect_sorted_rows(
            saved_trees.saved_tree_leaf_refit(spark, empty_dir), "row_count", "new_leaf"
        )
    ) == {(0, 0.0)}


@pytest.mark.parametrize(
    ("split", "message"),
    [
        (
            {"feature": "hat", "threshold": 1.0, "below": 1, "not_below": 2},
            "4 splits on the unknown feature.s. hat",
        ),
        (
            {"feature": "u1", "threshold": 1.0, "below": 0, "not_below": 2},
            "tree 4 do not form a proper tree",
        ),
        (
            {"feature": "u1", "below": 1, "not_below": 2},
            "tree 4 do not form a proper tree",
        ),
    ],
)
def test_invalid_stored_model_is_rejected(spark, split, message):
    model_df = spark.createDataFrame(
        arrow_table("tree_model", [(4, [split, {"leaf": 0.5}, {"leaf": 1.0}])])
    )
    with pytest.raises(InputError, match=message):
        Ensemble.from_table(model_df, TREE_INPUTS)
