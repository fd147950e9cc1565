"""Test that the logistic regression baseline converges to the minimum of its objective."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from revisit.models.linear import fit_logistic
from revisit.plans.features import build_labelled_matrix


def test_converges_on_linearly_separable_data(spark):
    train_df = spark.range(40).selectExpr(
        "id", "(id - 3.5D) * 50 AS x", "int(id > 3) AS label"
    )
    model = fit_logistic(train_df, ["x"], "id", penalty=0.005)
    assert model.converged
    assert train_df.filter(F.abs(model.probability() - F.col("label")) > 0.05).isEmpty()


@pytest.mark.parametrize(
    ("size", "label", "expected"), [(3, 0, 0.0), (3, 1, 1.0), (0, 1, None)]
)
def test_predicts_constant_for_single_class_and_null_for_empty_input(
    spark, size, label, expected
):
    model = fit_logistic(
        spark.range(size).selectExpr("id", "id AS x", f"{label} AS label"),
        ["x"],
        "id",
        0.005,
    )
    assert spark.range(1).select(model.probability()).first()[0] == expected
