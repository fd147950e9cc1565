"""Test distributed training of the attention network and the jobs that use it."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from revisit.models.attention.stored import PretrainedNetwork
from revisit.schema import InputError
from revisit.sources.tables import read_table


@pytest.fixture(scope="module")
def visits(spark):
    """Generate visits labelled by whether the merchant is in the history, a signal only attention can learn."""
    rng = np.random.default_rng(5)
    merchant_ids = rng.integers(1, 9, 8000).tolist()
    histories = rng.integers(0, 9, (8000, 3)).tolist()
    rows = [
        (n, merchant_id, history, int(merchant_id in history))
        for n, (merchant_id, history) in enumerate(zip(merchant_ids, histories))
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["n", "the shop", "visited", "came back"])
    )


def mean_log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            {"layer_name": "IF(layer_name = 'att_out', 'other', layer_name)"},
            "lacks the layer att_out",
        ),
        (
            {"kernel": "IF(layer_name = 'dense_2', slice(kernel, 1, 7), kernel)"},
            "dense_2 takes 7 inputs, but is given 200",
        ),
        (
            {"bias": "IF(layer_name = 'dense_1', slice(bias, 1, 7), bias)"},
            "dense_1 does not fit its bias",
        ),
    ],
)
def test_pretrained_network_rejects_missing_layers_and_shape_mismatches(
    spark, awkward_dir, change, message
):
    layers_df = read_table(spark, awkward_dir, "network_layers")
    invalid_layers_df = layers_df.withColumns(
        {name: F.expr(expression) for name, expression in change.items()}
    )
    with pytest.raises(InputError, match=message):
        PretrainedNetwork(
            read_table(spark, awkward_dir, "merchant_vectors"), invalid_layers_df
        )
