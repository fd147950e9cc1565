"""Batch inference with a tree ensemble: scores, per-round AUC, per-node row counts and feature contributions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revisit.functions.numbers import probability
from revisit.models.arrays import vector
from revisit.models.trees.ensemble import Ensemble, Tree
from revisit.operators.metrics import auc_from_counts
from revisit.operators.splits import subset_name
from revisit.session import ship_package

Batch = pa.RecordBatch | pa.Table


def input_columns(batch: Batch, feature_names: Sequence[str]) -> np.ndarray:
    """Return a batch's feature columns as doubles, one array per feature."""
    return np.stack([vector(batch[name]) for name in feature_names], dtype=np.float64)


def _broadcast_model(df: DataFrame, model: object) -> Broadcast:
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(model)


def _map_batches(
    df: DataFrame,
    schema: StructType | str,
    transform: Callable[[Batch], Iterable[Mapping]],
) -> DataFrame:
    """Flat-map Arrow batches with ``transform``, which yields each output batch as a mapping of columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in transform(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def with_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``margin`` and the probability ``prob`` to a DataFrame that has the ensemble's feature columns."""
    model_broadcast = _broadcast_model(df, ensemble)

    @F.arrow_udf("double")
    def margin_udf(*features: pa.Array) -> pa.Array:
        columns = np.stack(list(map(vector, features)), dtype=np.float64)
        return pa.array(
            sum(
                (tree.reach(columns) for tree in model_broadcast.value.trees.values()),
                np.zeros(len(features[0])),
            )
        )

    return df.withColumn("margin", margin_udf(*ensemble.inputs)).withColumn(
        "prob", probability("margin")
    )


def auc_by_round(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the exact AUC after each boosting round (``round_no``), separately for ``held_out`` and other rows."""
    model_broadcast = _broadcast_model(df, ensemble)

    def count_labels_by_score(batch: Batch) -> Iterator[Mapping]:
        for held_out in (False, True):
            subset = batch.filter(vector(batch["held_out"]) == held_out)
            columns = input_columns(subset, model_broadcast.value.inputs)
            is_positive = vector(subset["label"]) == 1
            margins = np.zeros(len(subset))
            for round_no, tree in enumerate(model_broadcast.value.trees.values(), 1):
                margins += tree.reach(columns)
                scores, score_indices = np.unique(margins, return_inverse=True)
                yield {
                    "round_no": np.full(len(scores), round_no),
                    "held_out": np.full(len(scores), held_out),
                    "score": scores,
                    "positives": np.bincount(
                        score_indices[is_positive], minlength=len(scores)
                    ),
                    "negatives": np.bincount(
                        score_indices[~is_positive], minlength=len(scores)
                    ),
                }

    schema = "round_no int, held_out boolean, score double, positives bigint, negatives bigint"
    counts = (
        _map_batches(
            df.select("held_out", "label", *ensemble.inputs),
            schema,
            count_labels_by_score,
        )
        .groupBy("round_no", "held_out", "score")
        .agg(
            F.expr("sum(positives) AS positives"), F.expr("sum(negatives) AS negatives")
        )
    )
    return auc_from_counts(counts, ["round_no", "held_out"]).select(
        "round_no",
        subset_name(F.col("held_out")).alias("subset"),
        F.expr("positives + negatives AS row_count"),
        "positives",
        "auc",
    )


def count_rows_per_node(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return the ``row_count`` of each ``(tree_no, node_no)``, or an empty DataFrame if the input is empty."""
    model_broadcast = _broadcast_model(df, ensemble)

    def count_batch(batch: Batch) -> Iterator[Mapping]:
        columns = input_columns(batch, model_broadcast.value.inputs)
        node_counts = [
            (tree_no, node_no, len(row_indices))
            for tree_no, tree in model_broadcast.value.trees.items()
            for node_no, row_indices in tree.walk(columns)
        ]
        if node_counts:
            yield dict(zip(("tree_no", "node_no", "row_count"), zip(*node_counts)))

    partial_counts = _map_batches(
        df.select(*ensemble.inputs),
        "tree_no bigint, node_no int, row_count bigint",
        count_batch,
    )
    return partial_counts.groupBy("tree_no", "node_no").agg(
        F.expr("sum(row_count) AS row_count")
    )


def _compute_node_contributions(
    tree: Tree, row_counts: Mapping[int, int]
) -> dict[int, tuple[int, float]]:
    """Map each non-root node to its parent's split feature and the change in expected leaf value from the parent."""
    contributions = {}

    def compute_expected_value(node_no: int) -> float:
        node = tree.nodes[node_no]
        if not node.is_split:
            return node.leaf
        child_values = {
            child: compute_expected_value(child)
            for child in (node.below, node.not_below)
        }
        weights = {
            child: row_counts[child] if row_counts.get(node_no) else 1
            for child in child_values
        }
        expected_value = sum(
            weights[child] * value for child, value in child_values.items()
        ) / sum(weights.values())
        contributions.update(
            {
                child: (node.feature, value - expected_value)
                for child, value in child_values.items()
            }
        )
        return expected_value

    compute_expected_value(0)
    return contributions


def get_top_feature_contributions(
    df: DataFrame,
    background: DataFrame,
    ensemble: Ensemble,
    keys: Sequence[str],
    count: int,
) -> DataFrame:
    """Return each row's top ``count`` features by absolute contribution to its margin, breaking ties by name.

    A split's contribution is the change in expected leaf value, estimated from the ``background`` rows.
    """
    counts_by_tree: dict[int, dict[int, int]] = {
        tree_no: {} for tree_no in ensemble.trees
    }
    # Safe to collect: there is one row per node, and the ensemble's size was validated on load.
    for tree_no, node_no, row_count in count_rows_per_node(
        background, ensemble
    ).collect():
        counts_by_tree[tree_no][node_no] = row_count
    model_broadcast = _broadcast_model(
        df,
        [
            (tree, _compute_node_contributions(tree, counts_by_tree[tree_id]))
            for tree_id, tree in ensemble.trees.items()
        ],
    )
    feature_names = ensemble.inputs
    name_array = np.array(ensemble.inputs)
    name_order = np.argsort(name_array)

    def explain_batch(batch: Batch) -> Iterator[Mapping]:
        columns = input_columns(batch, feature_names)
        totals = np.zeros(columns.shape)
        is_on_path = np.zeros(columns.shape, bool)
        for tree, contributions in model_broadcast.value:
            for node_id, row_indices in tree.walk(columns):
                if node_id in contributions:
                    feature, contribution = contributions[node_id]
                    totals[feature][row_indices] += contribution
                    is_on_path[feature][row_indices] = True
        # Round so that contributions differing only by floating-point summation order are treated as ties.
        magnitudes = np.where(is_on_path, np.abs(totals).round(12), -1)
        top_features = name_order[
            np.argsort(-magnitudes[name_order], axis=0, kind="stable")[:count]
        ]
        rank, row = np.nonzero(np.take_along_axis(is_on_path, top_features, axis=0))
        feature = top_features[rank, row]
        reasons = {
            "reason_no": rank + 1,
            "feature": name_array[feature],
            "contribution": totals[feature, row],
        }
        yield {key: batch[key].take(row) for key in keys} | reasons

    schema = df.selectExpr(
        *keys, "0 AS reason_no", "'' AS feature", "0D AS contribution"
    ).schema
    return _map_batches(
        df.select(*dict.fromkeys([*keys, *feature_names])), schema, explain_batch
    )
