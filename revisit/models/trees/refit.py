"""Refit an ensemble's leaf values by gradient boosting, keeping its splits fixed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revisit.models.arrays import sigmoid, vector
from revisit.models.blocks import RowBlocks
from revisit.models.trees.ensemble import Ensemble
from revisit.models.trees.scoring import input_columns

# Refitted trees are sent with each pass until this many accumulate, then applied to the cached margins.
_TREES_PER_UPDATE = 16


@dataclass(frozen=True)
class _LeafAssignments:
    """Precomputed leaf assignments: ``leaves`` holds each row's leaf in every tree not yet applied to ``margins``."""

    labels: np.ndarray
    margins: np.ndarray
    leaves: list[np.ndarray]


def _assign_leaves(chunk: pa.Table, ensemble: Ensemble) -> _LeafAssignments:
    columns = input_columns(chunk, ensemble.inputs)
    leaves = []
    for tree in ensemble.trees.values():
        leaf_index_by_node = {
            node_no: leaf_index for leaf_index, node_no in enumerate(tree.leaves())
        }
        leaves.append(
            tree.reach(
                columns, leaf_index_by_node, np.min_scalar_type(len(leaf_index_by_node))
            )
        )
    return _LeafAssignments(vector(chunk["label"]), np.zeros(len(chunk)), leaves)


def _apply_refitted_trees(
    block: _LeafAssignments, refitted: Sequence[np.ndarray]
) -> _LeafAssignments:
    margins = sum(
        (leaf_values[leaves] for leaf_values, leaves in zip(refitted, block.leaves)),
        block.margins,
    )
    return _LeafAssignments(block.labels, margins, block.leaves[len(refitted) :])


def _compute_leaf_stats(
    block: _LeafAssignments, refitted: Sequence[np.ndarray], leaf_count: int
) -> list[np.ndarray]:
    block = _apply_refitted_trees(block, refitted)
    probs = sigmoid(block.margins)
    residuals = block.labels - probs
    hessians = probs * (1 - probs)
    return [
        np.bincount(block.leaves[0], weights, leaf_count)
        for weights in (None, residuals, hessians)
    ]


def refit_leaves(
    rows: DataFrame, ensemble: Ensemble, key: str, step_size: float, l2: float
) -> tuple[Ensemble, dict[int, list[int]]]:
    """Refit each tree in order with one Newton step on ``label``, starting from margin 0.

    Returns the refitted ensemble and the row count of each leaf, keyed by tree number.
    """
    leaf_values = {
        tree_no: np.zeros(len(tree.leaves()))
        for tree_no, tree in ensemble.trees.items()
    }
    counts_by_tree = {
        tree_no: [0] * len(leaves) for tree_no, leaves in leaf_values.items()
    }
    row_count = rows.count()
    if row_count:
        with RowBlocks(
            rows, row_count, key, partial(_assign_leaves, ensemble=ensemble)
        ) as blocks:
            pending_updates: tuple[np.ndarray, ...] = ()
            for tree_no in ensemble.trees:
                compute_stats = partial(
                    _compute_leaf_stats,
                    refitted=pending_updates,
                    leaf_count=len(leaf_values[tree_no]),
                )
                counts, residual_sums, hessian_sums = blocks.total(compute_stats)
                leaf_values[tree_no], counts_by_tree[tree_no] = (
                    step_size * residual_sums / (l2 + hessian_sums),
                    counts.tolist(),
                )
                pending_updates += (leaf_values[tree_no],)
                if len(pending_updates) == _TREES_PER_UPDATE:
                    blocks.update(
                        partial(_apply_refitted_trees, refitted=pending_updates)
                    )
                    pending_updates = ()
    trees = {
        tree_no: tree.with_leaves(leaf_values[tree_no])
        for tree_no, tree in ensemble.trees.items()
    }
    return replace(ensemble, trees=trees), counts_by_tree
