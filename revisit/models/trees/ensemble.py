"""Tree ensembles and their storage format: a table with one row per tree, holding its nodes."""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from revisit.schema import InputError, schema_ddl
from revisit.sources.files import Files, join
from revisit.sources.tables import read_table, create_small_dataframe, write_table

# An ensemble is sent to every executor, so its size is checked first. The limit equals 4,000 full trees of depth 8.
MAX_NODES = 2_044_000


class Node(NamedTuple):
    """A leaf, or a split that routes a row to child ``below`` if its value at index ``feature`` is under ``threshold``."""

    feature: int | None = None
    threshold: float | None = None
    below: int | None = None
    not_below: int | None = None
    leaf: float | None = None

    @property
    def is_split(self) -> bool:
        return self.feature is not None


@dataclass
class Tree:
    """A decision tree as a list of nodes, with the root at index 0. Methods take ``columns``, one array per feature."""

    nodes: list[Node]

    def leaves(self) -> list[int]:
        return [node_no for node_no, node in enumerate(self.nodes) if not node.is_split]

    def walk(
        self,
        columns: np.ndarray,
        row_indices: np.ndarray | None = None,
        splits_to_follow: Container[int] | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node's number and row indices in pre-order, descending only through ``splits_to_follow`` if given."""
        stack = [
            (0, np.arange(columns.shape[1]) if row_indices is None else row_indices)
        ]
        while stack:
            node_no, row_indices = stack.pop()
            yield node_no, row_indices
            node = self.nodes[node_no]
            if node.is_split and (
                splits_to_follow is None or node_no in splits_to_follow
            ):
                is_below = columns[node.feature].take(row_indices) < node.threshold
                stack += [
                    (node.below, row_indices.compress(is_below)),
                    (node.not_below, row_indices.compress(~is_below)),
                ]

    def reach(
        self,
        columns: np.ndarray,
        values: Sequence | Mapping | None = None,
        dtype: type = float,
    ) -> np.ndarray:
        """Return each row's leaf value, or the entry of ``values`` at that leaf's node number if given."""
        result = np.empty(columns.shape[1], dtype)
        for node_no, row_indices in self.walk(columns):
            node = self.nodes[node_no]
            if not node.is_split:
                result[row_indices] = node.leaf if values is None else values[node_no]
        return result

    def with_leaves(self, values: Sequence[float]) -> Tree:
        """Return a tree with the same splits and new leaf values, given in the order of :meth:`leaves`."""
        nodes = list(self.nodes)
        for node_no, value in zip(self.leaves(), values, strict=True):
            nodes[node_no] = Node(leaf=float(value))
        return Tree(nodes)


def _parse_tree(
    tree_no: int, node_rows: Sequence[Row], feature_names: Sequence[str]
) -> Tree:
    unknown_features = sorted(
        {node.feature for node in node_rows} - {None, *feature_names}
    )
    if unknown_features:
        raise InputError(
            f"tree {tree_no} splits on the unknown feature(s) {', '.join(unknown_features)}"
        )
    nodes = [
        (
            Node(leaf=leaf)
            if feature is None
            else Node(feature_names.index(feature), threshold, below, not_below)
        )
        for feature, threshold, below, not_below, leaf in node_rows
    ]
    children = [
        child
        for node in nodes
        if node.is_split
        for child in (node.below, node.not_below)
    ]
    is_complete = all(
        (node.threshold if node.is_split else node.leaf) is not None for node in nodes
    )
    if (
        not is_complete
        or len(children) != len(nodes) - 1
        or set(children) != set(range(1, len(nodes)))
    ):
        raise InputError(f"the nodes of tree {tree_no} do not form a proper tree")
    return Tree(nodes)


@dataclass(frozen=True)
class Ensemble:
    """Trees in ascending order of tree number. A row's margin (log-odds) is the sum of its leaf values."""

    inputs: tuple[str, ...]
    trees: dict[int, Tree]

    @classmethod
    def from_table(cls, table: DataFrame, feature_names: Sequence[str]) -> Ensemble:
        """Load and validate a ``(tree_no, nodes)`` table whose splits may reference any of ``feature_names``."""
        node_count = table.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
        if node_count > MAX_NODES:
            raise InputError(
                f"the stored ensemble has {node_count} nodes; at most {MAX_NODES} can be sent to the executors"
            )
        nodes_by_tree = dict(table.select("tree_no", "nodes").collect())
        return cls(
            tuple(feature_names),
            {
                tree_no: _parse_tree(tree_no, nodes_by_tree[tree_no], feature_names)
                for tree_no in sorted(nodes_by_tree)
            },
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the ensemble to a DataFrame with the schema that :meth:`from_table` expects."""

        def serialise_node(node: Node) -> dict[str, Any]:
            return {
                **node._asdict(),
                "feature": self.inputs[node.feature] if node.is_split else None,
            }

        rows = [
            (tree_no, list(map(serialise_node, tree.nodes)))
            for tree_no, tree in self.trees.items()
        ]
        return create_small_dataframe(spark, rows, schema_ddl("tree_model"))

    def save(
        self, spark: SparkSession, folder: str, parameters: Mapping[str, Any]
    ) -> None:
        """Write the trees to ``tree_model.parquet``, and the feature names and training parameters to ``model.json``."""
        write_table(self.to_table(spark), join(folder, "tree_model.parquet"))
        Files(spark).write_json(
            join(folder, "model.json"),
            {"inputs": self.inputs, "parameters": dict(parameters)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        feature_names = Files(spark).read_json(join(folder, "model.json"))["inputs"]
        return cls.from_table(read_table(spark, folder, "tree_model"), feature_names)

    def first(self, num_rounds: int) -> Ensemble:
        """Return the ensemble truncated to its first ``num_rounds`` boosting rounds."""
        return replace(self, trees=dict(list(self.trees.items())[:num_rounds]))
