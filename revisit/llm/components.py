"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. An edge always
points from a ``node`` to a smaller ``parent``. Both steps need only each node's smallest neighbour,
computed with a partial aggregate and a salted join, so no task has to collect a full neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.operators.skew import Salts, compute_salts, lookup
from revisit.sources.workspace import materialize


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame, salts: Salts) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(
        edges, _get_min_parents(edges, "parent"), ["parent"], salts=salts
    )
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, salts: Salts) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup(edges, _get_min_parents(edges, "node"), ["node"], salts=salts)
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, has_parent, has_child)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.expr("sum(has_parent) + max(has_child) AS ties")
    )
    return degrees_df.filter("ties > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest reachable node) for all but each component's smallest node.

    ``input_edges`` has two id columns, in either order. Duplicates, self-loops and edges with a null endpoint are
    ignored. Each iteration is materialized to shared storage, so losing an executor recomputes only part of one.
    """
    oriented_edges = input_edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges = materialize(oriented_edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        salts = compute_salts(edges, ["node", "parent"])
        edges = materialize(_small_star(_large_star(edges, salts), salts))
    return edges.withColumnRenamed("parent", "component_id")


def with_component_ids(
    df: DataFrame, components_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` to ``df``, defaulting to the row's own id if it has no match in ``components_df``."""
    joined_df = lookup(
        df, components_df.withColumnRenamed("node", id_column), [id_column]
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))
