"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, with_group_totals
from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by its minimum node.

    ``edges_df`` holds undirected edges in the numeric columns ``node`` and ``neighbour``. The
    result is materialized.
    """
    edges_df = edges_df.filter("node <> neighbour").selectExpr(
        "greatest(node, neighbour) AS child", "least(node, neighbour) AS parent"
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        nodes_df, metrics = materialize_with_metrics(
            _aggregate_neighbourhoods(edges_df),
            unsettled=F.expr("count_if(parents > 1 OR (parents = 1 AND children > 0))"),
        )
        components_df = nodes_df.select("node", "component")
        if not metrics["unsettled"]:
            return components_df
        edges_df = _small_star(_large_star(edges_df, components_df))


def _aggregate_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.selectExpr("stack(2, child, parent, parent, child) AS (node, other)")
        .groupBy("node")
        .agg(
            F.expr("min(least(node, other)) AS component"),
            F.expr("count_if(other < node) AS parents"),
            F.expr("count_if(other > node) AS children"),
        )
    )


def _large_star(edges_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Reparent each node's children to the minimum node in its neighbourhood."""
    joined_df = lookup_join(
        edges_df, components_df.withColumnRenamed("node", "parent"), "parent"
    )
    return joined_df.selectExpr("child", "component AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parent_df = with_group_totals(
        edges_df, ["child"], "parent", lowest=(F.min, "parent")
    )
    return min_parent_df.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its ``next`` chain, and materialize the result.

    Each node must have at most one successor, and there must be no cycles. Pointer jumping
    doubles the distance covered on each iteration.
    """
    edges_df, updated = materialize(edges_df), True
    while updated:
        successors_df = edges_df.selectExpr("node AS next", "next AS further")
        advanced_df = lookup_join(edges_df, successors_df, "next").selectExpr(
            "node",
            "coalesce(further, next) AS next",
            "further IS NOT NULL AS has_moved",
        )
        edges_df, metrics = materialize_with_metrics(
            advanced_df, moved=F.count_if("has_moved")
        )
        edges_df = edges_df.drop("has_moved")
        updated = metrics["moved"]
    return edges_df
