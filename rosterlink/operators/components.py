"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
grows, a chain of n nodes takes about log n steps, and no component is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.skew import lookup
from rosterlink.session import estimate_partition_count
from rosterlink.sources.scratch import IterationCheckpointer, ScratchScope


def connected_components(edges: DataFrame, num_nodes: int | None = None) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the lowest connected node.

    Each component's lowest node is omitted, as are isolated nodes. Pass ``num_nodes`` to coalesce
    each iteration's output and avoid writing many small files.
    """
    src, dst = (F.col(name) for name in edges.columns)
    with ScratchScope(edges.sparkSession) as scope:
        checkpointer = IterationCheckpointer(edges.sparkSession)

        def checkpoint(df: DataFrame) -> DataFrame:
            num_partitions = num_nodes and estimate_partition_count(
                df.sparkSession, num_nodes
            )
            return checkpointer.advance(
                df.coalesce(num_partitions) if num_partitions else df
            )

        edges = checkpoint(
            edges.filter(src != dst)
            .select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .distinct()
        )
        while True:
            edges = checkpoint(
                _run_star_contraction_step(edges.select("node", "parent"))
            )
            if edges.filter("moved").isEmpty():
                return scope.keep(edges.selectExpr("node", "parent AS component"))


def connected_components_by_hub(
    memberships: DataFrame, member_col: str, hub_cols: Sequence[str]
) -> DataFrame:
    """Run :func:`connected_components`, treating members that share a hub key as connected.

    Each member is linked to its hub's lowest member, so a hub with n members produces n edges.
    """
    hubs = (
        memberships.groupBy(*hub_cols)
        .agg(F.min(member_col).alias("_lowest"), F.count("*").alias("_members"))
        .filter("_members > 1")
    )
    edges = lookup(memberships, hubs.hint("merge"), hub_cols, "inner").select(
        member_col, "_lowest"
    )
    return connected_components(edges).withColumnRenamed("node", member_col)


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from higher to lower nodes."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    large_star_edges = lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )
    min_parents = large_star_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        lookup(large_star_edges, min_parents, ["node"], "inner")
        .selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "lowest AS parent",
            "moved OR parent != lowest AS moved",
        )
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
