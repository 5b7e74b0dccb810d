"""Iterative graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, the minimum node ID in it.

    The minimum node itself and isolated nodes are omitted. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., SoCC 2014), which never increases the edge count and shortens paths geometrically, so a long
    chain converges in a logarithmic number of iterations. It runs until every component is a star.
    """
    directed_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        directed_df = materialize(directed_df.distinct())
        if _is_star_forest(directed_df):
            return directed_df.toDF("node", "component")
        large_star_df = join_aggregate(
            directed_df,
            _get_min_neighbors(directed_df).toDF("low", "least"),
            ["low"],
            "left",
        ).selectExpr("high", "coalesce(least, low) AS low")
        directed_df = join_aggregate(
            large_star_df, _get_min_neighbors(large_star_df), ["high"]
        ).selectExpr("if(low = least, high, low) AS high", "least AS low")


def _get_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(expr("min(low) AS least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each string ``node`` over edges of ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score evenly across all nodes. That mass and the teleport probability are
    routed through a virtual node (a null ID), which holds the amount every node receives next. Each iteration is
    then a single join and aggregation, with no total to collect on the driver in between.
    """
    out_weights_df = edges_df.groupBy("source").agg(expr("sum(weight) AS out_weight"))
    nodes_df = materialize(
        nodes_df.join(
            out_weights_df.withColumnRenamed("source", "node"), "node", "left"
        )
    )
    num_nodes, num_dangling = nodes_df.selectExpr(
        "count(*)", "count_if(out_weight IS NULL)"
    ).first()
    if not num_nodes:
        return nodes_df.selectExpr("node", "0D AS score")
    teleport_prob = (1 - damping) / num_nodes
    virtual_node_df = literal_frame(
        nodes_df.sparkSession,
        [(None, teleport_prob + damping * num_dangling / num_nodes**2)],
        "node string, score double",
    )

    to_nodes_df = union_all(
        [
            edges_df.join(
                nodes_df.withColumnRenamed("node", "source"), "source"
            ).select(
                "source",
                "target",
                (damping * expr("weight / out_weight")).alias("share"),
            ),
            nodes_df.selectExpr("node AS target", "1D AS share"),
        ]
    )
    to_virtual_df = (
        to_nodes_df.join(
            nodes_df.filter("out_weight IS NULL"), expr("target = node"), "left_semi"
        )
        .groupBy("source")
        .agg((F.sum("share") * damping / num_nodes).alias("share"))
    )
    transitions_df = materialize(
        union_all(
            [to_nodes_df, to_virtual_df, virtual_node_df.selectExpr("0D AS share")]
        )
    )

    updated_score = (
        expr("sum(share * score)") + when(isnull("node"), teleport_prob).otherwise(0)
    ).alias("score")
    scores_df = nodes_df.select("node", lit(1 / num_nodes).alias("score")).unionByName(
        virtual_node_df
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = materialize(scores_df)
        contributions_df = join_aggregate(
            transitions_df.withColumnRenamed("target", "node"),
            scores_df.toDF("source", "score"),
            ["source"],
        )
        scores_df = contributions_df.groupBy("node").agg(updated_score)
    return scores_df.filter("node IS NOT NULL")
