"""Shortest paths between cities and PageRank of warehouses by shipment flow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.operators import graph
from freightmart.sources.scratch import materialize


def compute_shortest_routes(routes: DataFrame) -> DataFrame:
    """Return the shortest path and direct route distance for each pair of connected cities."""
    edges = (
        routes.filter("distance_km > 0")
        .groupBy(
            F.col("origin_city").alias("source"), F.col("dest_city").alias("target")
        )
        .agg(F.min("distance_km").alias("direct_km"))
    )
    paths = graph.shortest_paths(
        edges.selectExpr("source", "target", "direct_km * 100 AS distance")
    )
    return paths.join(edges, ["source", "target"], "left").selectExpr(
        "source AS origin_city",
        "target AS dest_city",
        "CAST(distance * 0.01 AS decimal(20,2)) AS distance_km",
        "legs",
        "direct_km",
    )


def rank_hubs(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return each warehouse's outbound and inbound shipment counts and PageRank score.

    Non-cancelled shipments are first aggregated into one weighted edge per warehouse pair, so
    PageRank only iterates over that small table.
    """
    nodes = warehouses.selectExpr("warehouse_id AS node")
    edges = materialize(
        shipments.filter("status != 'cancelled' AND origin_warehouse != dest_warehouse")
        .groupBy(
            F.col("origin_warehouse").alias("source"),
            F.col("dest_warehouse").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
        .join(nodes.toDF("source"), "source")
        .join(nodes.toDF("target"), "target")
    )
    endpoints_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, received)"
    )
    degrees = (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    ranked = graph.page_rank(nodes, edges).join(degrees, "node", "left")
    return ranked.selectExpr(
        "node AS warehouse_id",
        "zeroifnull(sent) AS outbound",
        "zeroifnull(received) AS inbound",
        "score",
    )
