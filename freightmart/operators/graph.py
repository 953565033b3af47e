"""Graph algorithms built on iterative joins. Each runs to convergence with no iteration limit."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from freightmart.operators.joins import join_skewed, union_all
from freightmart.sources.scratch import materialize

# Maximum hops added to a path per iteration. Higher values mean fewer iterations but more
# candidate paths in each.
MAX_STRIDE = 16
# Path cost is encoded as distance * _HOP_LIMIT + hops, so one value sorts by distance, then hops.
_HOP_LIMIT = 2**17
# Number of PageRank iterations per checkpoint and convergence check.
STEPS_PER_PASS = 8


def shortest_paths(edges: DataFrame, max_stride: int = MAX_STRIDE) -> DataFrame:
    """Compute the all-pairs shortest `distance` and the fewest hops (`legs`) at that distance.

    `edges` must have `source`, `target` and a positive integer `distance`. Unreachable pairs are
    omitted.

    Every subpath of a shortest path is itself a shortest path. Once all shortest paths of up to
    n hops are known, any longer one starts with a known path of exactly n hops. Only that
    frontier is extended, and the search ends when it is empty.
    """
    hops = (F.col("cost") % _HOP_LIMIT).cast("int")

    def select_min_cost_paths(candidates_df: DataFrame) -> tuple[DataFrame, int | None]:
        observation = Observation()
        min_cost_df = materialize(
            candidates_df.filter("source != target")
            .groupBy("source", "target")
            .agg(F.min("cost").alias("cost"))
            .observe(observation, F.max(hops).alias("most_legs"))
        )
        return min_cost_df, observation.get["most_legs"]

    single_hop_df = edges.selectExpr(
        "source", "target", f"bigint(distance) * {_HOP_LIMIT} + 1 AS cost"
    )
    paths_df, max_hops = select_min_cost_paths(single_hop_df)
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    depth = 1
    while max_hops == depth:
        stride = min(depth, max_stride)
        if depth + stride >= _HOP_LIMIT:
            raise OverflowError(
                f"Paths of {_HOP_LIMIT} legs or more cannot be represented."
            )
        # Repartition explicitly: each frontier path fans out into many rows in the join, so the
        # input size does not reflect the parallelism needed.
        frontier_df = (
            paths_df.filter(hops == depth)
            .toDF("source", "via", "head")
            .repartition(num_partitions, "source")
        )
        suffixes_df = paths_df.filter(hops <= stride).toDF("via", "target", "tail")
        extended_df = frontier_df.join(suffixes_df, "via").selectExpr(
            "source", "target", "head + tail AS cost"
        )
        paths_df, max_hops = select_min_cost_paths(paths_df.union(extended_df))
        depth += stride
    distance = F.expr(f"cost div {_HOP_LIMIT}")
    return paths_df.select(
        "source", "target", distance.alias("distance"), hops.alias("legs")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from `edges` with `source`, `target` and `weight`.

    Teleportation and all transitions from dangling nodes go through a virtual node that links to
    every node. This preserves the relative scores of the real nodes and makes each iteration a
    single join and sum, with no global total needed from the previous iteration.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    transitions_df = materialize(_build_transitions(nodes, edges, node_count, damping))

    def propagate(state_df: DataFrame) -> DataFrame:
        weighted_sums = (
            F.expr(f"sum({name} * chance) AS {name}") for name in state_df.columns[1:]
        )
        return (
            state_df.join(transitions_df, F.expr("node <=> source"))
            .groupBy(F.expr("target AS node"))
            .agg(*weighted_sums)
        )

    # The update is linear, so the next iteration's delta can be propagated along with the ranks.
    uniform_df = nodes.withColumn("share", F.lit(1 / node_count))
    inflow_df = propagate(uniform_df).selectExpr(
        "node", "0D AS share", "share AS change"
    )
    ranks_df = uniform_df.withColumn("change", -F.col("share")).unionByName(inflow_df)
    residual = float("inf")
    while residual > tolerance:
        for _ in range(STEPS_PER_PASS):
            ranks_df = propagate(ranks_df)
        observation = Observation()
        ranks_df = materialize(
            ranks_df.observe(observation, F.expr("sum(abs(change)) AS change"))
        )
        residual = observation.get["change"]
    real_nodes_df = ranks_df.filter("node IS NOT NULL")
    total_rank = real_nodes_df.agg(F.sum("share")).scalar()
    return real_nodes_df.select("node", (F.col("share") / total_rank).alias("score"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probability (`chance`) from each `source` to each `target`.

    Null represents the virtual node.
    """
    # A self-loop on the virtual node keeps the random walk from oscillating if there are no edges.
    self_loop_prob = 0.25
    out_weights_df = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions_df = join_skewed(edges, out_weights_df, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outflow AS chance"
    )
    to_virtual_df = (
        nodes.toDF("source")
        .join(out_weights_df, "source", "left")
        .selectExpr(
            "source",
            "NULL AS target",
            f"IF(outflow IS NULL, 1D, 1 - {damping}D) AS chance",
        )
    )
    from_virtual_df = nodes.selectExpr(
        "NULL AS source",
        "node AS target",
        f"(1 - {self_loop_prob}D) / {node_count} AS chance",
    )
    self_loop_df = nodes.sparkSession.sql(
        f"SELECT NULL AS source, NULL AS target, {self_loop_prob}D AS chance"
    )
    return union_all(
        [edge_transitions_df, to_virtual_df, from_virtual_df, self_loop_df]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), omitting the roots.

    `edges` must have `node` and `root`, where `root` is the smaller endpoint. Large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    collapse a chain of n nodes in about log n iterations and never increase the edge count.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's smallest neighbour, if it has a smaller one."""
    min_neighbour_df = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_skewed(edges, min_neighbour_df, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        join_skewed(edges, min_neighbour_df, "node", "inner")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )
