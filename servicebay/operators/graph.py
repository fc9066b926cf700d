"""Iterative graph algorithms built from aggregations and joins, checkpointed at every iteration."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from servicebay.operators.joins import (
    broadcast_if_small,
    look_up,
    look_up_salted,
    shared,
    with_membership,
)
from servicebay.sources.scratch import AppendOnlyTable, RollingCheckpoint, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `input_edges` (columns `a` and `b`) to its component's `root`.

    The root is the smallest node of the component. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and even long chains converge in a few iterations.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    checkpoint = RollingCheckpoint(input_edges.sparkSession)
    edges = checkpoint.advance(
        input_edges.where(col("a") != col("b")).select(*endpoints).distinct
    )
    while not _has_converged(edges):
        edges = checkpoint.advance(lambda: _small_star(_large_star(edges)))
    return edges


def _smallest_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor."""
    min_neighbors = _smallest_neighbors(edges).withColumnRenamed("node", "root")
    return look_up_salted(edges, min_neighbors, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        look_up(edges, _smallest_neighbors(edges), "node")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has a single root and no root points to another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("uses"), F.sum("is_root").alias("as_root")
    )
    return degrees.where((col("uses") > 1) & (col("as_root") < col("uses"))).isEmpty()


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the shortest path to every `node` reachable from any of the `origins`.

    `origins` has the column `node`; `edges` has `node`, `next_node` and a non-negative `length`.
    Paths are compared by `distance`, then `hops`, then `origin`, lowest first. Each iteration
    extends only the paths improved by the previous one (Bellman-Ford). Paths that can no longer
    improve are settled and stored separately, so an iteration rewrites only the unsettled ones.
    """
    edges = materialize(edges)
    settled = AppendOnlyTable(edges.sparkSession)
    checkpoint = RollingCheckpoint(edges.sparkSession)
    paths = origins.select("node", _path(lit(0), lit(0), col("node"), True))
    paths = paths.select("node", "path.*")
    cost = struct("distance", "hops")
    while min_cost := paths.where("is_new").agg(F.min(cost)).first()[0]:
        is_settled = array("distance", "hops") <= lit(list(min_cost)).cast(
            "array<bigint>"
        )
        done = settled.add(paths.where(is_settled))
        paths = checkpoint.advance(
            partial(_extend_paths, paths, is_settled, edges, done)
        )
    return settled.add(paths).drop("is_new")


def _extend_paths(
    paths: DataFrame, is_settled: Column, edges: DataFrame, done: DataFrame
) -> DataFrame:
    """Run one round of edge relaxation and return the best path to each node not in `done`."""
    distance = col("distance")
    hops = col("hops")
    origin = col("origin")
    extended = look_up_salted(
        edges, broadcast_if_small(paths.where("is_new")), "node"
    ).select(
        col("next_node").alias("node"),
        _path(distance + col("length"), hops + 1, origin, True),
    )
    unsettled = paths.where(~is_settled).select(
        "node", _path(distance, hops, origin, False)
    )
    best_paths = shared(
        unsettled.union(extended).groupBy("node").agg(F.min("path").alias("path"))
    )
    best_paths = with_membership(
        best_paths, done.select("node"), "is_done", usually=False
    )
    return best_paths.where(~col("is_done")).select("node", "path.*")


def _path(distance: Column, hops: Column, origin: Column, is_new: bool) -> Column:
    """Build a path struct. Existing paths sort before equal new ones, so cyclic graphs converge."""
    return struct(
        distance.cast("bigint").alias("distance"),
        hops.alias("hops"),
        origin.alias("origin"),
        lit(is_new).alias("is_new"),
    ).alias("path")
