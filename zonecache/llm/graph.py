"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecache.sources.storage import store


def _point(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest one among them and the node.

    The smallest neighbour is a partial aggregate and the join has one row per node on one
    side, so a node with very many neighbours is split like any skewed join key.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u")
    if keep_larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.withColumnRenamed("m", "v")
    ).where("u != v")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has a single smaller neighbour or none, and no node has both kinds."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").count() == 0


def connected_components(edges: DataFrame, most_edges: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of the edge list ``(a, b)``.

    The component is the smallest node that links reach. Large-star and small-star steps
    alternate until each node points at its component; every step is written to the shared
    checkpoint folder, so a lost executor costs one step at most. Edges with a null end and
    loops are ignored. ``most_edges`` is a bound on the edges, where one is known.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = pairs.where("a is not null and b is not null and a != b").distinct()
    while True:
        stars = store(now, "components", most_edges)
        if _all_stars(stars):
            break
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = _point(_point(both, keep_larger=True), keep_larger=False).distinct()
        most_edges = 2 * stars.count()  # one for every edge and one for every node with a smaller neighbour
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups``, as ``connected_components`` returns them, after more ``edges`` have joined some.

    Only edges between different groups are followed, with one node for each group. A node
    without a row in ``groups`` is a group of its own.
    """
    between = edges.select("a", "b")
    for end in ("a", "b"):
        known = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        between = between.join(known, end, "left")
    between = between.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
    between = store(between.where("a != b").distinct(), "group-links")
    links = between.count()
    if not links:
        return groups
    joined = connected_components(between, links)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("target"))
    merged = groups.join(moved, "component", "left").select("node", F.coalesce("target", "component").alias("component"))
    return store(merged.unionByName(joined).distinct(), "groups", groups.count() + 2 * links)
