"""Connected components of a bipartite graph, in a logarithmic number of Spark rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.session import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _undirected(e: DataFrame) -> DataFrame:
    return e.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    both = _both_ways(e)
    smallest = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    linked = both.filter(F.col("v") > F.col("u")).join(smallest, "u")
    return _undirected(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(e).filter(F.col("v") < F.col("u"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _edge_set(e: DataFrame) -> tuple:
    """Count and two order-free hash sums of distinct edges: equal for equal sets."""
    half = lambda seed: F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(38,0)"))
    return tuple(e.agg(F.count("*"), half(1), half(2)).first())


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` vertex with the smallest ``left`` value of its connected component.

    ``edges`` holds (left, right) pairs; two left vertices are connected when they share a right
    vertex, directly or through others. Each right vertex first becomes a star: its left
    vertices link to its smallest one (a grouped minimum joined back, so the edge count stays
    linear and a right vertex shared by a large share of all edges never emits all pairs). The
    left-vertex graph is then reduced by alternating large-star and small-star steps (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014), which turn every component
    into a star around its smallest vertex in a logarithmic number of rounds, where plain
    min-label propagation needs one round per hop of the longest path. Edges are checkpointed
    every round to the cluster's checkpoint folder, cutting the lineage and letting a lost
    executor resume from the last round; the loop ends when a round changes no edge. The pairs are kept
    the same way, so that ``edges`` is computed once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    hub = pairs.groupBy("r").agg(F.min("l").alias("h"))
    e = _undirected(pairs.join(hub, "r").select(F.col("l").alias("a"), F.col("h").alias("b"))).checkpoint()
    before, now = None, _edge_set(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _edge_set(e)
    centre = e.groupBy("a").agg(F.min("b").alias("g"))
    nodes = pairs.select(F.col("l").alias("u")).distinct()
    return nodes.join(centre, nodes["u"] == centre["a"], "left").select(
        F.col("u").alias(left), F.coalesce("g", "u").alias("group_id")
    )
