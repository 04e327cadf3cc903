"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter. Returns ``node, root``. Nodes without a link to
    another node are absent; an empty table gives an empty result.

    Alternates two steps until no edge changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    edges become one star per component in a number of steps that grows with
    the logarithm of its size. A hub's edges are reduced by a combining
    aggregate and a join, so no task needs them all.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges, seen = stored(edges, "components"), None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = stored(_to_smallest(_to_smallest(edges, both_ways=True), both_ways=False), "components")
    star = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return star.unionByName(star.select(F.col("root").alias("node"), "root").distinct())


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Relink neighbours to the smallest of a node's neighbourhood.

    With ``both_ways`` a node sees all its neighbours and relinks the larger
    ones; without, it sees the smaller ones and relinks them and itself.
    """
    seen = edges.union(edges.select("v", "u")).toDF("u", "v") if both_ways else edges
    lowest = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = seen.join(lowest, "u")
    if both_ways:
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
    return moved.where("u != v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF)))).first())
