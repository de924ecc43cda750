"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.session import ensure_checkpoint_dir


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest of u and all of u's partners as ``low``.

    The minimum is aggregated before the shuffle and joined back, so a hub with
    very many partners is never gathered in one task.
    """
    lows = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return pairs.join(lows, "u")


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_smallest(both).where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    linked = _with_smallest(pairs)
    return (linked.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(linked.select("u", F.col("low").alias("v")))
            .where("u > v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has two long columns, the ends of each link; loops, repeats and
    either direction are fine, rows with a null end are ignored. Returns
    ``node``, ``component`` for every node that has a link to another node; no
    edges give an empty table.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each
    node points straight at its component's smallest node. The number of rounds
    grows with the logarithm of the size of the largest component, and each
    round is written to the shared checkpoint folder, so a lost executor costs
    one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one, other = (F.col(f"`{name}`") for name in edges.columns)
    pairs = (edges.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v"))
             .where(one.isNotNull() & other.isNotNull()).where("u > v").distinct())
    before = None
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
