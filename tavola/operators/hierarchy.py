"""Totals over all levels of a hierarchy in which every node has at most one parent.

Pointers double in each round (to the parent, then two, four, ... levels up), so a hierarchy of
any depth takes a few joins, and no list of all pairs of ancestor and descendant is made. Nodes
whose parents form a ring are below each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.session import WrittenSteps


def rings(links: DataFrame) -> DataFrame:
    """Nodes that lead back to themselves, with the smallest node of their ring: ``node``, ``ring``.

    ``links`` has ``node`` and ``parent``; parents that are no node may stand in it.
    """
    steps = WrittenSteps(links.sparkSession, "rings")
    jumps = steps.write(links.select("node", F.col("parent").alias("up"), F.col("node").alias("low")))
    before = None
    while True:
        # Nodes with fewer ancestors than that drop out; what lies 2, 4, 8, ... levels up shrinks to the rings.
        state = jumps.agg(F.count("*"), F.count_distinct("up"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if not state[0] or state == before:
            ends = jumps.select(F.col("up").alias("node")).distinct()
            return jumps.join(ends, "node", "left_semi").select("node", F.col("low").alias("ring"))
        before = state
        ahead = jumps.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("low").alias("next_low"))
        jumps = steps.write(jumps.join(ahead, "up").select(
            "node", F.col("further").alias("up"), F.least("low", "next_low").alias("low")))


def _with_descendants(nodes: DataFrame, totals: list[str]) -> DataFrame:
    """Add to each node's ``totals`` those of all nodes below it; ``up`` is the parent, null at the top."""
    steps = WrittenSteps(nodes.sparkSession, "descendants")
    nodes = steps.write(nodes)
    while not nodes.where("up IS NOT NULL").isEmpty():
        below = (nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node"))
                 .agg(*(F.sum(name).cast(nodes.schema[name].dataType).alias(f"more_{name}") for name in totals)))
        ahead = nodes.select(F.col("node").alias("up"), F.col("up").alias("further"))
        added = [F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in totals]
        nodes = steps.write(nodes.join(ahead, "up", "left").join(below, "node", "left").select(
            "node", F.col("further").alias("up"), *(
                total.cast(nodes.schema[name].dataType).alias(name) for total, name in zip(added, totals))))
    return nodes


def totals_below(nodes: DataFrame, totals: list[str]) -> DataFrame:
    """Per node, the sum of each of ``totals`` over all nodes below it, itself never included.

    ``nodes`` has unique ``node``, ``parent`` and the columns to sum. A parent that is null or
    no node leads nowhere.
    """
    known = nodes.select(F.col("node").alias("parent"))
    links = nodes.select("node", "parent").join(known, "parent", "left_semi")
    ring = rings(links)
    # Each ring member becomes the top of what hangs below it outside the ring.
    own = nodes.join(links.join(ring, "node", "left_anti").select("node", F.col("parent").alias("up")), "node", "left")
    summed = _with_descendants(own.select("node", "up", *totals), totals).drop("up").join(ring, "node", "left")
    rounds = (summed.where("ring IS NOT NULL").groupBy("ring")
              .agg(*(F.sum(name).cast(nodes.schema[name].dataType).alias(f"ring_{name}") for name in totals)))
    mine = nodes.select("node", *(F.col(name).alias(f"own_{name}") for name in totals))
    return summed.join(rounds, "ring", "left").join(mine, "node").select("node", *(
        (F.coalesce(f"ring_{name}", name) - F.col(f"own_{name}")).cast(nodes.schema[name].dataType).alias(name)
        for name in totals))
