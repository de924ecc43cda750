"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint, and documents whose fingerprints
differ in a few bits are linked. Every link is found: of ``max_bits + s`` blocks that
the bits are cut into, two linked fingerprints share at least ``s``.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.components import connected_components
from tavola.llm.inputs import read_corpus_table, row_key
from tavola.session import ensure_checkpoint_dir

BITS = 64
# Blocks are cut so that unrelated fingerprints share one with about this many others at most.
CHANCE_PARTNERS = 256
# A block value that more fingerprints share is searched through flipped bits, not pair by pair.
CROWD = 2048

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    bit is set if more than half of the shingles' XXH64 hashes have it; a text
    with fewer words than a shingle counts as one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1:] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * seen.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of a column."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return prints(text)


def _block_masks(n_blocks: int, shared: int) -> list[int]:
    """For each choice of ``shared`` blocks out of ``n_blocks``, a mask of their bits."""
    cuts = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def block_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """The masks by which fingerprints are joined.

    More fingerprints get finer cuts that share more bits, so the number of
    chance partners stays bounded at every size; each cut finds all links.
    """
    shared = 1
    while True:
        masks = _block_masks(max_bits + shared, shared)
        if n_fingerprints >> min(mask.bit_count() for mask in masks) <= CHANCE_PARTNERS:
            return masks
        shared += 1


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(radius: int) -> Column:
    """All masks of up to ``radius`` bits."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return F.explode(F.array(*(F.lit(_signed(mask)) for mask in masks)))


def linked_fingerprints(prints: DataFrame, n_fingerprints: int, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) of at most ``max_bits`` bits apart.

    Returns pairs ``a``, ``b`` that connect exactly the fingerprints that such
    links connect. In ordinary blocks each link is a pair. A block shared by a
    crowd, such as thousands of slightly edited copies, would have a pair for
    every two members; there, each member is tied to the smallest fingerprint
    around every point within half the distance, which grows in proportion.
    """
    masks = block_masks(n_fingerprints, max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                     for i, mask in enumerate(masks)))
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.block", "key.bits")
    crowds = (keyed.groupBy("block", "bits").count().where(F.col("count") > CROWD)
              .select("block", "bits").checkpoint())
    calm = keyed.join(crowds, ["block", "bits"], "left_anti")
    a, b = calm.withColumnRenamed("fp", "a"), calm.withColumnRenamed("fp", "b")
    pairs = a.join(b, ["block", "bits"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")

    crowded = keyed.join(crowds, ["block", "bits"], "left_semi").select("fp").distinct()
    # Two fingerprints are linked if and only if some point is within these distances of both.
    near = crowded.select("fp", _flips(max_bits // 2).alias("flip"))
    far = near if max_bits % 2 == 0 else crowded.select("fp", _flips(max_bits - max_bits // 2).alias("flip"))
    point = F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
    hubs = near.select("fp", point).groupBy("point").agg(F.min("fp").alias("b"))
    tied = (far.select(F.col("fp").alias("a"), point).join(hubs, "point").where("a <> b")
            .select("a", "b").distinct())
    return pairs.unionByName(tied)


def _components(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Key and ``fp`` of every row, ``component`` of every fingerprint, ``first`` key of every component.

    Keys with a doc_id come before those without.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = documents.select(row_key().alias("key"), fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    order = F.struct(F.isnull("key.doc_id").alias("unnamed"), F.col("key"))
    distinct = prints.groupBy("fp").agg(F.min(order).alias("first")).checkpoint()
    links = linked_fingerprints(distinct.select("fp"), distinct.count(), max_bits)
    groups = (distinct.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")).checkpoint())
    firsts = groups.groupBy("component").agg(F.min("first").alias("first")).select("component", F.col("first.key").alias("first"))
    return prints, groups.select("fp", "component"), firsts


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest doc_id reachable. Null and blank texts have
    fingerprint 0 and form a group like any other; rows without a doc_id take part,
    but name a group only if it has no other id (then null). An empty table
    gives an empty result.
    """
    prints, groups, firsts = _components(documents, shingle_words, max_bits)
    named = groups.join(firsts, "component").select("fp", F.col("first.doc_id").alias("component_id"))
    return prints.join(named, "fp").select("key.doc_id", F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one that names it. All columns stay as they came.

    Every group keeps one, also where ids repeat or are missing: documents are told apart by id
    and text. A row without a doc_id is kept only where its whole group has none.
    """
    _, _, firsts = _components(documents, shingle_words, max_bits)
    names = documents.columns
    rows = (documents.select(row_key().alias("key"), F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"))
            .join(firsts.select(F.col("first").alias("key")), "key", "left_semi"))
    return rows.dropDuplicates(["key"]).select(*(F.col(f"row.`{name}`") for name in names))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
