"""Benchmark passages leaked into the corpus, found with DataFrame functions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table, row_key
from tavola.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Of 12,000 copies of that similarity, none differed from its item in more than 23 of 64 fingerprint bits.
MAX_BITS = 23
# Of eight blocks of eight bits, one differs in at most two bits if all 64 differ in at most MAX_BITS.
BLOCK_BITS, FLIPS = 8, 2
# Up to so many benchmark shingles (about 100 MB) go to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000
# The same for the places in documents where windows start, and for the documents with leaks.
BROADCAST_PLACES = 2_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_shingles(table: DataFrame) -> DataFrame:
    """One row per shingle of the column ``words``, with its ``place`` and hash.

    Fewer words than a shingle make one shingle; no words make none.
    """
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    words = [F.get("words", F.col("place") + i) for i in range(SHINGLE_WORDS)]
    return (table.where(F.size("words") > 0).withColumn("place", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("shingle", F.xxhash64(*words)))


def _simhash(words: Column) -> Column:
    """64-bit SimHash of the words, each weighted by how often it occurs."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def bit_value(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(
            F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda value, bit: value.bitwiseOR(bit_value(bit)))


def _blocks(fingerprint: Column, flips: int) -> Column:
    """Each block of a fingerprint, as (block, bits), with every choice of up to ``flips`` of its bits turned."""
    turned = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(BLOCK_BITS), n)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS)
                                .bitwiseAND(F.lit(2 ** BLOCK_BITS - 1)).alias("bits")) for i in range(64 // BLOCK_BITS)))
    return F.explode(F.flatten(F.transform(blocks, lambda b: F.transform(
        F.array(*map(F.lit, turned)), lambda turn: F.struct(b["block"].alias("block"), b["bits"].bitwiseXOR(turn).alias("bits"))))))


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The different texts of the benchmark; ``item`` tells texts of one or no id apart."""
    words = _words(F.col("text"))
    return (benchmark.select("item_id", words.alias("words")).where("size(words) > 0").distinct()
            .select(F.struct("item_id", F.xxhash64("words").alias("text_hash")).alias("item"), "words",
                    F.size("words").alias("size")))


def _rarest(items: DataFrame) -> DataFrame:
    """The shingles of each item that the fewest items have, just more of them than a similar window can lack.

    A window without any of these cannot reach ``MIN_SIMILARITY``. Wording that many
    items share is thus looked up only for items that consist of little else.
    """
    weights = _with_shingles(items).groupBy("item", "shingle").agg(F.count("*").alias("n"))
    common = weights.groupBy("shingle").agg(F.count("*").alias("n_items"))
    rarer = Window.partitionBy("item").orderBy("n_items", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    return (weights.join(common, "shingle").withColumn("before", F.coalesce(F.sum("n").over(rarer), F.lit(0)))
            .withColumn("total", F.sum("n").over(Window.partitionBy("item")))
            .where((F.col("total") - F.col("before")) / F.col("total") >= MIN_SIMILARITY).select("item", "shingle"))


def _windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows of the documents around the rarest shingles of benchmark items.

    A shared shingle says where the window starts, but for words that were added or left out
    before it: at most a ninth of the item's shingles, or the similarity is too low.
    """
    known = (_with_shingles(items).join(_rarest(items), ["item", "shingle"])
             .select("shingle", "size", F.col("place").alias("offset")).distinct().checkpoint())
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    keyed = documents.select(row_key().alias("key"), _words(F.col("text")).alias("words"))
    shift = F.greatest(F.ceil((F.col("size") - SHINGLE_WORDS + 1) / 9), F.lit(0)).cast("int")
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    starts = (_with_shingles(keyed).select("key", "place", "shingle").join(known, "shingle")
              .select("key", start.alias("start"), "size").distinct()
              .select("key", "size", "start", F.explode(F.sequence(-shift, shift)).alias("by"))
              .groupBy("key", "size", (F.col("start") + F.col("by")).alias("start")).agg(F.min(F.abs("by")).alias("shift"))
              .where("start >= 0").groupBy("key").agg(F.collect_list(F.struct("start", "size", "shift")).alias("spans"))
              .checkpoint())
    # Most documents share nothing with the benchmark: their texts need not be shuffled or sorted.
    if (starts.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_PLACES:
        starts = F.broadcast(starts)
    return (documents.select(row_key().alias("key"), "text").join(starts, "key").dropDuplicates(["key"])
            .select("key", _words(F.col("text")).alias("words"), F.explode("spans").alias("span"))
            .select("key", "span.start", "span.size", "span.shift",
                    F.slice("words", F.col("span.start") + 1, F.col("span.size")).alias("words"))
            .where("size(words) > 0")
            .withColumn("window", F.struct(F.xxhash64("words").alias("words_hash"), F.size("words").alias("n_words"))))


def _similar(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of distinct windows and items alike by fingerprint and then by weighted shingles.

    ``window`` stands for the words of a window, which would otherwise be repeated for each of their shingles.
    """
    prints = windows.select("size", "window", "words").distinct().withColumn("fp", _simhash(F.col("words")))
    item_prints = items.select("item", "size", _simhash(F.col("words")).alias("item_fp"))
    left = prints.select("*", _blocks(F.col("fp"), flips=0).alias("block"))
    right = item_prints.select("*", _blocks(F.col("item_fp"), flips=FLIPS).alias("block"))
    candidates = (left.join(right, ["size", "block"])
                  .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= MAX_BITS)
                  .select("item", "window", "words").dropDuplicates(["item", "window"]))

    weights = _with_shingles(candidates).groupBy("item", "window", "shingle").agg(F.count("*").alias("n"))
    item_weights = _with_shingles(items).groupBy("item", "shingle").agg(F.count("*").alias("item_n"))

    def total(n_words: Column) -> Column:
        return F.greatest(n_words - SHINGLE_WORDS + 1, F.lit(1))

    totals = items.select("item", total(F.col("size")).alias("item_total"))
    shared = (weights.join(item_weights, ["item", "shingle"])
              .groupBy("item", "window").agg(F.sum(F.least("n", "item_n")).alias("shared")))
    return (shared.join(totals, "item")
            .withColumn("similarity", F.col("shared") / (total(F.col("window.n_words")) + F.col("item_total") - F.col("shared")))
            .where(F.col("similarity") >= MIN_SIMILARITY).select("item", "window", "similarity"))


def _leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(documents.sparkSession)
    items = _benchmark_items(benchmark)
    windows = _windows(documents, items).checkpoint()
    return windows.drop("words").join(_similar(windows, items), "window")


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold a benchmark item or something very close to it.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Returns one row per document and
    item, at the closest place: ``doc_id``, ``item_id``, ``start`` (word number
    from 0), ``n_words`` and ``similarity``, the weighted Jaccard similarity of
    five-word shingles, 0.8 or more. Words are compared in lower case without
    punctuation.

    Windows of an item's length, around the rarest shingles that documents share with items,
    get a SimHash fingerprint of their words. Block by block, every item fingerprint within
    ``MAX_BITS`` is found, and the shingles decide. Null or blank texts match nothing; an item of
    fewer than five words matches only a text of just these words. Repeated documents or items
    give one row; different texts under one item_id, or under none, count as items of their own.
    """
    # Of windows alike, the one that lines up with the item counts.
    closest = F.struct("similarity", -F.col("shift"), (-F.col("start")).alias("back"), F.col("window.n_words").alias("n"))
    return (_leaks(documents, benchmark).groupBy("key", "item").agg(F.max(closest).alias("closest"))
            .select("key.doc_id", "item.item_id", (-F.col("closest.back")).alias("start"),
                    F.col("closest.n").alias("n_words"), "closest.similarity"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns as they came."""
    leaked = _leaks(documents, benchmark).select("key").distinct().checkpoint()
    if leaked.count() <= BROADCAST_PLACES:
        leaked = F.broadcast(leaked)
    columns = documents.columns
    keyed = documents.select(row_key().alias("key"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    return keyed.join(leaked, "key", "left_anti").select(*(F.col(f"row.`{c}`") for c in columns))


def leaked_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents, with its place and similarity."""
    return leaked_passages(read_corpus_table(spark, data_dir, "documents"),
                           read_corpus_table(spark, data_dir, "benchmark"))
