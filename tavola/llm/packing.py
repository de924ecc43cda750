"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.bin_completion import Filling, pack
from tavola.llm.inputs import read_corpus_table
from tavola.llm.token_files import crc32_of_ids
from tavola.llm.tokenizing import default_tokenizer, encoder
from tavola.session import scratch_path

SEQUENCE_TOKENS = 1024
END_ID = 2


def write_pieces(documents: DataFrame, path: str, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> None:
    """Tokenize whole texts, once, and write them in pieces of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``, so a null or empty text is one token. Only longer documents
    are cut: all pieces but the first are full. Each piece is numbered among the
    pieces of its length that its task wrote (``part``, ``part_rank``), from which
    ``place_pieces`` tells them apart.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), np.array([end_id], dtype=np.uint32).tobytes()
        part, written = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                texts, rows = [], []
                for row, text in enumerate(some.column("text")):
                    texts.append(ids_of(text.as_py()) + end)
                    total = len(texts[-1]) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((row, piece, start, stop - start, written[stop - start]))
                        written[stop - start] += 1
                row, piece, start, length, rank = np.array(rows, dtype=np.int64).T
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(length)]), type=pa.int32()),
                    pa.array(np.frombuffer(b"".join(texts), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row)), pa.array(piece, type=pa.int32()), pa.array(start),
                     pa.array(length), pa.array(np.full(len(rows), part), type=pa.int32()), pa.array(rank), tokens],
                    names=["doc_id", "piece", "start", "length", "part", "part_rank", "token_ids"])

    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, part int, part_rank long, token_ids array<int>")
    pieces.write.option("compression", "zstd").parquet(path)


class Places:
    """Tells the place of the n-th piece of a length from the chosen fillings."""

    def __init__(self, fillings: list[Filling], capacity: int):
        rows, used, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
        for sizes, bins in fillings:
            offset = 0
            for size in sorted(set(sizes), reverse=True):
                per_bin = sizes.count(size)
                rows.append((size, used[size], per_bin, sequence, offset))
                used[size] += per_bin * bins
                offset += per_bin * size
            sequence += bins
        rows.sort()
        self.size, self.first, self.per_bin, self.sequence, self.offset = np.array(
            rows or [(0, 0, 1, 0, 0)], dtype=np.int64).T

    def __call__(self, length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Runs are sorted by size and first rank; numbers of pieces stay below 2**50.
        run = np.searchsorted(self.size * 2 ** 50 + self.first, length * 2 ** 50 + rank, side="right") - 1
        step = rank.to_numpy() - self.first[run]
        return pd.DataFrame({"sequence_id": self.sequence[run] + step // self.per_bin[run],
                             "offset": self.offset[run] + step % self.per_bin[run] * self.size[run]})


def place_pieces(rows: DataFrame, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, using as few sequences as can be found.

    ``pieces`` is the table that ``write_pieces`` wrote; ``rows`` has ``length``,
    ``part`` and ``part_rank`` of its pieces and whatever else is wanted of them. The
    packing is worked out from the number of pieces of each length, at most
    ``capacity`` numbers, by bin completion. Sequences are filled from offset 0 without gaps.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = Places(pack(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return places(length, rank)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (pieces.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before_part")))
    return (rows.join(parts, ["length", "part"])
            .withColumn("place", place("length", F.col("before_part") + F.col("part_rank")))
            .select(*(f"`{name}`" for name in rows.columns if name not in ("part", "part_rank")),
                    "place.sequence_id", "place.offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Join placed pieces with their ``token_ids`` into rows of ``sequence_id``, ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts.getField("token_ids")).alias("token_ids"))


def packed_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pieces of all documents with their places and the CRC-32 of their ids, but without the ids."""
    spark = documents.sparkSession
    path = scratch_path(spark, "token-pieces")
    write_pieces(documents, path, default_tokenizer())
    pieces = spark.read.parquet(path)
    return place_pieces(crc32_of_ids(pieces), pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
