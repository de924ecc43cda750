"""Compressing vectors into short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Lloyd's algorithm fits the codebooks. All
arithmetic is on integers, so results don't depend on the order of rows or tasks.

An entry that no longer moves keeps its distance to every part. A part assigned to
such an entry therefore compares the entries that moved with its stored distance,
and only the parts of moved entries look at all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.llm.inputs import read_corpus_table
from tavola.session import WrittenSteps

N_PARTS, N_ENTRIES, N_ROUNDS = 8, 16, 6
SCALE = 4096


def whole_components(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(places of the usable vectors, their components times ``scale``, rounded down, one row each).

    Unusable are null and empty vectors and those with a null, NaN or infinite component.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return filled, np.zeros((0, 0), dtype=np.int64)
    size = int(lengths[filled[0]])
    if (lengths[filled] != size).any():
        raise ValueError("all vectors must have the same length")
    values = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    # Squared distances of whole vectors must fit into 63 bits.
    if scaled.size and np.abs(scaled).max() >= np.sqrt(2.0 ** 61 / size):
        raise ValueError("components are too large for exact distances")
    return filled[finite], scaled.astype(np.int64)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part (row) to every entry (column)."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
    """Update the nearest entry and its distance in place, given which entries ``moved``.

    Of equally near entries the lowest counts.
    """
    stale = moved[codes]
    if stale.any():
        found = squared_distances(parts[stale], book)
        codes[stale] = nearest = found.argmin(axis=1)
        distances[stale] = found[np.arange(len(found)), nearest]
    rows, entries = np.flatnonzero(~stale), np.flatnonzero(moved)
    if len(rows) and len(entries):
        found = squared_distances(parts[rows], book[entries])
        nearest = found.argmin(axis=1)
        distance, entry = found[np.arange(len(found)), nearest], entries[nearest]
        closer = (distance < distances[rows]) | ((distance == distances[rows]) & (entry < codes[rows]))
        codes[rows[closer]], distances[rows[closer]] = entry[closer], distance[closer]


def _matrix(column: pa.Array, dtype: type, rows: int) -> np.ndarray:
    """A writable matrix from a column of equally long binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(rows, -1).copy()


def _cells(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


@dataclass
class Codebooks:
    """The entries of every part (part, entry, position), and which of them moved last."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bring the stored codes and distances up to date."""
        for batch in batches:
            n, n_parts = batch.num_rows, len(self.entries)
            if not n:
                continue
            parts = _matrix(batch["vector"], np.int32, n).astype(np.int64).reshape(n, n_parts, -1)
            codes, distances = _matrix(batch["codes"], np.uint8, n), _matrix(batch["distances"], np.int64, n)
            for p in range(n_parts):
                reassign(parts[:, p], codes[:, p], distances[:, p], self.entries[p], self.moved[p])
            for name, column in {"codes": _cells(codes), "distances": _cells(distances),
                                 "error": pa.array(distances.sum(axis=1))}.items():
                batch = batch.set_column(batch.schema.get_field_index(name), name, column)
            yield batch

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per entry, the number of its parts and their sum: one row per entry and task."""
        n_parts, n_entries, size = self.entries.shape
        found = np.zeros((n_parts * n_entries, size + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch["vector"], np.int32, batch.num_rows).reshape(batch.num_rows, n_parts, size)
            slots = _matrix(batch["codes"], np.uint8, batch.num_rows) + np.arange(n_parts) * n_entries
            for p in range(n_parts):
                order = np.argsort(slots[:, p], kind="stable")
                used, first = np.unique(slots[order, p], return_index=True)
                found[used, 1:] += np.add.reduceat(parts[order, p].astype(np.int64), first, axis=0)
                found[used, 0] += np.diff(np.append(first, len(order)))
        slots, places = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(places), pa.array(found[slots, places])],
                                         names=["slot", "place", "total"])

    def updated(self, assigned: DataFrame) -> Codebooks:
        """Every entry at the mean of its parts, rounded down; entries without parts stay."""
        rows = (assigned.select("vector", "codes").mapInArrow(self.totals, "slot long, place long, total long")
                .groupBy("slot", "place").agg(F.sum("total").alias("total")).collect())
        n_parts, n_entries, size = self.entries.shape
        totals = np.zeros((n_parts * n_entries, size + 1), dtype=np.int64)
        for row in rows:
            totals[row.slot, row.place] = row.total
        totals = totals.reshape(n_parts, n_entries, size + 1)
        counts = totals[..., :1]
        entries = np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), self.entries)
        return Codebooks(entries, (entries != self.entries).any(axis=2))


def vector_codes(vectors: DataFrame, n_parts: int = N_PARTS, n_entries: int = N_ENTRIES, n_rounds: int = N_ROUNDS,
                 scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Returns vec_id, label, ``codes`` (one byte per part), ``distances`` (64-bit integers, one
    per part) and ``error``, their sum. The codebooks start from the vectors with the smallest
    ids. Null, empty and non-finite vectors are left out; repeated rows count and return each
    time; null ids come after all others. With fewer vectors than entries there are fewer
    entries, and without any vector the result is empty. Vectors of different lengths, or of a
    length that the parts don't divide, raise an error.

    Each round writes the codes to the shared folder, in place of the round before.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    steps = WrittenSteps(vectors.sparkSession, "vector-codes")
    fields = vectors.select("vec_id", "label").schema.fields
    schema = T.StructType([*fields, T.StructField("vector", T.BinaryType()), T.StructField("codes", T.BinaryType()),
                           T.StructField("distances", T.BinaryType()), T.StructField("error", T.LongType())])

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = whole_components(batch["embedding"], scale)
            if len(places):
                if values.shape[1] % n_parts:
                    raise ValueError(f"vectors of {values.shape[1]} components have no {n_parts} equal parts")
                ids = batch.select(["vec_id", "label"]).take(pa.array(places))
                blank = np.zeros((len(places), n_parts), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, _cells(values.astype(np.int32)), _cells(blank.astype(np.uint8)), _cells(blank),
                     pa.array(blank[:, 0])], names=schema.names)

    state = steps.write(vectors.select("vec_id", "label", "embedding").mapInArrow(prepared, schema))
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(n_entries).collect()
    if not first:
        return state.drop("vector"), Codebooks(np.zeros((n_parts, 0, 0), dtype=np.int64), np.zeros((n_parts, 0), dtype=bool))
    entries = np.stack([np.frombuffer(row.vector, dtype=np.int32) for row in first]).astype(np.int64)
    entries = entries.reshape(len(first), n_parts, -1).transpose(1, 0, 2)
    books = Codebooks(np.ascontiguousarray(entries), np.ones(entries.shape[:2], dtype=bool))
    for _ in range(n_rounds):
        state = steps.write(state.mapInArrow(books.assign, schema))
        books = books.updated(state)
        if not books.moved.any():
            break
    return steps.write(state.mapInArrow(books.assign, schema)).drop("vector"), books


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding in hexadecimal, its error, and the error of all embeddings with its label."""
    coded, books = vector_codes(read_corpus_table(spark, data_dir, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(books.digest()).alias("codebooks_sha256")))
