"""Token ids in Parquet files that allow reading only some columns or documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table
from tavola.llm.tokenizing import default_tokenizer, encoder
from tavola.session import scratch_path

END_ID = 0

# Token ids repeat, so they are stored as numbers in a dictionary; ids and counts in
# ascending order are stored as differences. Pages of few rows and their index let a
# reader skip to single documents.
FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_row": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def _list_of(flat: np.ndarray, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], type=pa.int32()), pa.array(flat, type=pa.int32()))


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write it, in ascending doc_id order, to a new folder ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Each row holds ``doc_id``, ``file_row`` (its place in the file), ``n_tokens`` and
    ``token_ids``, which end with ``end_id``. Null and empty texts have only that
    id; rows without a doc_id come first; repeated rows are all written. An
    existing folder is an error.
    """
    def encode(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, row = encoder(tokenizer), np.array([end_id], dtype=np.uint32).tobytes(), 0
        for part in parts:
            # Few documents at a time, so that long texts do not pile up.
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                texts = [ids_of(text.as_py()) + end for text in some.column("text")]
                counts = np.array([len(text) // 4 for text in texts], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.arange(row, row + len(texts))), pa.array(counts),
                     _list_of(np.frombuffer(b"".join(texts), dtype=np.int32), np.cumsum(counts).tolist())],
                    names=["doc_id", "file_row", "n_tokens", "token_ids"])
                row += len(texts)

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    encoded = ordered.mapInArrow(encode, "doc_id long, file_row long, n_tokens long, token_ids array<int>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents, with the name of their ``file``.

    Reading only counts, or a range of doc_id, leaves most token pages unread.
    """
    return spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))


def with_starts(rows: DataFrame, written: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before each one.

    ``rows`` has ``file``, ``file_row`` and ``n_tokens`` of the documents in ``written``, as
    ``read_token_files`` gives it, and whatever else is wanted of them. Whole
    files are summed up first, from their counts alone, so that no task handles
    more than one file's rows.
    """
    files = written.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy(F.asc_nulls_first("first_id"), "file")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_file = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("file_row")) - F.col("n_tokens")
    return (rows.join(files.select("file", before.alias("before_file")), "file")
            .withColumn("start", F.col("before_file") + in_file).drop("before_file"))


def crc32_of_ids(ids: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    position = ids.columns.index("token_ids")
    fields = [f"`{name}` {kind}" if name != "token_ids" else "ids_crc32 long" for name, kind in ids.dtypes]

    def digest(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = part.column(position)
            flat = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            cuts = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())], type=pa.int64())
            columns = [sums if i == position else column for i, column in enumerate(part.columns)]
            names = ["ids_crc32" if name == "token_ids" else name for name in part.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return ids.mapInArrow(digest, ", ".join(fields))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return where each lies, with a checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, default_tokenizer())
    written = read_token_files(spark, path)
    return with_starts(crc32_of_ids(written), written).select("doc_id", "start", "n_tokens", "ids_crc32")
