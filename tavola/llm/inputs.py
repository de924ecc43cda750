"""Reading the corpus tables and naming their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``, ``labels``) of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key() -> Column:
    """Names a document by id and text, as ids may repeat or be null.

    A struct, so that null ids and texts compare as equal in joins and groups.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
