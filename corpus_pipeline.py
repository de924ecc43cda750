"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.boilerplate_lines import remove_boilerplate_lines
from tavola.llm.decontamination import without_leaks
from tavola.llm.inputs import read_corpus_table
from tavola.llm.near_duplicates import without_near_duplicates
from tavola.llm.packing import packed_pieces
from tavola.llm.toxicity_classifier import DECISION_SCORE, toxicity_score, train_toxicity
from tavola.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier accepts."""
    model = train_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < DECISION_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, without the lines that many sources repeat."""
    return remove_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without benchmark passages."""
    return without_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of fixed length."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
