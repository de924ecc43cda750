"""Removal of lines that many sites repeat: notices, menus, shared footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table, row_key
from tavola.session import ensure_checkpoint_dir

# HyperLogLog sketches with 2**10 registers; their relative standard error is about 3 %.
LOG_REGISTERS = 10
STANDARD_ERROR = 0.033


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """One row per line that holds a letter or digit: its row's key, position, site and hash."""
    line = F.trim(F.lower("line"))
    return (documents.select(row_key().alias("key"),
                             F.coalesce(F.col(f"`{site}`").cast("string"), F.lit("")).alias("site"),
                             F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .where(line.rlike(r"[\p{L}\p{N}]"))
            .select("key", "site", "position", F.xxhash64(line).alias("line_hash")))


def boilerplate_lines(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sites.

    Returns ``line_hash`` and ``first``, the line's first place in the corpus by
    doc_id. A HyperLogLog sketch of the sites is kept per line and merged as rows are
    aggregated. Lines whose estimate lies within three standard errors of the
    threshold are counted exactly before the decision.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines = _lines(documents, site)
    margin = 3 * STANDARD_ERROR * min_sites
    spread = (lines.groupBy("line_hash")
              .agg(F.hll_sketch_agg("site", LOG_REGISTERS).alias("sketch"),
                   F.min(F.struct("key", "position")).alias("first"))
              .select("line_hash", "first", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites - margin).checkpoint())
    clear = spread.where(F.col("sites") > min_sites + margin)
    close = spread.where(F.col("sites") <= min_sites + margin)
    counted = (lines.join(close.select("line_hash"), "line_hash", "left_semi")
               .select("line_hash", "site").distinct().groupBy("line_hash").count()
               .where(F.col("count") >= min_sites))
    return clear.unionByName(close.join(counted, "line_hash", "left_semi")).select("line_hash", "first")


def remove_boilerplate_lines(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Drop lines found on at least ``min_sites`` sites, except at their first place.

    ``documents`` needs ``doc_id``, ``text`` and the ``site`` column. All rows
    and columns come back; only ``text`` changes. Lines are compared without case
    and outer white space, however short they are; lines without a letter or digit,
    such as empty ones and rules, are layout and stay. Because the first place keeps its line, a text that many
    sites copied survives once. A null site counts as one site; null and empty
    texts stay as they are; repeated rows are treated alike.
    """
    frequent = boilerplate_lines(documents, site, min_sites)
    drops = (_lines(documents, site).join(frequent, "line_hash")
             .where(F.struct("key", "position") != F.col("first"))
             .groupBy("key").agg(F.collect_set("position").alias("dropped")))
    names = documents.columns
    rows = documents.select(row_key().alias("key"), F.col("text").alias("old_text"),
                            F.struct(*(F.col(f"`{name}`") for name in names if name != "text")).alias("rest"))
    kept = F.filter(F.split("old_text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("old_text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(drops, "key", "left").select(
        *(text.alias(name) if name == "text" else F.col(f"rest.`{name}`") for name in names))


def remove_boilerplate_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    return remove_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
