"""Dense 1..N numbering of a DataFrame in a given order, without one-task windows.

A global ``row_number()`` sorts every row through a single task. Here the
rows are range-partitioned by the order, each partition is numbered locally,
and a small table of per-partition counts (one row per partition) supplies
the offsets, so the work stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.session import ensure_checkpoint_dir


def dense_sequence(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ties broken by the order columns only).

    The ranges are drawn from a sample, so the dealt-out rows are written once;
    rows and counts then speak of the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
