"""Spark session settings used by the warehouse jobs.

On a cluster the session normally comes from the platform; ``configure``
pins the UTC session zone the jobs rely on and fills in adaptive execution
settings only where the cluster has not set them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs depend on for correct and scalable results.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session.

    Times are interpreted in UTC, always. Adaptive execution and Arrow are only
    switched on where the session has not set them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tavola") -> SparkSession:
    """A local session for development and tests (UI off, small shuffles)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``. Only a session whose
    executors run on this machine may do without and gets a scratch folder;
    elsewhere a machine-local folder would lose data, so this raises.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tavola-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint directory for a written table."""
    base = _job_folder.get() or ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made by ``scratch_path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Within this block, written tables lie in one folder, which is deleted at the end.

    For jobs that store their results; a lazy result may still need its tables.
    """
    folder = scratch_path(spark, "job")
    token = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(token)
        delete_own_folder(spark, folder)


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows that one job reads several times to the shared folder, and read them from there.

    A lost executor loses nothing, and no later query takes these rows for its own, as it may a cache's.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class WrittenSteps:
    """The steps of an iterative job, each written to the shared folder in place of the one before."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._count = spark, scratch_path(spark, name), 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Write a step, which may read the step before, delete that one, and read the new one."""
        path = f"{self._folder}/{self._count}"
        rows.write.parquet(path)
        if self._count:
            delete_own_folder(self._spark, f"{self._folder}/{self._count - 1}")
        self._count += 1
        return self._spark.read.schema(rows.schema).parquet(path)
