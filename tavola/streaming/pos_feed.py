"""Continuous loading of change files and the point-of-sale feed.

One streaming query reads four landing folders (change files and the POS
sessions, order lines and payments) as a single stream, so a tick always sees
the changes and the deliveries that arrived together, and applies the changes
before that tick's facts. Each tick (``foreachBatch``) stores its rows, refreshes the
warehouse tables and commits both at once, with its number. A tick that is
repeated after a stop finds its number and does nothing.

A tick reads the order lines and payments of the months that it touches: those of
its own rows and of sessions that may have expired since, and with changes of
dimensions also all months since the earliest of them. Their facts are those of a
batch load, so it does not matter how the input is split into ticks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tavola.plans import dimensions as dm
from tavola.plans.changes import load_change_files, quarantine_bad_changes
from tavola.plans.warehouse_load import month_of, refresh_warehouse
from tavola.session import intermediate_tables, scratch_path, written
from tavola.sources.tables import SCHEMAS, table_files
from tavola.sources.warehouse import Load, Warehouse

KINDS = ["change_feed", "pos_sessions", "pos_order_lines", "pos_payments"]
TICK = "30 seconds"


@dataclass
class Landing:
    """Where one kind of input lands: a folder and a file-name pattern within it."""

    folder: str
    pattern: str = "*.parquet"


def _landing(spark: SparkSession, kind: str, where: Landing) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[kind]).option("pathGlobFilter", where.pattern)
            .option("recursiveFileLookup", "true").parquet(where.folder)
            .withColumn("kind", F.lit(kind)))


def table_landing(spark: SparkSession, data_dir: str, kinds: list[str] = KINDS) -> dict[str, Landing]:
    """Landing spec for tables stored as ``<data_dir>/<kind>.parquet``, each a file or a folder of files."""
    return {kind: Landing(*table_files(spark, data_dir, kind)) for kind in kinds}


def landing_stream(spark: SparkSession, landing: dict[str, Landing]) -> DataFrame:
    """The landing folders as one stream; each row keeps its own columns and a ``kind``.

    The four schemas share only ``session_key`` and ``snapshot_at`` (same types),
    so a by-name union with missing columns filled by NULL loses nothing.
    """
    parts = [_landing(spark, kind, landing[kind]) for kind in KINDS if kind in landing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _typed(batch: DataFrame, kind: str) -> DataFrame:
    names = SCHEMAS[kind].fieldNames()
    if "kind" not in batch.columns or not set(names) <= set(batch.columns):
        return batch.sparkSession.createDataFrame([], SCHEMAS[kind])
    return batch.filter(F.col("kind") == kind).select(*names)


# The time by which each kind of delivery is stored.
TIMES = {"pos_sessions": "created", "pos_order_lines": "order_time", "pos_payments": "paid_time"}
EARLIEST = "1900-01-01 00:00:00"


class StoredFeeds:
    """All that a load has stored of each feed; of lines and payments, only those of ``months`` if given."""

    def __init__(self, load: Load, months: list[int] | None):
        self.spark, self._load, self._months = load.warehouse.spark, load, months

    def __getattr__(self, kind: str) -> DataFrame:
        if kind not in KINDS:
            raise AttributeError(kind)
        if f"raw_{kind}" not in self._load.state["tables"]:
            return self.spark.createDataFrame([], SCHEMAS[kind])
        rows = self._load.table(f"raw_{kind}")
        if self._months is not None and kind in ("pos_order_lines", "pos_payments"):
            rows = rows.where(F.col("month").isin(self._months))
        return rows.select(*SCHEMAS[kind].fieldNames())


class PosFeedLoader:
    """The per-tick work of the POS stream (``foreachBatch`` callback)."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load = Load(self.warehouse)
        settings = load.state["settings"]
        if settings.get("tick", -1) >= batch_id:
            return
        with intermediate_tables(self.warehouse.spark):
            batch = written(batch, "tick")
            tick = {kind: _typed(batch, kind) for kind in KINDS}
            arrived = {row.kind for row in batch.select("kind").distinct().collect()}
            for kind in sorted(arrived):
                rows = tick[kind]
                load.append(f"raw_{kind}", rows.withColumn("month", month_of(TIMES[kind])) if kind in TIMES else rows,
                            by_month=kind in TIMES)
            before = settings.get("now", EARLIEST)
            latest = tick["pos_sessions"].agg(F.max("snapshot_at")).first()[0]
            now = max(before, latest.strftime("%Y-%m-%d %H:%M:%S") if latest else before)
            dimensions = None
            if "change_feed" in arrived or "prod_items_history" not in load.state["tables"]:
                dimensions = self._apply_changes(load)
            if arrived & set(TIMES) or "raw_pos_order_lines" in load.state["tables"]:
                months = self._touched_months(load, tick, before)
                refresh_warehouse(load, StoredFeeds(load, months), now, dimensions, months)
            settings |= {"tick": batch_id, "now": now}
            load.commit()

    @staticmethod
    def _apply_changes(load: Load) -> tuple[DataFrame, dm.Histories]:
        """All accepted changes so far and their histories, after noting what became of each change."""
        feed = StoredFeeds(load, None).change_feed
        accepted = written(load_change_files(feed), "accepted-changes")
        load.put("rejected_changes", quarantine_bad_changes(feed))
        histories = dm.build_histories(accepted)
        load.put("applied_changes", dm.apply_change_batch(accepted, histories))
        return accepted, histories

    @staticmethod
    def _touched_months(load: Load, tick: dict[str, DataFrame], before: str) -> list[int]:
        """Months whose facts this tick may change; 0 stands for rows without a valid time."""
        times = [("pos_sessions", "created"), ("pos_sessions", "expires"), ("pos_order_lines", "order_time"),
                 ("pos_payments", "paid_time")]
        own = reduce(DataFrame.union, (tick[kind].select(month_of(time).alias("month")) for kind, time in times))
        touched = {0, *(row.month for row in own.distinct().collect())}
        changed = load_change_files(tick["change_feed"]).agg(F.min("change_time")).first()[0]
        # Sessions that were open at the last tick may have expired since.
        since = min([dt.datetime.fromisoformat(before) - dt.timedelta(days=1), *([changed] if changed else [])])
        stored = {part["month"] for kind in TIMES for part in
                  load.state["tables"].get(f"raw_{kind}", {"parts": {}})["parts"].values()}
        return sorted(touched | {month for month in stored if month >= since.year * 100 + since.month})


def start_pos_feed(spark: SparkSession, landing: dict[str, Landing], warehouse: Warehouse,
                   checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the loader: every 30 seconds, or once over what has landed (catch-up)."""
    writer = (landing_stream(spark, landing).writeStream
              .foreachBatch(PosFeedLoader(warehouse).process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=TICK)
    return writer.start()


SALE_COLUMNS = ["session_guid", "order_time", "line_key", "quantity_sold", "price",
                "dim_date_id", "dim_time_id", "original_item_id", "item_version_from"]


def run_catch_up(spark: SparkSession, landing: dict[str, Landing], base: str) -> Warehouse:
    """Process everything that has landed, then stop; returns the warehouse.

    Running it again with the same ``base`` resumes from the checkpoint and
    processes only files that landed since.
    """
    warehouse = Warehouse(spark, f"{base.rstrip('/')}/warehouse")
    start_pos_feed(spark, landing, warehouse, f"{base.rstrip('/')}/checkpoint", available_now=True).awaitTermination()
    return warehouse


def stream_pos_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the POS feed of ``data_dir`` as a stream and return the loaded sales."""
    warehouse = run_catch_up(spark, table_landing(spark, data_dir), scratch_path(spark, "pos-feed"))
    return warehouse.table("item_sales_fact").select(*SALE_COLUMNS)


def stream_change_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change files of ``data_dir`` as a stream; return each change's outcome."""
    warehouse = run_catch_up(spark, table_landing(spark, data_dir, ["change_feed"]), scratch_path(spark, "change-feed"))
    return warehouse.table("applied_changes").drop("load_id", "load_timestamp")
