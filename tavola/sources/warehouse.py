"""The stored warehouse: many tables that change together or not at all.

Every load writes into folders of its own (``<table>/load=<id>``, facts also by month), and
then commits all of them with one small file that names the valid folders of every table.
Readers follow the latest such file. A load that stops halfway has committed nothing, so the
tables stay as they were. A partition that a load finds unchanged keeps its old files.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
MONTH = "month"
# The only partition of a table that is not stored by month.
WHOLE = ""


class LoadConflict(RuntimeError):
    """Another load was committed since this one began."""


class Folder:
    """Small files in a folder of any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._path = spark._jvm, path.rstrip("/")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}" if name else self._path)

    def names(self) -> list[str]:
        if not self._files.exists(self._at("")):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._at(""))]

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Write a new file in one step; false if there is one of that name."""
        draft = f".{name}-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(self._at(name)) and self._files.rename(self._at(draft), self._at(name)):
            return True
        self.delete(draft)
        return False

    def delete(self, name: str) -> None:
        self._files.delete(self._at(name), True)


class Warehouse:
    """The tables of one folder as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{COMMITS}")

    def state(self) -> dict:
        """The latest commit: its number, settings, and each table's schema and partitions."""
        numbers = [int(name[:-5]) for name in self._commits.names() if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return {"number": 0, "settings": {}, "tables": {}}
        return json.loads(self._commits.read(f"{max(numbers)}.json"))

    def commit(self, state: dict) -> None:
        number = state["number"] + 1
        if not self._commits.create(f"{number}.json", json.dumps({**state, "number": number})):
            raise LoadConflict(f"commit {number} of {self.root} exists already")

    def table(self, name: str, state: dict | None = None) -> DataFrame:
        """A table's valid rows, with the load that wrote each; filters on ``month`` skip the files of other months."""
        known = (state or self.state())["tables"][name]
        schema = T.StructType.fromJson(known["schema"])
        loads: dict[str, list[int | None]] = defaultdict(list)
        for part in known["parts"].values():
            loads[part["load"]].append(part["month"])
        if not loads:
            return self.spark.createDataFrame([], schema.add("load_id", T.StringType()))
        stored = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        valid = F.lit(False)
        for load, months in loads.items():
            of_load = F.col("load") == load
            valid |= of_load if months == [None] else of_load & F.col(MONTH).isin(months)
        return self.spark.read.schema(stored).parquet(f"{self.root}/{name}").where(valid).withColumnRenamed("load", "load_id")

    def outdated(self) -> list[str]:
        """Folders that no table uses any more; delete them once no reader or load is at work on them."""
        found = []
        for name, table in self.state()["tables"].items():
            used = {f"load={part['load']}" for part in table["parts"].values()}
            found += [f"{self.root}/{name}/{folder}" for folder in Folder(self.spark, f"{self.root}/{name}").names()
                      if folder.startswith("load=") and folder not in used]
        return sorted(found)

    def control(self, state: dict | None = None) -> DataFrame:
        """One row per table: ``tbl``, its ``rows``, and ``amount`` where the table has one."""
        found = []
        for name, table in (state or self.state())["tables"].items():
            parts = table["parts"].values()
            amounts = [Decimal(part["amount"]) for part in parts if part["amount"] is not None]
            has_amount = table["amount"]
            found.append((name, sum(part["rows"] for part in parts), sum(amounts, Decimal(0)) if has_amount else None))
        return self.spark.createDataFrame(found, "tbl string, rows bigint, amount decimal(38,2)")


class Load:
    """New versions of tables, which readers see once the load is committed."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.id = warehouse, uuid.uuid4().hex
        self.state = warehouse.state()

    def put(self, name: str, rows: DataFrame, by_month: bool = False, amount: Column | None = None,
            months: list[int] | None = None) -> None:
        """Make ``rows`` the whole content of a table, or of the given ``months`` of it.

        With ``by_month``, they have a column ``month`` (yyyyMM) and are stored by it. Only
        partitions whose rows differ from the stored ones get new files; they carry the time and
        id of the load. ``amount`` is summed for the control row.
        """
        schema, found = self._write(name, rows, by_month, amount)
        old = self.state["tables"].get(name, {"schema": None, "parts": {}})
        kept = {}
        if old["schema"] == json.loads(schema.json()):
            kept = {part: old["parts"][part] for part, new in found.items()
                    if {**old["parts"].get(part, {}), "load": self.id} == new}
        # Without rows or without changes, this load's folder holds nothing that is needed.
        own = Folder(self.warehouse.spark, self._path(name))
        for folder in [""] if len(kept) == len(found) else [f"{MONTH}={part}" for part in kept]:
            own.delete(folder)
        found |= kept
        others = {part: held for part, held in old["parts"].items() if months is not None and held["month"] not in months}
        self._set(name, schema, {**others, **found}, amount is not None)

    def append(self, name: str, rows: DataFrame, by_month: bool = False) -> None:
        """Add ``rows`` to a table that only grows."""
        schema, found = self._write(name, rows, by_month, None)
        old = self.state["tables"].get(name, {"parts": {}})["parts"]
        self._set(name, schema, {**old, **{f"{self.id}/{part}": held for part, held in found.items()}}, False)

    def _set(self, name: str, schema: T.StructType, parts: dict, has_amount: bool) -> None:
        self.state["tables"][name] = {"schema": json.loads(schema.json()), "parts": parts, "amount": has_amount}

    def _path(self, name: str) -> str:
        return f"{self.warehouse.root}/{name}/load={self.id}"

    def _write(self, name: str, rows: DataFrame, by_month: bool, amount: Column | None) -> tuple[T.StructType, dict]:
        """Write rows to this load's folder; returns the stored schema and what each partition holds."""
        keys = [MONTH] if by_month else []
        schema = T.StructType([*rows.drop(*keys).schema.fields, T.StructField("load_timestamp", T.TimestampNTZType()),
                               *(rows.schema[key] for key in keys)])
        path = self._path(name)
        rows.withColumn("load_timestamp", F.localtimestamp()).write.partitionBy(*keys).parquet(path)
        # Maps can't be hashed, but their JSON text can.
        hashed = [F.to_json(f.name) if "map" in f.dataType.simpleString() else F.col(f.name) for f in rows.schema.fields]
        digest = F.sum(F.xxhash64(*hashed).cast("decimal(20,0)"))
        return schema, {
            str(row[MONTH]) if by_month else WHOLE: {
                "load": self.id, "month": row[MONTH] if by_month else None, "rows": row["n"], "digest": str(row["digest"]),
                "amount": None if row["amount"] is None else str(row["amount"])}
            for row in self.warehouse.spark.read.schema(schema).parquet(path).groupBy(*keys).agg(
                F.count("*").alias("n"), digest.alias("digest"),
                (F.lit(None) if amount is None else F.sum(amount)).cast("decimal(38,2)").alias("amount")).collect()}

    def table(self, name: str) -> DataFrame:
        """A table as this load leaves it."""
        return self.warehouse.table(name, self.state)

    def commit(self) -> None:
        self.warehouse.commit(self.state)
