"""A warehouse filled from the operational tables agrees with them; changed members are found."""

import pytest
from pyspark.sql import functions as F

from tavola.plans import reconciliation as rec
from tavola.plans.changes import load_change_files
from tavola.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_fills_a_new_warehouse(spark, data_root, tmp_path, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    stored = rec.stored_members(t)
    rec.write_snapshot(t, str(tmp_path / "changes"), "2025-01-02 00:00:00")
    feed = spark.read.text(str(tmp_path / "changes")).select(
        F.lit("snapshot").alias("file_name"), F.monotonically_increasing_id().cast("int").alias("line_no"),
        F.col("value").alias("body"))
    warehouse = rec.warehouse_members(load_change_files(feed))
    assert stored.count() > 500
    assert [r.asDict() for r in rec.reconcile_warehouse(stored, warehouse).take(5)] == []


def test_disagreements(spark):
    schema = "target string, member string, vals map<string,string>"
    stored = spark.createDataFrame([
        ("PROD_MENUS", "1", {"menu_name": "Lunch", "mt_name": "x"}), ("PROD_MENUS", "2", {"menu_name": "Dinner"}),
        ("PROD_MENUS", "3", {"menu_name": ""})], schema)
    warehouse = spark.createDataFrame([
        ("PROD_MENUS", "1", {"menu_name": "lunch", "mt_name": "y"}), ("PROD_MENUS", "3", {"menu_name": ""}),
        ("PROD_MENUS", "4", {"menu_name": "Old"}), ("DIM_CUSTOMERS", "4", {"last_name": "Deleted"})], schema)
    assert sorted(map(tuple, rec.reconcile_warehouse(stored, warehouse).collect())) == [
        ("PROD_MENUS", "1", "differs", ["menu_name", "mt_name"]), ("PROD_MENUS", "2", "missing", []),
        ("PROD_MENUS", "4", "left_over", [])]
