"""The streaming loader equals the batch loader, across ticks and a restart."""

import datetime as dt
import json
import os
from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F

from tavola.plans import dimensions as dm
from tavola.plans.changes import load_change_files
from tavola.plans.facts import load_item_sales, resolve_lines
from tavola.plans.sessions import line_deliveries
from tavola.plans.warehouse_load import load_warehouse
from tavola.sources.tables import SCHEMAS, Tables
from tavola.sources.warehouse import Warehouse
from tavola.streaming import pos_feed


def _change(seq, action, target, key, vals, ts="2024.01.01 00:00:00"):
    body = {"action": action, "targetDimension": target, "primaryKey": key, "timestamp": ts,
            "seq": seq}
    if vals is not None:
        body["values"] = vals
    return json.dumps(body)


def _write(spark, rows, kind, folder, name):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SCHEMAS[kind]).coalesce(1).write.parquet(
        os.path.join(folder, name))


def test_stream_equals_batch_across_restart(spark, tmp_path):
    land = {k: str(tmp_path / "landing" / k) for k in pos_feed.KINDS}
    # Made-up catalog changes and POS deliveries for two ticks.
    changes1 = [("f1", 1, _change(1, "INSERT", "PROD_ITEMS",
                                  {"original_item_id": "7", "price": "14.50"},
                                  {"name": "Soup", "price": "14.50"}))]
    changes2 = [("f2", 1, _change(2, "INSERT", "PROD_ITEMS",
                                  {"original_item_id": "8", "price": "3.00"},
                                  {"name": "Tea", "price": "3.00"}, ts="2024.02.01 00:00:00"))]
    t = dt.datetime
    sess1 = [("a-1", "True", "2024-03-01 12:00:00", "2024-03-01 15:00:00", None, None,
              t(2024, 3, 1, 12, 0, 5))]
    lines1 = [("a-1", "2024-03-01 12:10:00", "0", 7, Decimal("14.50"), 2, None, None,
               None, None, t(2024, 3, 1, 12, 10, 5)),
              ("a-1", "2024-03-01 12:10:00", "1", 8, Decimal("3.00"), 1, None, None,
               None, None, t(2024, 3, 1, 12, 10, 5))]
    sess2 = [("a-1", "False", "2024-03-01 12:00:00", "2024-03-01 15:00:00", None, None,
              t(2024, 3, 1, 13, 0, 5))]
    lines2 = [("a-1", "2024-03-01 12:10:00", "0", 7, Decimal("14.50"), 3, "True", "F" * 32,
               None, None, t(2024, 3, 1, 12, 20, 5)),
              ("a-1", "2024-03-01 12:40:00", "0", 7, Decimal("14.50"), 1, None, None,
               None, None, t(2024, 3, 1, 12, 40, 5))]
    pays2 = [("a-1", "2024-03-01 12:59:00", "Cash", Decimal("46.00"), Decimal("0.00"), None,
              t(2024, 3, 1, 13, 0, 5))]
    _write(spark, changes1, "change_feed", land["change_feed"], "t1")
    _write(spark, sess1, "pos_sessions", land["pos_sessions"], "t1")
    _write(spark, lines1, "pos_order_lines", land["pos_order_lines"], "t1")
    _write(spark, [], "pos_payments", land["pos_payments"], "t1")
    landing = {k: pos_feed.Landing(v) for k, v in land.items()}
    base = str(tmp_path / "run")
    warehouse = pos_feed.run_catch_up(spark, landing, base)
    # Item 8 has no version yet, so its line waits among the rejects.
    assert [(r.line_key, r.original_item_id) for r in warehouse.table("item_sales_fact").collect()] == [("0", 7)]
    assert [(r.line_key, r.reason) for r in warehouse.table("rejected_sales").collect()] == [("1", "unknown_item")]

    _write(spark, changes2, "change_feed", land["change_feed"], "t2")
    _write(spark, sess2, "pos_sessions", land["pos_sessions"], "t2")
    _write(spark, lines2, "pos_order_lines", land["pos_order_lines"], "t2")
    _write(spark, pays2, "pos_payments", land["pos_payments"], "t2")
    warehouse = pos_feed.run_catch_up(spark, landing, base)
    streamed = warehouse.table("item_sales_fact").select(*pos_feed.SALE_COLUMNS)

    def read(kind):
        return (spark.read.schema(SCHEMAS[kind]).option("recursiveFileLookup", "true")
                .parquet(land[kind]))

    items = dm.scd4_items(dm.item_history(load_change_files(read("change_feed"))))
    batch = load_item_sales(resolve_lines(line_deliveries(read("pos_order_lines")),
                                          read("pos_sessions"), items))
    batch = batch.select(*pos_feed.SALE_COLUMNS)
    # The second delivery of line 0 corrects its quantity.
    assert sorted((r.order_time[11:16], r.line_key, r.quantity_sold) for r in streamed.collect()) == [
        ("12:10", "0", 3), ("12:10", "1", 1), ("12:40", "0", 1)]
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert [(p.paid_time, p.price_paid) for p in warehouse.table("payment_fact").collect()] == [
        ("2024-03-01 12:59:00", Decimal("46.00"))]
    assert warehouse.table("rejected_sales").count() == 0
    # A third run with nothing new adds nothing.
    number = warehouse.state()["number"]
    assert pos_feed.run_catch_up(spark, landing, base).state()["number"] == number
    applied = warehouse.table("applied_changes")
    assert sorted((r.seq, r.outcome) for r in applied.collect()) == [(1, "applied"), (2, "applied")]


def test_months_in_ticks_equal_one_batch_load(spark, sf0001, tmp_path):
    """The sample feed in two ticks, split by arrival, gives the tables of a batch load; a repeated tick does nothing."""
    t = Tables(spark, sf0001)
    now = t.pos_sessions.agg(F.max("snapshot_at")).first()[0].strftime("%Y-%m-%d %H:%M:%S")
    whole, ticks = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "ticks"))
    load_warehouse(t, whole, now)
    loader = pos_feed.PosFeedLoader(ticks)
    late = {"change_feed": "file_name >= 'changes/2023/09'", **dict.fromkeys(pos_feed.TIMES, "snapshot_at >= '2024-11-20'")}
    for number, rule in enumerate(["NOT ({})", "{}"]):
        parts = [getattr(t, kind).where(rule.format(late[kind])).withColumn("kind", F.lit(kind)) for kind in pos_feed.KINDS]
        batch = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        assert all(part.count() for part in parts)
        loader.process(batch, number)
    loader.process(batch, 1)
    assert ticks.state()["number"] == 2
    for name in ("item_sales_fact", "detailed_item_sales_fact", "payment_fact", "rejected_sales", "rejected_payments",
                 "receipts", "dim_sessions", "prod_items_history"):
        got, want = (w.table(name).drop("load_id", "load_timestamp") for w in (ticks, whole))
        assert got.count() == want.count() > 0, name
        assert got.exceptAll(want).count() == 0, name


def _write_parts(spark, parts, kind, folder):
    """A table as a folder of files, none of them named like the table."""
    for rows in parts:
        spark.createDataFrame(rows, SCHEMAS[kind]).coalesce(1).write.mode("append").parquet(f"{folder}/{kind}.parquet")


def _item(seq, item, price):
    # A made-up catalog change.
    return (f"f{seq}", 1, _change(seq, "INSERT", "PROD_ITEMS", {"original_item_id": item, "price": price},
                                  {"name": f"Item {item}", "price": price}))


def test_change_files_of_a_table_in_several_files(spark, tmp_path):
    _write_parts(spark, [[_item(1, "7", "14.50")], [_item(2, "8", "3.00")]], "change_feed", tmp_path)
    applied = pos_feed.stream_change_files_job(spark, str(tmp_path)).collect()
    assert sorted((row.seq, row.outcome) for row in applied) == [(1, "applied"), (2, "applied")]


def test_deliveries_of_tables_in_several_files(spark, tmp_path):
    # Made-up deliveries: two visits, each with one order line and one payment.
    def at(day, hour):
        return f"2024-03-0{day} {hour}:00:00", dt.datetime(2024, 3, day, hour)

    _write_parts(spark, [[_item(1, "7", "14.50")], [_item(2, "8", "3.00")]], "change_feed", tmp_path)
    _write_parts(spark, [[(f"s{day}", "False", at(day, 12)[0], at(day, 15)[0], None, None, at(day, 14)[1])] for day in (1, 2)],
                 "pos_sessions", tmp_path)
    _write_parts(spark, [[(f"s{day}", at(day, 13)[0], "0", item, Decimal(price), day, None, None, None, None, at(day, 13)[1])]
                         for day, item, price in ((1, 7, "14.50"), (2, 8, "3.00"))], "pos_order_lines", tmp_path)
    _write_parts(spark, [[(f"s{day}", at(day, 14)[0], "Cash", Decimal(9), Decimal(0), None, at(day, 14)[1])] for day in (1, 2)],
                 "pos_payments", tmp_path)
    sales = pos_feed.stream_pos_feed_job(spark, str(tmp_path)).collect()
    assert sorted((row.session_guid, row.original_item_id, row.quantity_sold) for row in sales) == [("S1", 7, 1), ("S2", 8, 2)]
