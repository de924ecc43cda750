"""The whole warehouse load on a small restaurant made up for these tests."""

import datetime as dt
import json
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tavola.plans import warehouse_load
from tavola.plans.warehouse_load import load_warehouse
from tavola.session import scratch_path
from tavola.sources.tables import SCHEMAS
from tavola.sources.warehouse import Load, LoadConflict, Warehouse

OPTION = {"original_selg_id": "1", "original_sel_id": "2"}
CHANGES = [
    ("INSERT", "PROD_ITEMS", {"original_item_id": "7", "price": "5"}, {"name": "Soup"}, "2024.01.01 00:00:00"),
    ("INSERT", "DIM_SELECTIONS", OPTION, {"selg_name": "Side", "sel_name": "Rice"}, "2024.01.01 00:00:00"),
    ("UPDATE", "DIM_SELECTIONS", OPTION, {"sel_name": "Fries"}, "2024.03.15 00:00:00"),
]
LATE = ("UPDATE", "DIM_SELECTIONS", OPTION, {"sel_name": "Bread"}, "2024.02.10 00:00:00")


def feeds(spark, changes=CHANGES, months=(1, 2, 3), payments=("Cash",), quantity=2):
    """One session with a soup and a side on the 20th of each month, and its payments."""
    def day(month, hour):
        return f"2024-{month:02}-20 {hour}:00:00"

    def rows(name, values):
        return spark.createDataFrame(values, SCHEMAS[name])

    bodies = [json.dumps({"action": action, "targetDimension": target, "primaryKey": key, "values": vals,
                          "timestamp": time, "seq": seq})
              for seq, (action, target, key, vals, time) in enumerate(changes, 1)]
    return SimpleNamespace(
        spark=spark,
        change_feed=rows("change_feed", [("f", i, body) for i, body in enumerate([*bodies, "{broken"], 1)]),
        pos_sessions=rows("pos_sessions", [(f"s{m}", "False", day(m, 12), day(m, 15), None, None,
                                            dt.datetime(2024, m, 20, 13)) for m in months]),
        pos_order_lines=rows("pos_order_lines", [
            (f"s{m}", day(m, 12), "0", 7, Decimal(5), quantity, None, None, [(1, 2)], [], dt.datetime(2024, m, 20, 13))
            for m in months]),
        pos_payments=rows("pos_payments", [
            (f"s{m}", day(m, 13 + i), method, Decimal(10), Decimal(0), None, dt.datetime(2024, m, 20, 14))
            for m in months for i, method in enumerate(payments)]))


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def control(warehouse):
    return {row.tbl: (row.rows, row.amount) for row in warehouse.control().collect()}


def files(warehouse, name):
    return {part: found["load"] for part, found in warehouse.state()["tables"][name]["parts"].items()}


def test_a_second_load_adds_nothing_and_later_input_is_added(spark, warehouse):
    load_warehouse(feeds(spark, payments=("Cash", "Voucher")), warehouse)
    first = control(warehouse)
    assert {name: first[name] for name in ("item_sales_fact", "payment_fact", "detailed_item_sales_fact", "rejected_changes",
                                           "rejected_payments", "prod_items", "dim_sessions")} == {
        "item_sales_fact": (3, Decimal(30)), "payment_fact": (3, Decimal(30)), "detailed_item_sales_fact": (3, None),
        "rejected_changes": (1, None), "rejected_payments": (3, None), "prod_items": (2, None), "dim_sessions": (4, None)}
    stored = {name: files(warehouse, name) for name in first}
    load_warehouse(feeds(spark, payments=("Cash", "Voucher")), warehouse)
    assert control(warehouse) == first and {name: files(warehouse, name) for name in first} == stored
    assert warehouse.outdated() == []
    load_warehouse(feeds(spark, months=(1, 2, 3, 4), payments=("Cash", "Voucher")), warehouse)
    assert control(warehouse)["item_sales_fact"] == (4, Decimal(40))
    assert {part for part, load in files(warehouse, "item_sales_fact").items() if load in stored["item_sales_fact"].values()} \
        == {"202401", "202402", "202403"}


def test_a_late_change_moves_only_the_details_of_its_months(spark, warehouse):
    load_warehouse(feeds(spark), warehouse)
    before = files(warehouse, "detailed_item_sales_fact")
    load_warehouse(feeds(spark, [*CHANGES, LATE]), warehouse)
    after = files(warehouse, "detailed_item_sales_fact")
    assert {part for part in after if after[part] != before[part]} == {"202402"}
    details = warehouse.table("detailed_item_sales_fact").collect()
    assert {row.month: row.version_from for row in details} == {
        202401: dt.datetime(2024, 1, 1), 202402: dt.datetime(2024, 2, 10), 202403: dt.datetime(2024, 3, 15)}


def test_a_load_that_stops_halfway_leaves_the_old_tables(spark, warehouse, monkeypatch):
    load_warehouse(feeds(spark), warehouse)
    before, options = control(warehouse), warehouse.table("dim_selections").collect()

    def stops(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse_load.fc, "load_receipts", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        load_warehouse(feeds(spark, [*CHANGES, LATE], quantity=9), warehouse)
    assert control(warehouse) == before
    assert sorted(warehouse.table("dim_selections").collect()) == sorted(options)


def test_back_dated_histories_stay_so_in_later_loads(spark, warehouse):
    early = feeds(spark, [(*change[:4], change[4].replace("2024.01", "2024.02")) for change in CHANGES])
    load_warehouse(early, warehouse)
    assert control(warehouse)["item_sales_fact"][0] == 2 and control(warehouse)["rejected_sales"][0] == 1
    load_warehouse(early, warehouse, history_start="2020-01-01 00:00:00")
    load_warehouse(early, warehouse)
    assert control(warehouse)["item_sales_fact"][0] == 3 and control(warehouse)["rejected_sales"][0] == 0
    assert [row.from_date for row in warehouse.table("prod_items_history").where("original_item_id = 7").collect()] == [
        dt.datetime(2020, 1, 1)]


def test_of_two_loads_at_once_one_is_refused(spark, warehouse):
    one, other = Load(warehouse), Load(warehouse)
    one.put("numbers", spark.range(3))
    other.put("numbers", spark.range(5))
    one.commit()
    with pytest.raises(LoadConflict):
        other.commit()
    assert warehouse.table("numbers").count() == 3
