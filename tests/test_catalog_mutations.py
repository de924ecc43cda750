"""Catalog edit batches on a small made-up catalog."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tavola.operators.catalog_replay import Catalog
from tavola.plans import catalog_mutations as cm
from tavola.session import scratch_path
from tavola.sources.tables import SCHEMAS, Tables
from tavola.sources.warehouse import Warehouse


class _Tables(Tables):
    def __init__(self, tables):
        self._t = tables

    def __getattr__(self, name):
        return self._t[name]


def _catalog(spark, requests):
    base = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), p, a) for i, (p, a) in enumerate(requests)],
        SCHEMAS["mutation_requests"])
    return reqs, _Tables({
        "menus": spark.createDataFrame([
            (1, 1, "A la carte", "carte", False, "Lunch", None, []),
            (5, 2, "Set menu", "set", True, "Set", None, [(3, 30)])], SCHEMAS["menus"]),
        "nested_categories": spark.createDataFrame([
            (10, 1, "Mains", None, 1, 2, 0), (50, 5, "Starter", None, 1, 2, 1)],
            SCHEMAS["nested_categories"]),
        "catalog_items": spark.createDataFrame([
            (20, None, "Soup", None, None, 0, []), (21, None, "Tart", None, None, 0, []),
            (30, None, "Bundle", None, None, 0, [])], SCHEMAS["catalog_items"]),
        "item_prices": spark.createDataFrame([
            (20, Decimal("5.00"), None), (20, Decimal("7.00"), "Large"),
            (30, Decimal("25.00"), None)], SCHEMAS["item_prices"]),
        "selection_options": spark.createDataFrame([(1, "Side", 1, "Rice", None)],
                                                   SCHEMAS["selection_options"]),
        "persons": spark.createDataFrame([], SCHEMAS["persons"]),
        "employee_details": spark.createDataFrame([], SCHEMAS["employee_details"]),
    })


def test_emits_by_role(spark):
    reqs, t = _catalog(spark, [
        ("add_item_to_category", {"item_id": "20", "cat_id": "10"}),
        ("add_item_to_category", {"item_id": "21", "cat_id": "50"}),
        ("insert_weighted_menu", {"menu_id": "5", "weight": "7", "item_id": "30"}),
        ("update_selection_group", {"selg_id": "1", "name": "Sides"}),
    ])
    got = sorted((r.request_id, r.action, r.target_dimension, tuple(sorted(r.primary_key.items())))
                 for r in cm.emitted_catalog_changes(reqs, t).collect())
    assert got == [
        (1, "INSERT", "PROD_ITEMS", (("original_item_id", "20"), ("price", "5.00"))),
        (1, "INSERT", "PROD_ITEMS", (("original_item_id", "20"), ("price", "7.00"))),
        (2, "INSERT", "PROD_CUSTOM_ITEMS", (("original_item_id", "21"),)),
        (3, "INSERT", "PROD_ITEMS", (("original_item_id", "30"), ("price", "25.00"))),
        (4, "UPDATE", "DIM_SELECTIONS", (("original_selg_id", "1"),)),
    ]
    bundle = [r for r in cm.emitted_catalog_changes(reqs, t).collect() if r.request_id == 3][0]
    assert bundle.vals["original_cat_id"] == "-1" and bundle.vals["original_menu_id"] == "5"
    after = cm.catalog_after(reqs, t)
    cats = {r.item_id: r.cat_id for r in after["catalog_items"].collect()}
    assert cats == {20: 10, 21: 50, 30: None}
    menus = {r.menu_id: r.bundles for r in after["menus"].collect()}
    assert [(b.weight, b.item_id) for b in menus[5]] == [(3, 30), (7, 30)]
    assert [r.selg_name for r in after["selection_options"].collect()] == ["Sides"]


def test_mixed_batch_nets_before_publishing(spark):
    reqs, t = _catalog(spark, [
        ("update_item_price", {"item_id": "20", "old_price": "5.00", "price": "5.50",
                               "price_name": ""}),
        ("delete_item_price", {"item_id": "20", "price": "5.00"}),
        ("update_selection_group", {"selg_id": "1", "name": "Sides"}),
        ("update_selection_group", {"selg_id": "1", "name": "Extras"}),
    ])
    bodies = [json.loads(r.body) for r in cm.apply_mutations(reqs, t).orderBy("seq").collect()]
    assert [(b["action"], b["targetDimension"], b["seq"]) for b in bodies] == [
        ("UPDATE", "PROD_ITEMS", "1"), ("UPDATE", "DIM_SELECTIONS", "2")]
    assert bodies[0]["values"] == {"price": "5.50", "price_name": ""} and bodies[1]["values"] == {"selg_name": "Extras"}


BATCH = [
    ("insert_menu_type", {"mt_id": "9", "name": "Brunch", "json_tag": "b", "weighted": "0"}),
    ("insert_menu", {"mt_id": "9", "menu_id": "90", "name": "Sunday", "description": ""}),
    ("insert_nested_category", {"cat_id": "91", "menu_id": "90", "name": "Eggs", "lft": "1", "rgt": "2", "weight": "0"}),
    ("delete_menu", {"menu_id": "90"}),                                       # refused: it has a category
    ("add_item_to_category", {"item_id": "20", "cat_id": "91"}),
    ("update_item_price", {"item_id": "20", "old_price": "5", "price": "5.50", "price_name": ""}),
    ("delete_item_price", {"item_id": "20", "price": "5.00"}),                # refused: it costs 5.50 now
    ("delete_nested_category", {"cat_id": "91"}),                             # refused: the soup is in it
    ("remove_item_from_category", {"item_id": "20"}),
    ("delete_nested_category", {"cat_id": "91"}),
    ("delete_menu", {"menu_id": "90"}),
    ("delete_menu_type", {"mt_id": "9"}),
    ("add_item_to_category", {"item_id": "21", "cat_id": "50"}),
    ("insert_item_price", {"item_id": "21", "price": "3", "price_name": ""}),  # refused: a component
    ("insert_selection", {"sel_id": "2", "name": "Fries", "description": "thin"}),
    ("add_selection_to_selectiongroup", {"sel_id": "2", "selg_id": "1"}),
    ("add_selectiongroup_to_item", {"item_id": "21", "selg_id": "1"}),
    ("delete_selection", {"sel_id": "1"}),
    ("insert_extra_item", {"exitem_id": "4", "name": "Cheese", "price": "0.5", "allergenes": "1"}),
    ("add_extraitem_to_item", {"exitem_id": "4", "item_id": "20"}),
    ("delete_extra_item", {"exitem_id": "4"}),                                # refused: the soup has it
    ("remove_extraitem_from_item", {"exitem_id": "4", "item_id": "20"}),
    ("delete_extra_item", {"exitem_id": "4"}),
    ("delete_weigthed_menu", {"menu_id": "5", "item_id": "30"}),
    ("delete_item", {"item_id": "30"}),
    ("insert_item", {"name": "Pie", "subtitle": "", "description": "", "allergenes": "0"}),
    ("update_item", {"item_id": "20", "name": "", "subtitle": "", "description": "", "allergenes": "0"}),  # refused
]


def _values(tables):
    return {name: sorted(map(str, (row.asDict(recursive=True) for row in table.collect()))) for name, table in tables.items()}


def test_calls_see_what_earlier_ones_left(spark):
    reqs, t = _catalog(spark, BATCH)
    outcomes = {r.request_id: r for r in cm.catalog_call_outcomes(cm.replay_catalog_calls(reqs, t)).collect()}
    assert {i: r.error for i, r in outcomes.items() if r.error} == {
        4: "still_referenced", 7: "not_found", 8: "still_referenced", 14: "component_takes_no_price",
        21: "still_referenced", 27: "missing_name"}
    emitted = [(i, c.action, c.target_dimension, c.primary_key) for i, r in sorted(outcomes.items()) for c in r.changes]
    soup = {"original_item_id": "20"}
    assert emitted[:6] == [
        (2, "INSERT", "PROD_MENUS", {"original_menu_id": "90"}), (3, "INSERT", "PROD_CATEGORIES", {"original_cat_id": "91"}),
        (5, "INSERT", "PROD_ITEMS", {**soup, "price": "5.00"}), (5, "INSERT", "PROD_ITEMS", {**soup, "price": "7.00"}),
        (6, "UPDATE", "PROD_ITEMS", {**soup, "price": "5.00"}), (9, "DELETE", "PROD_ITEMS", soup)]
    assert [r[2:] for r in emitted if r[0] in (13, 16, 18)] == [
        ("PROD_CUSTOM_ITEMS", {"original_item_id": "21"}),
        ("DIM_SELECTIONS", {"original_selg_id": "1", "original_sel_id": "2"}), ("DIM_SELECTIONS", {"original_sel_id": "1"})]
    after = cm.catalog_after(reqs, t)
    assert sorted(after["item_prices"].select("item_id", "price").collect()) == [(20, Decimal("5.50")), (20, Decimal("7.00"))]
    assert [(r.sel_id, r.sel_name) for r in after["selection_options"].collect()] == [(2, "Fries")]
    assert {r.name: (r.cat_id, r.selg_ids) for r in after["catalog_items"].collect()} == {
        "Soup": (None, []), "Tart": (50, [1]), "Pie": (None, [])}


def test_two_batches_leave_what_one_does(spark):
    reqs, t = _catalog(spark, BATCH[:25])
    whole = _values(cm.catalog_after(reqs, t))
    between = cm.catalog_after(reqs.filter("request_id <= 13"), t)
    rest = _Tables({**between, "persons": t.persons, "employee_details": t.employee_details})
    assert _values(cm.catalog_after(reqs.filter("request_id > 13"), rest)) == whole


def test_deleting_a_row_takes_or_keeps_those_that_name_it():
    catalog = Catalog()
    for table, row in [("items", {"item_id": "1", "cat_id": None}), ("prices", {"item_id": "1", "price": "2.00"}),
                       ("groups", {"selg_id": "1", "name": "Side"}), ("offers", {"item_id": "1", "selg_id": "1"})]:
        catalog.put(table, row)
    assert catalog.apply("delete_selection_group", {"selg_id": "1"})[0] is None and not catalog.rows["offers"]
    assert catalog.apply("delete_item", {"item_id": "1"})[0] is None and not catalog.rows["prices"]
    assert catalog.apply("delete_item", {"item_id": "1"}) == ("not_found", [])
    assert catalog.apply("paint_item", {"item_id": "1"}) == ("unknown_call", [])


def test_the_queue_empties_only_when_its_changes_are_published(spark, monkeypatch):
    reqs, t = _catalog(spark, [("update_selection_group", {"selg_id": "1", "name": "Sides"})])
    store = Warehouse(spark, scratch_path(spark, "catalog"))
    cm.publish_pending(store, "2025-01-01 00:00:00")
    cm.apply_catalog_batch(reqs, t, store)
    assert [r.selg_name for r in store.table("selection_options").collect()] == ["Sides"]

    def fails(*args):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr("tavola.sources.warehouse.Warehouse.commit", fails)
        with pytest.raises(OSError):
            cm.publish_pending(store, "2025-01-01 00:00:00")
    assert store.table("pending_changes").count() == 1 and "published_changes" not in store.state()["tables"]
    for _ in range(2):
        cm.publish_pending(store, "2025-01-02 00:00:00")
    published = store.table("published_changes").collect()
    assert [json.loads(r.body)["timestamp"] for r in published] == ["2025.01.02 00:00:00"]
    assert store.table("pending_changes").count() == 0
