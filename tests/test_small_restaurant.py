"""Every report and current table over one small made-up restaurant, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tavola.plans import dimensions, facts, reports
from tavola.sources.tables import SCHEMAS, table_path

OPEN = dt.datetime(2999, 12, 31)
START = dt.datetime(2023, 1, 1)
RENAMED = dt.datetime(2024, 2, 1)


def _change(seq, action, target, key, vals=None, at="2023.01.01 00:00:00"):
    body = {"action": action, "targetDimension": target, "primaryKey": key, "timestamp": at, "seq": seq}
    return json.dumps(body | ({} if vals is None else {"values": vals}))


# Made-up changes, sales and payments: two prices of one soup, an option that is renamed in February.
SOUP = {"name": "Soup", "original_cat_id": "10", "original_menu_id": "1", "allergenes": "3"}
CHANGES = [
    _change(1, "INSERT", "PROD_MENUS", {"original_menu_id": "1", "original_mt_id": "1"},
            {"menu_name": "Lunch", "mt_name": "A la carte"}),
    _change(2, "INSERT", "PROD_CATEGORIES", {"original_cat_id": "10"},
            {"name": "Starters", "lft": "1", "rgt": "2", "original_menu_id": "1"}),
    _change(3, "INSERT", "PROD_ITEMS", {"original_item_id": "7", "price": "10.00"}, SOUP | {"price": "10.00"}),
    _change(4, "INSERT", "PROD_ITEMS", {"original_item_id": "7", "price": "18.00"},
            SOUP | {"price": "18.00", "price_name": "Large"}),
    _change(5, "INSERT", "PROD_CUSTOM_ITEMS", {"original_item_id": "900"}, {"name": "Rice"}),
    _change(6, "INSERT", "DIM_SELECTIONS", {"original_selg_id": "1", "original_sel_id": "2"},
            {"selg_name": "Side", "sel_name": "Fries"}),
    _change(7, "UPDATE", "DIM_SELECTIONS", {"original_selg_id": "1", "original_sel_id": "2"},
            {"sel_name": "Salad"}, "2024.02.01 00:00:00"),
    _change(8, "INSERT", "DIM_EXTRA_ITEMS", {"original_exitem_id": "3"}, {"name": "Cheese", "price": "0.50"}),
    _change(9, "INSERT", "DIM_EXTRA_ITEMS", {"original_exitem_id": "4"}, {"name": "Bacon", "price": "0.70"}),
    _change(10, "DELETE", "DIM_EXTRA_ITEMS", {"original_exitem_id": "4"}, at="2024.02.01 00:00:00"),
    _change(11, "INSERT", "DIM_EMPLOYEES", {"original_emp_id": "2"},
            {"last_name": "Berg", "first_name": "Ola", "job_title": "Waiter", "birthdate": "04.03.1995"}),
    _change(12, "UPDATE", "DIM_EMPLOYEES", {"original_emp_id": "2"}, {"job_title": "Manager"},
            "2024.02.01 00:00:00"),
]
SEEN = dt.datetime(2024, 3, 1)
SESSIONS = [
    ("a", "False", "2024-01-01 11:50:00", "2024-01-01 14:50:00", "2024-01-01 13:00:00", None, SEEN),
    ("b", "False", "2024-02-05 12:00:00", "2024-02-05 15:00:00", "2024-02-05 13:00:00", None, SEEN),
    ("c", "False", "2024-02-05 12:00:00", "2024-02-05 15:00:00", "2024-02-05 13:00:00", None, SEEN),
]
LINES = [
    ("a", "2024-01-01 12:00:30", "0", 7, Decimal("10.00"), 2, "False", None, [(1, 2), (1, 99)], [(900,)], SEEN),
    ("a", "2024-01-01 12:00:30", "1", 7, Decimal("18.00"), 1, "False", None, None, None, SEEN),
    ("b", "2024-02-05 12:10:00", "0", 7, Decimal("18.00"), 3, "False", None, [(1, 2)], None, SEEN),
    ("b", "2024-02-05 12:10:00", "1", 7, Decimal("11.00"), 1, "False", None, [(1, 2)], None, SEEN),
]
PAYMENTS = [
    ("a", "2024-01-01 12:55:00", "Cash", Decimal("30.00"), Decimal("1.00"), None, SEEN),
    ("a", "2024-01-01 12:56:00", "VISA", Decimal("8.00"), Decimal("0.00"), None, SEEN),
]


@pytest.fixture(scope="module")
def restaurant(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("restaurant"))
    rows = {"change_feed": [("f", i + 1, body) for i, body in enumerate(CHANGES)],
            "pos_sessions": SESSIONS, "pos_order_lines": LINES, "pos_payments": PAYMENTS}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def _rows(result, *columns):
    return sorted(tuple(r) for r in result.select(*columns).collect())


def test_sale_details_resolve_the_version_in_force(spark, restaurant):
    got = _rows(facts.load_sale_details_job(spark, restaurant), "session_guid", "line_key", "kind", "position",
                "version_from")
    assert got == [("A", "0", "component", 1, START), ("A", "0", "selection", 1, START),
                   ("B", "0", "selection", 1, RENAMED)]


def test_detailed_report_names_what_was_chosen(spark, restaurant):
    got = _rows(reports.detailed_item_sales_report_job(spark, restaurant), "session_guid", "kind", "month", "hour",
                "minute", "selg_name", "sel_name", "custom_item_name", "extra_name")
    none = "No Extra Item Selected"
    assert got == [
        ("A", "component", 1, 12, 0, "No Selection Group", "No Selection", "Rice", none),
        ("A", "selection", 1, 12, 0, "Side", "Fries", "No Custom Item Selected", none),
        ("B", "selection", 2, 12, 10, "Side", "Salad", "No Custom Item Selected", none)]


def test_session_totals_count_loaded_lines_only(spark, restaurant):
    assert _rows(facts.session_totals_job(spark, restaurant), "session_guid", "bill", "bonus", "lines") == [
        ("A", Decimal("38.00"), Decimal("1.9000"), 2), ("B", Decimal("54.00"), Decimal("2.7000"), 1)]


def test_reconciliation_lists_sessions_without_lines_or_payments(spark, restaurant):
    got = _rows(reports.payment_reconciliation_job(spark, restaurant), "session_guid", "bill", "paid", "discount",
                "gap")
    assert [(guid, *map(float, amounts)) for guid, *amounts in got] == [
        ("A", 38, 38, 1, 0), ("B", 54, 0, 0, -54), ("C", 0, 0, 0, 0)]


def test_hourly_profile_adds_up_equal_hours_of_a_weekday(spark, restaurant):
    # Both days are Mondays.
    assert _rows(reports.hourly_sales_profile_job(spark, restaurant), "weekday", "hour", "revenue", "quantity",
                 "sessions") == [(1, 12, Decimal("92.00"), 6, 2)]


def test_option_popularity_weighs_by_sold_units(spark, restaurant):
    assert _rows(reports.option_popularity_job(spark, restaurant), "selg_id", "sel_id", "chosen", "sessions",
                 "quantity") == [(1, 2, 2, 2, 5)]


def test_top_items_join_the_prices_of_an_item(spark, restaurant):
    assert _rows(reports.top_items_by_month_job(spark, restaurant), "year", "month", "rank", "original_item_id",
                 "quantity", "revenue") == [(2024, 1, 1, 7, 3, Decimal("38.00")), (2024, 2, 1, 7, 3, Decimal("54.00"))]


@pytest.mark.parametrize("job, columns, expected", [
    (dimensions.current_items_at_job, ("original_item_id", "price", "price_name", "original_cat_id", "end_date"),
     [(7, Decimal("10.00"), "", 10, OPEN), (7, Decimal("18.00"), "Large", 10, OPEN)]),
    (dimensions.current_categories_at_job, ("original_cat_id", "name", "original_menu_id"), [(10, "Starters", 1)]),
    (dimensions.current_menus_at_job, ("original_menu_id", "menu_name", "mt_name", "original_mt_id"),
     [(1, "Lunch", "A la carte", 1)]),
    (dimensions.current_custom_items_at_job, ("original_item_id", "name"), [(900, "Rice")]),
    (dimensions.current_extras_at_job, ("original_exitem_id", "name", "price"), [(3, "Cheese", Decimal("0.50"))]),
    (dimensions.current_selections_at_job, ("original_selg_id", "original_sel_id", "sel_name", "from_date"),
     [(1, 2, "Salad", RENAMED)]),
    (dimensions.current_employees_at_job, ("original_emp_id", "job_title", "from_date", "birthdate"),
     [(2, "Manager", RENAMED, dt.date(1995, 3, 4))]),
])
def test_current_tables_show_the_versions_in_force(spark, restaurant, job, columns, expected):
    assert _rows(job(spark, restaurant).fillna(""), *columns) == expected


def test_members_move_back_to_the_start_of_the_warehouse(spark, restaurant):
    got = _rows(dimensions.backdate_history_job(spark, restaurant), "target", "member", "old_from_date",
                "new_from_date")
    assert len(got) == 9 and {r[2:] for r in got} == {(START, dt.datetime(2020, 1, 1))}
    assert ("PROD_ITEMS", "7|18.00", START, dt.datetime(2020, 1, 1)) in got


def test_parents_are_looked_up_in_seq_order(spark, restaurant):
    got = _rows(dimensions.resolve_parent_keys_job(spark, restaurant), "seq", "original_cat_id", "cat_resolved",
                "menu_resolved")
    assert [r for r in got if r[0] != 2] == [(3, 10, True, True), (4, 10, True, True)]
    assert [r[2:] for r in got if r[0] == 2] == [(True, True)]
