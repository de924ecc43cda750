"""Management spans, price periods, pairs of items and busy hours against plain Python on made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tavola.plans import analysis, quality
from tavola.plans.facts import load_item_sales_job
from tavola.sources.tables import SCHEMAS

OPEN = dt.datetime(2999, 12, 31)


def spans(people):
    """management_span by walking up from every employee."""
    managers = {emp: manager for emp, manager, _ in people}
    salary = {emp: pay for emp, _, pay in people}
    below = {}
    for emp in managers:
        above, seen = managers[emp], set()
        while above in managers and above not in seen:
            seen.add(above)
            if above != emp:
                below.setdefault(above, set()).add(emp)
            above = managers[above]
    return {m: (sum(managers[e] == m and e != m for e in managers), len(reports), sum(salary[e] for e in reports))
            for m, reports in below.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_management_spans_of_chains_trees_and_rings(spark, seed):
    rng = random.Random(seed)
    people = [(i, i + 1 if i < 20 else None, Decimal(i)) for i in range(21)]
    people += [(100 + i, 100 + (i + 1) % 5, Decimal(10)) for i in range(5)] + [(110, 102, Decimal(1)), (111, 110, Decimal(2))]
    people += [(200, 200, Decimal(3)), (201, 200, Decimal(4)), (202, 999, Decimal(5))]
    people += [(300 + i, 300 + rng.randrange(60), Decimal(rng.randrange(900))) for i in range(60)]
    rows = [(emp, manager, 1, "x", "s", 0, pay) for emp, manager, pay in people]
    found = analysis.management_span(spark.createDataFrame(rows, SCHEMAS["employee_details"])).collect()
    assert {r.manager_id: (r.direct_reports, r.all_reports, r.payroll) for r in found} == spans(people)


def test_no_managers(spark):
    assert analysis.management_span(spark.createDataFrame([], SCHEMAS["employee_details"])).count() == 0


def test_price_periods_join_adjoining_versions(spark):
    def day(n):
        return OPEN if n is None else dt.datetime(2024, 1, n)
    versions = [(1, 7, "5.00", 1, 3), (1, 7, "5.00", 3, 5), (1, 7, "6.00", 5, 8), (1, 7, "6.00", 9, None), (2, 7, "9.00", 1, None)]
    items = spark.createDataFrame([(key, item, Decimal(price), day(a), day(b)) for key, item, price, a, b in versions],
                                  "prod_items_id long, original_item_id long, price decimal(10,2), from_date timestamp_ntz, end_date timestamp_ntz")
    sales = spark.createDataFrame([("s1", 2, Decimal(5), 7, day(1)), ("s1", 1, Decimal(5), 7, day(3)), ("s2", 4, Decimal(6), 7, day(9))],
                                  "session_guid string, quantity_sold long, price decimal(10,2), original_item_id long, item_version_from timestamp_ntz")
    found = analysis.sales_by_price_period(items, sales).collect()
    assert sorted((str(r.price), r.price_from, r.price_until, r.previous_price, r.quantity, r.revenue, r.sessions) for r in found) == [
        ("5.00", day(1), day(5), None, 3, Decimal(15), 1), ("6.00", day(5), day(8), Decimal(5), 0, Decimal(0), 0),
        ("6.00", day(9), OPEN, None, 4, Decimal(24), 1), ("9.00", day(1), OPEN, None, 0, Decimal(0), 0)]


def test_price_periods_add_up_to_all_sales(spark, sf001):
    periods = analysis.sales_by_price_period_job(spark, sf001).selectExpr("sum(quantity)", "sum(revenue)").first()
    assert tuple(periods) == tuple(load_item_sales_job(spark, sf001).selectExpr("sum(quantity_sold)", "sum(quantity_sold * price)").first())


def test_items_ordered_together_in_small_and_very_large_sessions(spark):
    rng = random.Random(3)
    sessions = {f"s{i}": {rng.randrange(12) for _ in range(rng.randrange(1, 6))} for i in range(80)}
    sessions["banquet"] = set(range(300))
    rows = [(guid, item) for guid, items in sessions.items() for item in items for _ in range(2)]
    found = analysis.items_ordered_together(spark.createDataFrame(rows, "session_guid string, original_item_id long")).collect()
    alone = Counter(item for items in sessions.values() for item in items)
    pairs = Counter(pair for items in sessions.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): (r.together, r.sessions_a, r.sessions_b) for r in found} == {
        (a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.together * 81 / (r.sessions_a * r.sessions_b)) for r in found)


def test_peak_of_visits_over_midnight(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)
    visits = {"a": (at(1, 10), "P", at(1, 12)), "b": (at(1, 12), "P", at(1, 13)), "c": (at(1, 12), "E", at(2, 1)),
              "d": (at(2, 0), None, None), "e": (at(1, 9), "P", at(1, 9))}
    rows = [(guid, state, time) for guid, (start, end, stop) in visits.items() for state, time in (("O", start), (end, stop)) if state]
    states = spark.createDataFrame(rows, "session_guid string, state string, reached_at timestamp_ntz")
    found = analysis.peak_occupancy(states, now="2024-01-03 00:00:00").collect()
    assert sorted(map(tuple, found)) == [(dt.date(2024, 1, 1), 2, at(1, 12), 3), (dt.date(2024, 1, 2), 2, at(2, 0), 1)]


class Catalog:
    """Catalog tables by name; those not given are empty."""

    def __init__(self, spark, **rows):
        for name in ("menus", "nested_categories", "catalog_items", "item_prices", "selection_options"):
            setattr(self, name, spark.createDataFrame(rows.get(name, []), SCHEMAS[name]))


def test_catalog_rows_with_all_rules_they_break(spark):
    t = Catalog(
        spark, menus=[(1, 1, "Set", "s", True, "", "d" * 1001, [(0, 5), (1, 6)]), (2, 2, None, None, False, "Lunch", None, None)],
        nested_categories=[(1, 1, "Mains", None, 2, 2, -1), (2, 2, "x" * 51, None, 1, 2, 0)],
        catalog_items=[(1, 1, "Rice", None, None, 16384, []), (2, 1, "Peas", None, None, 0, []), (3, 2, "Soup", "s" * 201, None, 0, []),
                       (5, None, "Pair", None, None, 0, []), (6, None, "Trio", None, None, None, [])],
        item_prices=[(1, Decimal("1.00"), None), (5, Decimal("9.00"), None), (3, Decimal("-1.00"), "p" * 51)],
        selection_options=[(1, "ab", None, None, None), (2, "Side", 1, None, None), (2, "Side", 2, "", None), (3, "Dip", 3, "Mayo", None)])
    found = {(r.tbl, r.row_key): r.failed for r in quality.check_catalog_rows(t).collect()}
    assert found == {
        ("menus", "1"): ["not_null", "length", "weight"], ("nested_categories", "1"): ["bounds", "weight"],
        ("nested_categories", "2"): ["length"], ("catalog_items", "1"): ["allergens", "role_price"],
        ("catalog_items", "3"): ["length"], ("catalog_items", "6"): ["role_price"], ("item_prices", "3|-1.00"): ["length", "price"],
        ("selection_options", "1|"): ["short_name"], ("selection_options", "2|1"): ["not_null"], ("selection_options", "2|2"): ["not_null"]}
