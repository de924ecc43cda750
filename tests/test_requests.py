"""API request rules on small made-up request logs."""

import datetime as dt
from decimal import Decimal
from tavola.plans.calendar import date_dimension
from tavola.sources.tables import SCHEMAS


def _persons(spark):
    # Made-up people for the tests.
    return spark.createDataFrame([
        (1, "Lund", "Ada", None, "F", "ada@x.example", "C", None),
        (2, "Berg", "Ola", None, "M", "ola@x.example", "E", None),
    ], SCHEMAS["persons"])


def _requests(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), proc, args) for i, (proc, args) in
         enumerate(rows)], SCHEMAS["mutation_requests"])


def _person_args(**kw):
    args = {"last_name": "Lund", "first_name": "Ada", "middle_names": "", "gender": "f",
            "email": "x a@b.com y", "birthdate": "04.03.1995"}
    args.update(kw)
    return args


def test_calendar_row(spark):
    rows = {r.dim_date_id: r for r in date_dimension(spark, "2021-01-01", "2021-01-05").collect()}
    r = rows[20210103]
    assert (r.year, r.week, r.weekday, r.weekdayname, r.halfyear, r.monthname) == (
        2021, 53, 7, "SUNDAY", 1, "JANUARY")
    assert date_dimension(spark).count() == 7670


def test_special_members_join_a_dimension(spark):
    from tavola.plans.calendar import payment_methods, with_special_members
    dim = spark.createDataFrame(
        [(7, "Lund", dt.datetime(2024, 1, 1), dt.datetime(2999, 12, 31))],
        "dim_employees_id bigint, last_name string, from_date timestamp_ntz, "
        "end_date timestamp_ntz")
    rows = {r.dim_employees_id: r for r in
            with_special_members(dim, "dim_employees", "dim_employees_id", "last_name").collect()}
    assert set(rows) == {7, -404, -10}
    assert rows[-10].last_name == "Tablet PC" and rows[-10].from_date == dt.datetime(1900, 1, 1)
    methods = {r.payment_method for r in payment_methods(spark).collect()}
    assert {"Cash", "VISA", "Credit Card"} <= methods


def test_sample_one_per_group_is_repeatable_and_fair(spark):
    from collections import Counter

    from tavola.plans.quality import sample_one_per_group
    rows = [(i, 1 if i < 4 else 2, f"item {i}", None, None, 0, []) for i in range(6)]
    rows.append((9, None, "no category", None, None, 0, []))
    items = spark.createDataFrame(rows, SCHEMAS["catalog_items"])
    shuffled = items.orderBy("name", ascending=False).repartition(3)
    a = {r.cat_id: r.item_id for r in sample_one_per_group(items, 7).collect()}
    b = {r.cat_id: r.item_id for r in sample_one_per_group(shuffled, 7).collect()}
    assert a == b and set(a) == {1, 2}
    assert a[1] in range(4) and a[2] in (4, 5)
    picks = Counter()
    for seed in range(200):
        picks[{r.cat_id: r.item_id for r in sample_one_per_group(items, seed).collect()}[1]] += 1
    assert set(picks) == {0, 1, 2, 3} and min(picks.values()) > 25
