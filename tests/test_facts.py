"""Laws of the fact loaders on the sample tables and on hand-built POS rows."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tavola.plans import facts, reports, sessions
from tavola.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return facts.load_all(spark, sf001, ("menus", "categories", "selections", "custom_items"))


def test_loaded_and_quarantined_partition_lines(loaded):
    lines = loaded.lines.select(*facts.LINE_KEY)
    sales = loaded.sales.select(*facts.LINE_KEY)
    bad = facts.quarantine_unresolved_sales(loaded.lines).select(*facts.LINE_KEY)
    total = lines.distinct().count()
    assert sales.count() + bad.count() == total == lines.count()
    assert sales.intersect(bad).count() == 0


def test_sale_ids_are_unique_and_stable(spark, sf001, loaded):
    a = loaded.sales.select("isf_guid").distinct().count()
    assert a == loaded.sales.count()
    again = facts.load_item_sales_job(spark, sf001).select("isf_guid", *facts.LINE_KEY)
    assert again.exceptAll(loaded.sales.select("isf_guid", *facts.LINE_KEY)).count() == 0


def test_report_keeps_amounts_of_single_path_sales(loaded):
    report = reports.item_sales_report(loaded)
    per_line = report.groupBy(*facts.LINE_KEY).count()
    single = per_line.filter("count = 1").select(*facts.LINE_KEY)
    got = report.join(single, facts.LINE_KEY).agg(F.sum("amount")).first()[0]
    want = (loaded.sales.join(single, facts.LINE_KEY)
            .agg(F.sum(F.col("quantity_sold") * F.col("price"))).first()[0])
    assert got == want


def test_monthly_revenue_matches_report(loaded):
    report = reports.item_sales_report(loaded)
    monthly = reports.monthly_revenue_by_menu_category(report)
    assert monthly.agg(F.sum("revenue")).first()[0] == report.agg(F.sum("amount")).first()[0]
    assert monthly.agg(F.sum("sales")).first()[0] == report.count()


def _pos(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["pos_order_lines"])


def test_latest_delivery_wins_and_counts_once(spark):
    # Made-up POS deliveries for one line: first untransferred, then flagged.
    t1, t2 = dt.datetime(2024, 1, 1, 12, 5), dt.datetime(2024, 1, 1, 12, 30)
    rows = [
        ("ab-1", "2024-01-01 12:00:59", "0", 7, Decimal("14.50"), 2, "False", None,
         [(1, 2), (1, 3)], [(900,)], t1),
        ("AB-1 ", "2024-01-01 12:00:59", "0", 7, Decimal("14.50"), 2, "True", "F" * 32,
         [(1, 2), (1, 3)], [(900,)], t2),
        ("AB-1", "2024-01-01 12:00:59", "0", 7, Decimal("14.50"), 2, "True", "F" * 32,
         [(1, 2), (1, 3)], [(900,)], t2),
    ]
    out = sessions.flatten_order_lines(_pos(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.session_guid == "AB-1" and r.acknowledged and r.deliveries == 2
    assert r.sold_at == dt.datetime(2024, 1, 1, 12, 0) and r.dim_time_id == 720
    assert r.dim_date_id == 20240101 and r.first_seen == t1


def test_session_states(spark):
    # Made-up session snapshots: overdue while active, not yet due, paid.
    snap = dt.datetime(2024, 12, 31, 10)
    rows = [
        ("s-1", "True", "2024-12-31 08:00:00", "2024-12-31 11:00:00", None, None, snap),
        ("s-2", "True", "2024-12-31 22:00:00", "2025-01-01 01:00:00", None, None, snap),
        ("s-3", "False", "2024-12-31 08:00:00", "2024-12-31 11:00:00", None, None, snap),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["pos_sessions"])
    closed = {r.session_guid: (r.session_status, r.session_closed) for r in
              sessions.close_sessions(sessions.latest_session_snapshots(df)).collect()}
    now = dt.datetime(2025, 1, 1)
    assert closed == {"S-1": ("E", now), "S-2": ("O", dt.datetime(2999, 12, 31)),
                      "S-3": ("P", now)}


def test_payment_bonus_and_replay(spark):
    # Made-up payment delivered twice, before and after acknowledgement.
    t1, t2 = dt.datetime(2024, 1, 1, 13), dt.datetime(2024, 1, 1, 13, 5)
    pays = spark.createDataFrame([
        ("s-3", "2024-01-01 12:59:10", "Cash", Decimal("29.00"), Decimal("2.00"), None, t1),
        ("s-3", "2024-01-01 12:59:10", "Cash", Decimal("29.00"), Decimal("2.00"), "A" * 32, t2),
        ("s-3", "2024-01-01 13:01:00", "visa", Decimal("5.00"), Decimal("0.00"), None, t1),
    ], SCHEMAS["pos_payments"])
    closed = spark.createDataFrame([("S-3", "P")], "session_guid string, session_status string")
    resolved = facts.resolve_payments(pays, closed)
    rows = facts.load_payments(resolved).collect()
    assert len(rows) == 1
    assert rows[0].price_paid == Decimal("29.00") and rows[0].bonus_points == Decimal("1.4500")
    assert rows[0].dim_time_id == 12 * 60 + 59
    reasons = {r.paid_time: r.reason for r in resolved.collect()}
    assert reasons["2024-01-01 13:01:00"] == "unknown_method"


def test_receipts_cover_loaded_lines(loaded, spark, sf001):
    t = Tables(spark, sf001)
    receipts = facts.load_receipts(loaded.lines, loaded.payments, loaded.snapshots,
                                   loaded.closed, t.pos_sessions)
    n_lines = loaded.sales.count()
    transferred = receipts.filter(F.col("field") == "Transferred").count()
    assert transferred == n_lines
    assert receipts.groupBy("source_path", "field").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payments_match_sql(spark, data_root, folder):
    import os

    from tests.compare import assert_same
    d = os.path.join(data_root, folder)
    assert_same(facts.load_payments_job(spark, d), d, facts.LOAD_PAYMENTS_SQL)
    assert_same(reports.payment_method_mix_job(spark, d), d, facts.PAYMENT_METHOD_MIX_SQL)
    assert_same(reports.payments_report_job(spark, d), d, facts.PAYMENTS_REPORT_SQL)


def test_change_files_that_arrive_later_show_in_the_next_load(spark, sf0001, tmp_path):
    for name in ("pos_sessions", "pos_order_lines", "pos_payments"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    feed = pq.read_table(f"{sf0001}/change_feed.parquet")
    (tmp_path / "change_feed.parquet").mkdir()
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), tmp_path / "change_feed.parquet" / "1.parquet")
    for job in (facts.load_item_sales_job, facts.load_sale_details_job):
        assert job(spark, str(tmp_path)).count() < job(spark, sf0001).count()
    pq.write_table(feed.slice(half), tmp_path / "change_feed.parquet" / "2.parquet")
    for job in (facts.load_item_sales_job, facts.load_sale_details_job):
        assert job(spark, str(tmp_path)).count() == job(spark, sf0001).count()
