"""Loading the whole warehouse: dimensions, histories, facts, rejects and receipts.

One load builds every table from the change files and the point-of-sale feed and commits them
together. Dimensions come first, and the facts resolve against the stored ones. A second load
over the same feeds changes nothing. Input delivered later, corrected lines and back-dated
changes rewrite only the months whose facts they touch: a detail sold inside a spliced interval
then carries the version that the late change opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import date_key, sale_minute, stable_key
from tavola.plans import dimensions as dm
from tavola.plans import facts as fc
from tavola.plans.calendar import payment_methods, with_special_members
from tavola.plans.changes import load_change_files, quarantine_bad_changes, scd1_customers
from tavola.plans.sessions import DEFAULT_NOW, close_sessions, latest_session_snapshots, line_deliveries
from tavola.session import intermediate_tables, scratch_path, written
from tavola.sources.tables import Tables
from tavola.sources.warehouse import Load, Warehouse

# Versioned dimensions: (history, typed view, stored history, special members of, key, label, columns that name a member).
HISTORIES = [
    ("extras", dm.scd2_extras, "dim_extra_items", "dim_extra_items", "dim_extra_items_id", "name", ["original_exitem_id"]),
    ("selections", dm.scd2_selections, "dim_selections", "dim_selections", "dim_selections_id", "sel_name",
     ["original_selg_id", "original_sel_id"]),
    ("custom_items", dm.scd2_custom_items, "prod_custom_items", "prod_custom_items", "prod_custom_items_id", "name",
     ["original_item_id"]),
    ("menus", dm.scd4_menus, "prod_menus_history", "prod_menus", "prod_menus_id", "menu_name", ["prod_menus_id"]),
    ("categories", dm.scd4_categories, "prod_categories_history", "prod_categories", "prod_cat_id", "name", ["prod_cat_id"]),
    ("items", dm.scd4_items, "prod_items_history", "prod_items", "prod_items_id", "name", ["prod_items_id"]),
    ("employees", dm.scd4_employees, "dim_employees_history", "dim_employees", "dim_employees_id", "last_name",
     ["dim_employees_id"]),
]


def current_members(history: DataFrame, key: str) -> DataFrame:
    """Each member's last version, also of members that were deleted."""
    last = F.max_by(F.struct(*history.columns), "from_date").alias("last")
    return history.groupBy(F.col(key).alias("_member")).agg(last).select("last.*")


def _put_dimensions(load: Load, accepted: DataFrame, histories: dm.Histories) -> None:
    start = load.state["settings"].get("history_start")
    for name, typed, table, specials, key, label, member in HISTORIES:
        versions = typed(getattr(histories, name))
        if start:
            versions = dm.apply_backdate(versions, member, start)
        load.put(table, with_special_members(versions, specials, key, label))
        if table != specials:
            stored = load.table(table).drop("load_timestamp", "load_id")
            load.put(specials, current_members(stored, key))
    load.put("dim_customers", with_special_members(scd1_customers(accepted), "dim_customers", "dim_customers_id", "last_name"))
    load.put("dim_payment_methods", payment_methods(load.warehouse.spark))


def month_of(time: str) -> Column:
    """The month (yyyyMM) of a time as the point of sale writes it; 0 if it is none."""
    return F.coalesce((date_key(sale_minute(time)) / 100).cast("int"), F.lit(0))


def _put_facts(load: Load, tables: Tables, snapshots: DataFrame, closed: DataFrame, months: list[int] | None) -> None:
    def put(name: str, rows: DataFrame, month: Column, amount: Column | None = None) -> None:
        load.put(name, rows.withColumn("month", month), by_month=True, amount=amount, months=months)

    lines = written(fc.resolve_lines(line_deliveries(tables.pos_order_lines), tables.pos_sessions,
                                     load.table("prod_items_history")), "resolved-lines")
    put("item_sales_fact", fc.load_item_sales(lines), month_of("order_time"), F.col("quantity_sold") * F.col("price"))
    put("detailed_item_sales_fact", fc.load_sale_details(lines, load.table("dim_selections"), load.table("prod_custom_items")),
        month_of("order_time"))
    put("rejected_sales", fc.quarantine_unresolved_sales(lines), month_of("order_time"))
    payments = written(fc.resolve_payments(tables.pos_payments, closed), "resolved-payments")
    put("payment_fact", fc.load_payments(payments), month_of("paid_time"), F.col("price_paid"))
    put("rejected_payments", fc.quarantine_unmatched_payments(payments), month_of("paid_time"))
    # Orders and payments have their time in the path; sessions have none.
    receipts = fc.load_receipts(lines, payments, snapshots, closed, tables.pos_sessions)
    put("receipts", receipts.withColumn("time", F.regexp_extract("source_path", "^(?:Orders|Payments)/[^/]*/([^/]*)", 1)), month_of("time"))


def refresh_warehouse(load: Load, tables: Tables, now: str, dimensions: tuple[DataFrame, dm.Histories] | None = None,
                      months: list[int] | None = None) -> None:
    """Write what the feeds in ``tables`` make of the warehouse; the caller commits.

    ``dimensions`` are the accepted changes and their histories, or None if there are no new ones.
    With ``months``, ``tables`` hold all order lines and payments of these months and no others,
    and the facts of other months stay.
    """
    snapshots = written(latest_session_snapshots(tables.pos_sessions), "sessions")
    closed = close_sessions(snapshots, now)
    sessions = closed.select(stable_key("session_guid").alias("dim_sessions_id"), *closed.columns)
    load.put("dim_sessions", with_special_members(sessions, "dim_sessions", "dim_sessions_id"))
    if dimensions is not None:
        _put_dimensions(load, *dimensions)
    _put_facts(load, tables, snapshots, closed, months)


def load_warehouse(tables: Tables, warehouse: Warehouse, now: str = DEFAULT_NOW, history_start: str | None = None) -> None:
    """Bring all tables of the warehouse up to date with the feeds, in one commit.

    ``now`` decides which sessions have expired. ``history_start`` moves the start of every
    member's first version back to that time, so that older facts find their dimensions; later
    loads keep to it.
    """
    load = Load(warehouse)
    if history_start:
        load.state["settings"]["history_start"] = history_start
    with intermediate_tables(tables.spark):
        load.put("rejected_changes", quarantine_bad_changes(tables.change_feed))
        changes = written(load_change_files(tables.change_feed), "accepted-changes")
        refresh_warehouse(load, tables, now, (changes, dm.build_histories(changes)))
        load.commit()


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from one data folder; returns its control rows."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_warehouse(Tables(spark, data_dir), warehouse)
    return warehouse.control()
