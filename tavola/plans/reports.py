"""Reporting views over the loaded facts, with names as they were at each sale.

The item sales report attaches calendar parts, session status and the item,
category and menu names valid at the minute of sale. Only the names are
point-in-time; the category and menu links come from each member's latest
version. The two item-to-menu paths (through the category for a-la-carte
menus, the item's own menu for set menus) are resolved on the small
dimension side and the fact table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.columns import full_name, sale_minute, stable_key
from tavola.plans import dimensions as dm
from tavola.plans.calendar import SPECIAL_MEMBERS, UNKNOWN, with_calendar
from tavola.plans.facts import LINE_KEY, Loaded, load_all, load_payments, session_totals

A_LA_CARTE_TYPE = 1
SET_MENU_TYPE = 2


def _label(dimension: str, member_id: int) -> str:
    return next(lbl for d, m, _, lbl in SPECIAL_MEMBERS if d == dimension and m == member_id)


def _latest(versions: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each member's last version (partial ``max_by`` aggregation)."""
    return (versions.groupBy(key)
            .agg(F.max_by(F.struct(*cols), "from_date").alias("l"))
            .select(key, "l.*"))


def item_menu_paths(items: DataFrame, cats: DataFrame, menus: DataFrame) -> DataFrame:
    """Per priced-item member, the menus its sales report under (zero, one or two).

    Path 1 goes through the member's latest category to that category's latest
    menu, kept for a-la-carte menus; path 2 takes the member's own latest menu,
    kept for set menus. Category -1 (bundles) is the unknown category, whose
    menu is the unknown menu. Everything here is dimension-sized.
    """
    links = _latest(items, "prod_items_id", ["original_cat_id", "original_menu_id"]).select(
        "prod_items_id", F.col("original_cat_id").alias("link_cat"),
        F.col("original_menu_id").alias("own_menu"))
    cat_menu = _latest(cats, "original_cat_id", ["original_menu_id"]).select(
        F.col("original_cat_id").alias("link_cat"), F.col("original_menu_id").alias("cat_menu"))
    types = _latest(menus, "original_menu_id", ["original_mt_id"]).withColumnRenamed(
        "original_menu_id", "menu")
    with_cat = links.join(cat_menu, "link_cat", "left").withColumn(
        "cat_menu", F.when(F.col("link_cat") == -1, F.lit(UNKNOWN).cast("bigint"))
        .otherwise(F.col("cat_menu")))
    path1 = (with_cat.join(types, F.col("cat_menu") == F.col("menu"))
             .filter(F.col("original_mt_id") == A_LA_CARTE_TYPE)
             .select("prod_items_id", "link_cat", F.col("menu").alias("original_menu_id")))
    path2 = (with_cat.join(types, F.col("own_menu") == F.col("menu"))
             .filter(F.col("original_mt_id") == SET_MENU_TYPE)
             .select("prod_items_id", "link_cat", F.col("menu").alias("original_menu_id")))
    return path1.unionByName(path2)


def item_sales_report(loaded: Loaded) -> DataFrame:
    h = loaded.histories
    items = dm.scd4_items(h.items)
    cats = dm.scd4_categories(h.categories)
    menus = dm.scd4_menus(h.menus)
    sales = loaded.sales.withColumn("sold_at", sale_minute("order_time"))

    item_version = items.select(
        F.col("original_item_id"), F.col("price"), F.col("from_date").alias("item_version_from"),
        "prod_items_id", F.col("name").alias("item_name"))
    paths = item_menu_paths(items, cats, menus)
    cat_names = cats.select(F.col("original_cat_id").alias("c_id"),
                            F.col("from_date").alias("c_from"), F.col("end_date").alias("c_end"),
                            F.col("name").alias("v_cat_name"))
    menu_names = menus.select(F.col("original_menu_id").alias("m_id"),
                              F.col("from_date").alias("m_from"), F.col("end_date").alias("m_end"),
                              F.col("menu_name").alias("v_menu_name"))
    # The fact side is read once: each join below is against a dimension-sized table.
    named = (sales.join(item_version, ["original_item_id", "price", "item_version_from"], "left")
             .join(paths, "prod_items_id")
             .join(cat_names, (F.col("link_cat") == F.col("c_id"))
                   & (F.col("c_from") <= F.col("sold_at")) & (F.col("sold_at") < F.col("c_end")),
                   "left")
             .join(menu_names, (F.col("original_menu_id") == F.col("m_id"))
                   & (F.col("m_from") <= F.col("sold_at")) & (F.col("sold_at") < F.col("m_end")),
                   "left"))
    cat_name = F.when(F.col("link_cat") == -1, F.lit(_label("prod_categories", UNKNOWN))) \
        .otherwise(F.col("v_cat_name"))

    status = loaded.closed.select("session_guid", "session_status")
    cust = _label("dim_customers", UNKNOWN)
    emp = _label("dim_employees", -10)
    out = with_calendar(named).join(status, "session_guid", "left")
    return out.select(
        "isf_guid", *LINE_KEY, "year", "halfyear", "quarter", "month", "day", "week", "weekday",
        "weekdayname", "hour", "minute",
        full_name(F.lit(cust), F.lit(cust)).alias("cust_name"),
        full_name(F.lit(emp), F.lit(emp)).alias("emp_name"),
        "original_menu_id", stable_key("session_guid").alias("dim_sessions_id"),
        "session_status", F.col("v_menu_name").alias("menu_name"),
        F.col("link_cat").alias("original_cat_id"), cat_name.alias("cat_name"),
        "original_item_id", "item_name", "quantity_sold",
        (F.col("quantity_sold") * F.col("price")).cast("decimal(21,2)").alias("amount"))


def monthly_revenue_by_menu_category(report: DataFrame) -> DataFrame:
    """Revenue, quantity and sales per month, menu name and category name."""
    return (report.groupBy("year", "month", "menu_name", "cat_name")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("revenue"),
                 F.sum("quantity_sold").alias("quantity"), F.count("*").alias("sales")))


def hourly_sales_profile(report: DataFrame) -> DataFrame:
    """Revenue, quantity and distinct sessions per weekday and hour of day."""
    return (report.groupBy("weekday", "hour")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("revenue"),
                 F.sum("quantity_sold").alias("quantity"),
                 F.count_distinct("dim_sessions_id").alias("sessions")))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Monthly payment counts and amounts per method."""
    return (payments.withColumn("year", (F.col("dim_date_id") / 10000).cast("int"))
            .withColumn("month", ((F.col("dim_date_id") / 100) % 100).cast("int"))
            .groupBy("year", "month", "payment_method")
            .agg(F.count("*").alias("payments"),
                 F.sum("price_paid").cast("decimal(38,2)").alias("paid"),
                 F.sum("discount").cast("decimal(38,2)").alias("discounts"),
                 F.sum("bonus_points").cast("decimal(38,4)").alias("bonus")))


def option_popularity(details: DataFrame, sales: DataFrame) -> DataFrame:
    """How often each option is chosen, in how many sessions, with what quantity."""
    chosen = (details.filter(F.col("kind") == "selection")
              .join(sales.select(*LINE_KEY, "quantity_sold"), LINE_KEY))
    return (chosen.groupBy("selg_id", "sel_id")
            .agg(F.count("*").alias("chosen"), F.count_distinct("session_guid").alias("sessions"),
                 F.sum("quantity_sold").alias("quantity")))


def payment_reconciliation(closed: DataFrame, totals: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Billed versus paid for every paid session."""
    paid = (payments.groupBy("session_guid")
            .agg(F.sum("price_paid").alias("paid"), F.sum("discount").alias("discount")))
    zero = F.lit(0).cast("decimal(38,2)")
    out = (closed.filter(F.col("session_status") == "P").select("session_guid")
           .join(totals.select("session_guid", "bill"), "session_guid", "left")
           .join(paid, "session_guid", "left"))
    bill = F.coalesce(F.col("bill"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    paid_c = F.coalesce(F.col("paid"), zero).cast("decimal(38,2)")
    return out.select("session_guid", bill.alias("bill"), paid_c.alias("paid"),
                      F.coalesce(F.col("discount"), zero).cast("decimal(38,2)").alias("discount"),
                      (paid_c - bill).cast("decimal(38,2)").alias("gap"))


def top_items_by_month(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling items of each month by quantity (ties: lower item id)."""
    monthly = (sales.withColumn("year", (F.col("dim_date_id") / 10000).cast("int"))
               .withColumn("month", ((F.col("dim_date_id") / 100) % 100).cast("int"))
               .groupBy("year", "month", "original_item_id")
               .agg(F.sum("quantity_sold").alias("quantity"),
                    F.sum(F.col("quantity_sold") * F.col("price")).cast("decimal(38,2)")
                    .alias("revenue")))
    # Items per month are bounded by the catalog, so the per-month window is small.
    w = Window.partitionBy("year", "month").orderBy(F.desc("quantity"), "original_item_id")
    return (monthly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("year", "month", F.col("rank").cast("int"), "original_item_id", "quantity",
                    "revenue"))


def detailed_item_sales_report(loaded: Loaded) -> DataFrame:
    """Each option or component detail with the names valid at the sale minute."""
    details = loaded.details.withColumn("sold_at",
                                        sale_minute("order_time"))
    sel = dm.scd2_selections(loaded.histories.selections).select(
        F.col("original_selg_id").alias("selg_id"), F.col("original_sel_id").alias("sel_id"),
        F.col("from_date").alias("version_from"), F.col("selg_name").alias("v_selg"),
        F.col("sel_name").alias("v_sel"), F.lit("selection").alias("kind"))
    comp = dm.scd2_custom_items(loaded.histories.custom_items).select(
        F.col("original_item_id").alias("custom_item_id"),
        F.col("from_date").alias("version_from"), F.col("name").alias("v_comp"),
        F.lit("component").alias("kind"))
    d = (details.join(sel, ["kind", "selg_id", "sel_id", "version_from"], "left")
         .join(comp, ["kind", "custom_item_id", "version_from"], "left"))
    is_sel = F.col("kind") == "selection"
    return d.select(
        *LINE_KEY, "kind", "position",
        F.year("sold_at").alias("year"), F.month("sold_at").alias("month"),
        F.dayofmonth("sold_at").alias("day"), F.hour("sold_at").alias("hour"),
        F.minute("sold_at").alias("minute"),
        F.when(is_sel, F.col("v_selg")).otherwise(F.lit("No Selection Group")).alias("selg_name"),
        F.when(is_sel, F.col("v_sel")).otherwise(F.lit(_label("dim_selections", -1)))
        .alias("sel_name"),
        F.when(is_sel, F.lit(_label("prod_custom_items", -1))).otherwise(F.col("v_comp"))
        .alias("custom_item_name"),
        F.lit(_label("dim_extra_items", -1)).alias("extra_name"))


def payments_report(loaded: Loaded) -> DataFrame:
    """Payments with calendar parts, session status and method, ordered by date."""
    pays = load_payments(loaded.payments)
    cust = _label("dim_customers", UNKNOWN)
    emp = _label("dim_employees", -10)
    return (with_calendar(pays)
            .join(loaded.closed.select("session_guid", "session_status"), "session_guid", "left")
            .orderBy("dim_date_id", "session_status", "payment_method")
            .select("session_guid", "paid_time", "dim_date_id", "year", "month", "day", "hour",
                    "minute", "session_status", "payment_method", "price_paid", "discount",
                    "bonus_points", full_name(F.lit(cust), F.lit(cust)).alias("cust_name"),
                    full_name(F.lit(emp), F.lit(emp)).alias("emp_name")))


REPORT_DIMENSIONS = ("menus", "categories")


def item_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_sales_report(load_all(spark, data_dir, REPORT_DIMENSIONS))


def monthly_revenue_by_menu_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_by_menu_category(item_sales_report_job(spark, data_dir))


def hourly_sales_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales_profile(item_sales_report_job(spark, data_dir))


def payment_method_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(load_payments(load_all(spark, data_dir, ()).payments))


def option_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = load_all(spark, data_dir)
    return option_popularity(loaded.details, loaded.sales)


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = load_all(spark, data_dir, ())
    return payment_reconciliation(loaded.closed, session_totals(loaded.sales),
                                  load_payments(loaded.payments))


def top_items_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_month(load_all(spark, data_dir, ()).sales)


def detailed_item_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detailed_item_sales_report(load_all(spark, data_dir))


def payments_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_report(load_all(spark, data_dir, ()))
