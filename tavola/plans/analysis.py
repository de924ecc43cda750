"""Questions that managers ask of people and sales: spans, price changes, items that sell together, busy hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.columns import ts_literal
from tavola.operators.hierarchy import totals_below
from tavola.plans import dimensions as dm
from tavola.plans.changes import load_change_files
from tavola.plans.facts import load_item_sales, load_item_sales_job, resolve_lines
from tavola.plans.sessions import DEFAULT_NOW, line_deliveries, track_session_states
from tavola.session import written
from tavola.sources.tables import Tables


def management_span(details: DataFrame) -> DataFrame:
    """For each manager, the employees named below at any level and their salaries.

    In a ring of managers everyone is below everyone else; nobody is below themselves.
    """
    people = details.select(F.col("emp_id").alias("node"), F.col("manager_id").alias("parent"),
                            F.lit(1).cast("bigint").alias("people"), F.col("salary").cast("decimal(38,2)").alias("payroll"))
    direct = (people.where("parent <> node").groupBy(F.col("parent").alias("node"))
              .agg(F.count("*").alias("direct_reports")))
    return totals_below(people, ["people", "payroll"]).join(direct, "node").select(
        F.col("node").alias("manager_id"), "direct_reports", F.col("people").alias("all_reports"), "payroll")


def price_periods(items: DataFrame) -> DataFrame:
    """Item versions with the period of their price, and the price before it.

    A period is a longest run of adjoining versions of one price variant at the same price.
    """
    variant = Window.partitionBy("prod_items_id").orderBy("from_date")
    adjoins = F.lag("end_date").over(variant) == F.col("from_date")
    before = F.when(adjoins, F.lag("price").over(variant))
    begins = ~F.coalesce(before.eqNullSafe(F.col("price")) & adjoins, F.lit(False))
    runs = (items.withColumn("before", before).withColumn("begins", begins)
            .withColumn("run", F.sum(F.col("begins").cast("int")).over(variant)))
    run = Window.partitionBy("prod_items_id", "run")
    return runs.select(
        "original_item_id", "price", F.col("from_date").alias("item_version_from"), "prod_items_id",
        F.min("from_date").over(run).alias("price_from"), F.max("end_date").over(run).alias("price_until"),
        F.max(F.when(F.col("begins"), F.col("before"))).over(run).alias("previous_price"))


def sales_by_price_period(items: DataFrame, sales: DataFrame) -> DataFrame:
    """What each price of an item sold while it was in force, and the price before it.

    Sales are summed by version and session before they meet the periods, so an item that
    sells very often is combined where it is read.
    """
    version = ["original_item_id", "price", "item_version_from"]
    period = ["original_item_id", "price", "price_from", "price_until", "previous_price"]
    visits = sales.groupBy(*version, "session_guid").agg(
        F.sum("quantity_sold").alias("quantity"), F.sum(F.col("quantity_sold") * F.col("price")).alias("revenue"))
    sold = price_periods(items).join(visits, version, "left")
    by_session = sold.groupBy(*period, "session_guid").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    return by_session.groupBy(*period).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count("session_guid").alias("sessions"))


def items_ordered_together(sales: DataFrame) -> DataFrame:
    """Pairs of items by the number of sessions that ordered both, and by how much that exceeds chance.

    Each item counts once per session. Pairs come from a join by session, which Spark splits
    where a session holds very many items, and are counted before they are shuffled.
    """
    ordered = written(sales.select("session_guid", "original_item_id").distinct(), "ordered-items")
    sessions = ordered.select("session_guid").distinct().count()
    alone = ordered.groupBy("original_item_id").count()
    a, b = (ordered.select("session_guid", F.col("original_item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = a.join(b, "session_guid").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    for name in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("original_item_id").alias(f"item_{name}"), F.col("count").alias(f"sessions_{name}")),
                           f"item_{name}")
    lift = F.col("together") * F.lit(float(sessions)) / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return pairs.select("item_a", "item_b", "together", "sessions_a", "sessions_b", lift.alias("lift"))


def peak_occupancy(states: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Per day, the greatest number of visits open at once, when it was first reached, and the visits begun.

    ``states`` is the output of ``track_session_states``. A visit is cut at midnight, so the days
    are counted side by side.
    """
    ends = F.min(F.when(F.col("state") != "O", F.col("reached_at")))
    visits = (states.groupBy("session_guid").agg(F.min(F.when(F.col("state") == "O", F.col("reached_at"))).alias("start"),
                                                 F.coalesce(ends, ts_literal(now)).alias("stop"))
              .where("start < stop"))
    midnight = F.col("day").cast("timestamp_ntz")
    last_day = F.to_date(F.col("stop") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = (visits.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
             .select("day", F.greatest("start", midnight).alias("start"), (F.col("start") >= midnight).alias("begun"),
                     F.least("stop", midnight + F.expr("INTERVAL 1 DAY")).alias("stop")))
    # One row per instant at which the number changes.
    steps = (parts.select("day", "begun", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                            F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))).alias("s"))
             .groupBy("day", "s.at").agg(F.sum("s.change").alias("change"),
                                         F.sum(((F.col("s.change") == 1) & F.col("begun")).cast("bigint")).alias("opened")))
    open_now = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (steps.withColumn("open", open_now).groupBy("day")
            .agg(F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("peak_from"),
                 F.sum("opened").alias("opened")))


def management_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return management_span(Tables(spark, data_dir).employee_details)


def sales_by_price_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    items = written(dm.scd4_items(dm.item_history(load_change_files(t.change_feed))), "item-versions")
    return sales_by_price_period(items, load_item_sales(resolve_lines(line_deliveries(t.pos_order_lines), t.pos_sessions, items)))


def items_ordered_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_ordered_together(load_item_sales_job(spark, data_dir))


def peak_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_occupancy(track_session_states(Tables(spark, data_dir).pos_sessions))
