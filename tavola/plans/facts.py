"""Sales, sale-detail and payment facts from the point-of-sale feed.

Each order line is resolved against the priced-item version valid at the
minute of sale: an equi-join on (item, price) with a validity residual, so it
plans as a hash join (the item dimension is catalog-sized and adaptive
execution broadcasts it at run time; a hot item never concentrates in one
task). Fact ids are derived from the line identity, so reruns and restarts
produce the same ids and a replay adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import (date_key, hex_guid, minute_key, parse_ts, sale_minute,
                                      session_guid, time_text)
from tavola.plans import dimensions as dm
from tavola.plans.calendar import PAYMENT_METHODS, SELF_SERVICE_EMPLOYEE, UNKNOWN
from tavola.plans.changes import load_change_files
from tavola.plans.sessions import close_sessions, latest_session_snapshots, line_deliveries
from tavola.session import written
from tavola.sources.tables import Tables

LINE_KEY = ["session_guid", "order_time", "line_key"]
# Histories the detail facts resolve against.
DETAIL_DIMENSIONS = ("selections", "custom_items")
PAYMENT_KEY = ["session_guid", "paid_time"]


def _valid_at(ts: str) -> Column:
    return (F.col("from_date") <= F.col(ts)) & (F.col(ts) < F.col("end_date"))


def resolve_lines(lines: DataFrame, sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Every distinct line with its item version (if any) and the first failing reason.

    ``lines`` is ``line_deliveries`` output, ``items`` the scd4_items versions.
    """
    known_sessions = sessions.select(session_guid().alias("session_guid")).distinct()
    known_items = items.select(F.col("original_item_id").alias("item_key")).distinct()
    versions = items.select(
        F.col("original_item_id").alias("v_item"), F.col("price").alias("v_price"),
        "from_date", "end_date")
    # Equi-join on (item, price) with the validity residual inside the outer join:
    # a line keeps exactly one row, with the version valid at its minute or none.
    match = ((F.col("item_key") == F.col("v_item")) & (F.col("unit_price") == F.col("v_price"))
             & _valid_at("sold_at"))
    every = lines.join(versions, match, "left").select(
        *lines.columns, F.col("from_date").alias("item_version_from"))
    flags = (every
             .join(known_sessions.withColumn("has_session", F.lit(True)), "session_guid", "left")
             .join(known_items.withColumn("has_item", F.lit(True)), "item_key", "left"))
    reason = (F.when(F.col("sold_at").isNull(), "bad_time")
              .when(F.col("quantity").isNull(), "no_quantity")
              .when(F.col("has_session").isNull(), "no_session")
              .when(F.col("has_item").isNull(), "unknown_item")
              .when(F.col("item_version_from").isNull(), "no_price_version"))
    return flags.withColumn("reason", reason).drop("has_session", "has_item")


def load_item_sales(resolved: DataFrame) -> DataFrame:
    """One sales fact per loaded line (output of ``resolve_lines`` without a reason)."""
    return resolved.filter(F.col("reason").isNull()).select(
        hex_guid(*LINE_KEY).alias("isf_guid"), *LINE_KEY,
        F.col("quantity").alias("quantity_sold"), F.col("unit_price").alias("price"),
        "dim_date_id", "dim_time_id", F.col("item_key").alias("original_item_id"),
        "item_version_from", F.lit(SELF_SERVICE_EMPLOYEE).cast("bigint").alias("dim_employees_id"),
        F.lit(UNKNOWN).cast("bigint").alias("dim_customers_id"))


def quarantine_unresolved_sales(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "item_key", F.col("unit_price").alias("price_key"), "reason")


def load_sale_details(resolved: DataFrame, selections: DataFrame,
                      custom_items: DataFrame) -> DataFrame:
    """One detail per chosen option and per set-menu component, valid at the sale minute.

    Both lists of a line are turned into one list of (kind, position, ids) and
    exploded once; a single join against the option and component versions
    (keyed by kind and ids, validity as the residual) resolves them, so the
    loaded lines are read once.
    """
    loaded = resolved.filter(F.col("reason").isNull())
    chosen = F.transform(F.coalesce("selections", F.array().cast(
        "array<struct<group_key:bigint,selection_key:bigint>>")), lambda x, i: F.struct(
        F.lit("selection").alias("kind"), (i + 1).alias("position"),
        x["group_key"].alias("k1"), x["selection_key"].alias("k2")))
    parts = F.transform(F.coalesce("customizations", F.array().cast(
        "array<struct<custom_item_key:bigint>>")), lambda x, i: F.struct(
        F.lit("component").alias("kind"), (i + 1).alias("position"),
        x["custom_item_key"].alias("k1"), F.lit(0).cast("bigint").alias("k2")))
    candidates = (loaded.select(*LINE_KEY, "sold_at",
                                F.explode(F.concat(chosen, parts)).alias("d"))
                  .select(*LINE_KEY, "sold_at", "d.*")
                  .filter(F.col("k1").isNotNull() & F.col("k2").isNotNull()))
    versions = (selections.select(F.lit("selection").alias("kind"),
                                  F.col("original_selg_id").alias("k1"),
                                  F.col("original_sel_id").alias("k2"), "from_date", "end_date")
                .unionByName(custom_items.select(
                    F.lit("component").alias("kind"), F.col("original_item_id").alias("k1"),
                    F.lit(0).cast("bigint").alias("k2"), "from_date", "end_date")))
    is_sel = F.col("kind") == "selection"
    return (candidates.join(versions, ["kind", "k1", "k2"]).filter(_valid_at("sold_at"))
            .select(*LINE_KEY, "kind", F.col("position").cast("int"),
                    F.when(is_sel, F.col("k1")).alias("selg_id"),
                    F.when(is_sel, F.col("k2")).alias("sel_id"),
                    F.when(~is_sel, F.col("k1")).alias("custom_item_id"),
                    F.col("from_date").alias("version_from")))


def payment_deliveries(payments: DataFrame) -> DataFrame:
    """One row per payment (session, paid time) from its latest delivery."""
    p = payments.withColumn("session_guid", session_guid())
    order = F.struct("snapshot_at", F.col("payment_guid").isNotNull(),
                     F.coalesce("payment_method", F.lit("")),
                     F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)")))
    return (p.groupBy(*PAYMENT_KEY)
            .agg(F.max_by(F.struct("session_key", "payment_method", "total_amount", "discount"),
                          order).alias("v"))
            .select(*PAYMENT_KEY, "v.*"))


def resolve_payments(payments: DataFrame, closed: DataFrame) -> DataFrame:
    """Payments with the first failing reason (NULL when loadable), except those of open sessions, which wait."""
    p = payment_deliveries(payments).join(closed.select("session_guid", "session_status"), "session_guid", "left")
    paid_at = sale_minute("paid_time")
    reason = (F.when(paid_at.isNull(), "bad_time")
              .when(F.col("session_status").isNull(), "no_session")
              .when(~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)),
                    "unknown_method"))
    return (p.filter(F.coalesce("session_status", F.lit("")) != "O")
            .withColumn("paid_at", paid_at).withColumn("reason", reason).drop("session_status"))


def quarantine_unmatched_payments(resolved: DataFrame) -> DataFrame:
    """Payments that cannot be loaded as they are, with the reason."""
    return resolved.filter(F.col("reason").isNotNull()).select(
        *PAYMENT_KEY, "payment_method", "total_amount", "reason")


def load_payments(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("reason").isNull()).select(
        *PAYMENT_KEY, "payment_method", F.col("total_amount").alias("price_paid"), "discount",
        (F.col("total_amount") * F.lit(0.05).cast("decimal(3,2)")).cast("decimal(18,4)")
        .alias("bonus_points"),
        date_key("paid_at").alias("dim_date_id"), minute_key("paid_at").alias("dim_time_id"),
        F.lit(SELF_SERVICE_EMPLOYEE).cast("bigint").alias("dim_employees_id"),
        F.lit(UNKNOWN).cast("bigint").alias("dim_customers_id"))


def payment_guid() -> Column:
    return hex_guid(F.lit("payment"), *PAYMENT_KEY)


def load_receipts(resolved_lines: DataFrame, resolved_payments: DataFrame,
                  snapshots: DataFrame, closed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Acknowledgements for the POS store: one row per (path, field)."""
    lines = resolved_lines.filter(F.col("reason").isNull()).select(
        F.concat_ws("/", F.lit("Orders"), "session_key", "order_time", "line_key")
        .alias("source_path"), hex_guid(*LINE_KEY).alias("guid"))
    line_rows = lines.select("source_path", F.explode(F.array(
        F.struct(F.lit("Transferred").alias("field"), F.lit("True").alias("value")),
        F.struct(F.lit("TransferGUID").alias("field"), F.col("guid").alias("value")))).alias("r")
    ).select("source_path", "r.*")
    pay_rows = resolved_payments.filter(F.col("reason").isNull()).select(
        F.concat_ws("/", F.lit("Payments"), "session_key", "paid_time").alias("source_path"),
        F.lit("PaymentGUID").alias("field"), payment_guid().alias("value"))
    source_key = (sessions.withColumn("session_guid", session_guid())
                  .groupBy("session_guid")
                  .agg(F.max_by("session_key", "snapshot_at").alias("session_key")))
    pending = (closed.filter(F.col("session_status").isin("P", "E"))
               .join(snapshots.filter(~F.col("transmitted")).select("session_guid"),
                     "session_guid", "left_semi")
               .join(source_key, "session_guid"))
    entries = F.array(
        F.struct(F.lit("Closed").alias("field"),
                 time_text("session_closed").alias("value")),
        F.struct(F.lit("ClosingTransmitted").alias("field"), F.lit("True").alias("value")))
    expired_extra = F.array(F.struct(F.lit("Active").alias("field"), F.lit("False").alias("value")))
    sess_rows = pending.select(
        F.concat_ws("/", F.lit("Sessions"), "session_key").alias("source_path"),
        F.explode(F.when(F.col("session_status") == "E", F.concat(entries, expired_extra))
                  .otherwise(entries)).alias("r")).select("source_path", "r.*")
    return line_rows.unionByName(pay_rows).unionByName(sess_rows)


def session_totals(sales: DataFrame) -> DataFrame:
    """Each session's bill, its 5% bonus and the number of loaded lines."""
    return (sales.groupBy("session_guid")
            .agg(F.sum(F.col("quantity_sold") * F.col("price")).alias("bill"),
                 F.count("*").alias("lines"))
            .select("session_guid", F.col("bill").cast("decimal(28,2)").alias("bill"),
                    (F.col("bill") * F.lit(0.05).cast("decimal(3,2)")).cast("decimal(30,4)")
                    .alias("bonus"), "lines"))


@dataclass
class Loaded:
    """The loaded facts of one data folder and the dimensions they resolved against."""

    lines: DataFrame
    sales: DataFrame
    payments: DataFrame
    closed: DataFrame
    snapshots: DataFrame
    histories: dm.Histories
    tables: Tables

    @property
    def details(self) -> DataFrame:
        return load_sale_details(self.lines, dm.scd2_selections(self.histories.selections),
                                 dm.scd2_custom_items(self.histories.custom_items))


def load_all(spark: SparkSession, data_dir: str,
             dims: tuple[str, ...] = ("items", "selections", "custom_items")) -> Loaded:
    """Facts of one data folder with the dimension histories ``dims`` (items always)."""
    t = Tables(spark, data_dir)
    histories = dm.build_histories(load_change_files(t.change_feed),
                                   tuple(dict.fromkeys(("items", *dims))))
    items = dm.scd4_items(histories.items)
    lines = resolve_lines(line_deliveries(t.pos_order_lines), t.pos_sessions, items)
    snapshots = latest_session_snapshots(t.pos_sessions)
    closed = close_sessions(snapshots)
    payments = resolve_payments(t.pos_payments, closed)
    return Loaded(lines=lines, sales=load_item_sales(lines), payments=payments, closed=closed,
                  snapshots=snapshots, histories=histories, tables=t)


def _items_only(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, data_dir)
    items = written(dm.scd4_items(dm.item_history(load_change_files(t.change_feed))), "item-versions")
    return t, resolve_lines(line_deliveries(t.pos_order_lines), t.pos_sessions, items)


def load_item_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_item_sales(_items_only(spark, data_dir)[1])


def quarantine_unresolved_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_unresolved_sales(_items_only(spark, data_dir)[1])


def load_sale_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir, DETAIL_DIMENSIONS).details


def load_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    closed = close_sessions(latest_session_snapshots(t.pos_sessions))
    return load_payments(resolve_payments(t.pos_payments, closed))


def quarantine_unmatched_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    closed = close_sessions(latest_session_snapshots(t.pos_sessions))
    return quarantine_unmatched_payments(resolve_payments(t.pos_payments, closed))


def load_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, lines = _items_only(spark, data_dir)
    snapshots = latest_session_snapshots(t.pos_sessions)
    closed = close_sessions(snapshots)
    return load_receipts(lines, resolve_payments(t.pos_payments, closed), snapshots, closed,
                         t.pos_sessions)


def session_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_totals(load_item_sales_job(spark, data_dir))


def repoint_detail_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail facts that back-dated option or component changes move to a new version."""
    loaded = load_all(spark, data_dir, DETAIL_DIMENSIONS)
    details = loaded.details.withColumn("sold_at",
                                        sale_minute("order_time"))
    return dm.repoint_detail_facts(details, loaded.histories)


_LOADED_PAYMENTS_CTE = """
s AS (SELECT *, upper(trim(session_key)) AS session_guid FROM pos_sessions),
latest AS (
  SELECT session_guid,
         arg_max(struct_pack(active, expires, closed, closing_transmitted),
                 struct_pack(snapshot_at, t := coalesce(closing_transmitted = 'True', false),
                             f := coalesce(active = 'False', false), c1 := coalesce(closed, ''),
                             c2 := coalesce(expires, ''), c3 := coalesce(created, ''))) AS v
  FROM s GROUP BY session_guid
),
closed AS (
  SELECT session_guid,
         CASE WHEN coalesce(v.closing_transmitted = 'True', false) THEN
                CASE WHEN try_strptime(v.closed, '%Y-%m-%d %H:%M:%S')
                          > try_strptime(v.expires, '%Y-%m-%d %H:%M:%S') THEN 'E' ELSE 'P' END
              WHEN NOT coalesce(CASE trim(v.active) WHEN 'True' THEN true WHEN 'False' THEN false END,
                                true) THEN 'P'
              WHEN try_strptime(v.expires, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2025-01-01 00:00:00'
                THEN 'E'
              ELSE 'O' END AS status
  FROM latest
),
p AS (
  SELECT upper(trim(session_key)) AS session_guid, paid_time,
         arg_max(struct_pack(payment_method, total_amount, discount),
                 struct_pack(snapshot_at, g := payment_guid IS NOT NULL,
                             m := coalesce(payment_method, ''),
                             a := coalesce(total_amount, CAST(0 AS DECIMAL(18,2))))) AS v
  FROM pos_payments GROUP BY 1, 2
),
loaded AS (
  SELECT p.session_guid, p.paid_time, c.status AS session_status,
         p.v.payment_method AS payment_method,
         p.v.total_amount AS price_paid, p.v.discount AS discount,
         CAST(p.v.total_amount * CAST(0.05 AS DECIMAL(3,2)) AS DECIMAL(18,4)) AS bonus_points,
         date_trunc('minute', try_strptime(p.paid_time, '%Y-%m-%d %H:%M:%S')) AS paid_at
  FROM p JOIN closed c ON c.session_guid = p.session_guid AND c.status IN ('P', 'E')
  WHERE try_strptime(p.paid_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND p.v.payment_method IN ('Cash', 'VISA', 'Credit Card')
)"""

LOAD_PAYMENTS_SQL = f"""
WITH {_LOADED_PAYMENTS_CTE}
SELECT session_guid, paid_time, payment_method, price_paid, discount, bonus_points,
       CAST(strftime(paid_at, '%Y%m%d') AS INTEGER) AS dim_date_id,
       CAST(hour(paid_at) * 60 + minute(paid_at) AS INTEGER) AS dim_time_id,
       CAST(-10 AS BIGINT) AS dim_employees_id, CAST(-404 AS BIGINT) AS dim_customers_id
FROM loaded
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH {_LOADED_PAYMENTS_CTE}
SELECT CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       payment_method, count(*) AS payments, CAST(sum(price_paid) AS DECIMAL(38,2)) AS paid,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discounts,
       CAST(sum(bonus_points) AS DECIMAL(38,4)) AS bonus
FROM loaded GROUP BY 1, 2, 3
"""

PAYMENTS_REPORT_SQL = f"""
WITH {_LOADED_PAYMENTS_CTE}
SELECT session_guid, paid_time, CAST(strftime(paid_at, '%Y%m%d') AS INTEGER) AS dim_date_id,
       CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       CAST(day(paid_at) AS INTEGER) AS day, CAST(hour(paid_at) AS INTEGER) AS hour,
       CAST(minute(paid_at) AS INTEGER) AS minute, session_status, payment_method, price_paid,
       discount, bonus_points, 'N/A N/A' AS cust_name, 'Tablet PC Tablet PC' AS emp_name
FROM loaded
ORDER BY dim_date_id, session_status, payment_method
"""
