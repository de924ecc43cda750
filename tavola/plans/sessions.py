"""Point-of-sale sessions: latest snapshots, order lines, session lifecycle.

The POS store delivers one row per node snapshot; a session, line or payment
may arrive several times. Sessions and payments are reduced with keyed
``max_by``/``min`` aggregations, which Spark combines partially before the
shuffle; order lines, whose latest delivery carries nested lists, are ranked
in a window over the line identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.columns import (date_key, minute_key, open_end, parse_ts, sale_minute,
                                      session_guid,
                                      stable_key, ts_literal)
from tavola.sources.tables import Tables

DEFAULT_NOW = "2025-01-01 00:00:00"
DEFAULT_CATCH_UP_AT = "2024-07-01 00:00:00"
DEFAULT_CUTOFF = "2024-01-01 00:00:00"

LINE_KEY = ["session_guid", "order_time", "line_key"]


def _is(c: str, text: str) -> Column:
    return F.coalesce(F.col(c) == text, F.lit(False))


def _snapshot_order() -> Column:
    """Latest snapshot first; ties prefer a transmitted closing, then an inactive
    session, then the fuller row, so the choice never depends on input order."""
    return F.struct("snapshot_at", _is("closing_transmitted", "True"), _is("active", "False"),
                    *[F.coalesce(F.col(c), F.lit("")) for c in ("closed", "expires", "created")])


def latest_session_snapshots(sessions: DataFrame) -> DataFrame:
    """Each session's latest snapshot (ties: transmitted closing, then inactive), typed."""
    s = sessions.withColumn("session_guid", session_guid())
    latest = F.max_by(F.struct("active", "created", "expires", "closed", "closing_transmitted"),
                      _snapshot_order())
    agg = s.groupBy("session_guid").agg(
        latest.alias("s"), F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        F.min_by("created", F.col("snapshot_at")).alias("first_created"))
    active = F.trim("s.active")
    return agg.select(
        "session_guid",
        F.when(active == "True", True).when(active == "False", False).alias("active"),
        parse_ts("s.created").alias("created"), parse_ts("s.expires").alias("expires"),
        parse_ts("s.closed").alias("closed"),
        _is("s.closing_transmitted", "True").alias("transmitted"),
        "first_seen", "last_seen",
        parse_ts("first_created").alias("session_start"))


def load_pos_snapshots(sessions: DataFrame) -> DataFrame:
    return latest_session_snapshots(sessions).drop("session_start")


def line_deliveries(lines: DataFrame) -> DataFrame:
    """One row per order line from the delivery with the greatest snapshot_at.

    The deliveries of a line are ranked in one window partitioned by the line
    identity (a line is delivered a few times, so partitions stay small and
    there is no hot key); the window also yields the acknowledgement flag,
    the number of distinct deliveries and the first arrival, so the raw feed
    is shuffled once.
    """
    s = lines.withColumn("session_guid", session_guid()).withColumn(
        "is_transferred", _is("transferred", "True"))
    # Latest delivery first; ties prefer a transferred one, then the fuller row.
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(
        F.desc("snapshot_at"), F.desc("is_transferred"),
        F.desc(F.coalesce("item_key", F.lit(-1))),
        F.desc(F.coalesce("price_key", F.lit(-1).cast("decimal(10,2)"))),
        F.desc(F.coalesce("amount", F.lit(-1))))
    whole = Window.partitionBy(*LINE_KEY)
    ranked = (s.withColumn("rank", F.row_number().over(latest_first))
              .withColumn("acknowledged", F.max("is_transferred").over(whole))
              .withColumn("deliveries",
                          F.size(F.collect_set("snapshot_at").over(whole)).cast("int"))
              .withColumn("first_seen", F.min("snapshot_at").over(whole))
              .filter(F.col("rank") == 1))
    sold_at = sale_minute("order_time")
    return ranked.select(
        *LINE_KEY, "session_key", sold_at.alias("sold_at"), date_key(sold_at).alias("dim_date_id"),
        minute_key(sold_at).alias("dim_time_id"), "item_key",
        F.col("price_key").alias("unit_price"), F.col("amount").alias("quantity"),
        "selections", "customizations", "acknowledged", "deliveries", "first_seen")


def flatten_order_lines(lines: DataFrame) -> DataFrame:
    """One typed row per order line with its chosen options and components."""
    return line_deliveries(lines).drop("session_key")


def session_keys(sessions: DataFrame) -> DataFrame:
    """A stable non-negative surrogate key per session identity."""
    return (sessions.select(session_guid().alias("session_guid")).distinct()
            .select("session_guid", stable_key("session_guid").alias("dim_sessions_id")))


def register_sessions(sessions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sessions missing from the session dimension, as Open rows."""
    s = (sessions.withColumn("session_guid", session_guid())
         .groupBy("session_guid")
         .agg(F.min_by("created", F.col("snapshot_at")).alias("created")))
    if existing is not None:
        s = s.join(existing.select("session_guid"), "session_guid", "left_anti")
    return s.select("session_guid", parse_ts("created").alias("session_start"),
                    open_end().alias("session_closed"), F.lit("O").alias("session_status"))


def close_sessions(snapshots: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Final status and closing time of every session as of ``now``.

    ``snapshots`` is the output of ``latest_session_snapshots``.
    """
    at = ts_literal(now)
    active = F.coalesce(F.col("active"), F.lit(True))
    status = (F.when(F.col("transmitted"),
                     F.when(F.col("closed") > F.col("expires"), "E").otherwise("P"))
              .when(~active, "P")
              .when(F.col("expires") < at, "E")
              .otherwise("O"))
    closed = (F.when(F.col("transmitted"), F.col("closed"))
              .when(~active | (F.col("expires") < at), at)
              .otherwise(open_end()))
    return snapshots.select("session_guid", "session_start", closed.alias("session_closed"),
                            status.alias("session_status"))


def catch_up_sessions(sessions: DataFrame, at: str = DEFAULT_CATCH_UP_AT) -> DataFrame:
    """Sessions still needing work at start-up: active, or closing never transmitted."""
    known = sessions.filter(F.col("snapshot_at") <= ts_literal(at))
    order = _snapshot_order()
    latest = (known.withColumn("session_guid", session_guid())
              .groupBy("session_guid")
              .agg(F.max_by(F.struct("active", "closing_transmitted"), order).alias("s")))
    return (latest.filter(_is("s.active", "True") | ~_is("s.closing_transmitted", "True"))
            .select("session_guid", _is("s.active", "False").alias("needs_payment")))


def only_new_lines(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines first delivered at or after ``cutoff``, whatever their order time."""
    first = (lines.withColumn("session_guid", session_guid())
             .groupBy(*LINE_KEY).agg(F.min("snapshot_at").alias("first_seen")))
    late = F.col("first_seen") > parse_ts("order_time") + F.expr("INTERVAL 1 DAY")
    return (first.filter(F.col("first_seen") >= ts_literal(cutoff))
            .select(*LINE_KEY, "first_seen", F.coalesce(late, F.lit(False)).alias("late")))


def track_session_states(sessions: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Each session's states with the time reached: O, then P or E."""
    s = sessions.withColumn("session_guid", session_guid()).withColumn(
        "exp", parse_ts("expires"))
    paid_at = F.when(_is("active", "False") & (F.col("snapshot_at") <= F.col("exp")),
                     F.col("snapshot_at"))
    agg = s.groupBy("session_guid").agg(
        F.min("snapshot_at").alias("opened"), F.min(paid_at).alias("paid"),
        F.max_by("exp", F.col("snapshot_at")).alias("expires"))
    opened = agg.select("session_guid", F.lit("O").alias("state"),
                        F.col("opened").alias("reached_at"))
    paid = agg.filter(F.col("paid").isNotNull()).select(
        "session_guid", F.lit("P").alias("state"), F.col("paid").alias("reached_at"))
    expired = agg.filter(F.col("paid").isNull() & (F.col("expires") < ts_literal(now))).select(
        "session_guid", F.lit("E").alias("state"), F.col("expires").alias("reached_at"))
    return opened.unionByName(paid).unionByName(expired)


def load_pos_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_pos_snapshots(Tables(spark, data_dir).pos_sessions)


def flatten_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_order_lines(Tables(spark, data_dir).pos_order_lines)


def assign_session_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_keys(Tables(spark, data_dir).pos_sessions)


def register_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_sessions(Tables(spark, data_dir).pos_sessions)


def close_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_sessions(latest_session_snapshots(Tables(spark, data_dir).pos_sessions))


def catch_up_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catch_up_sessions(Tables(spark, data_dir).pos_sessions)


def only_new_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return only_new_lines(Tables(spark, data_dir).pos_order_lines)


def track_session_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_session_states(Tables(spark, data_dir).pos_sessions)


_LATEST_SESSION_CTE = """
s AS (SELECT *, upper(trim(session_key)) AS session_guid FROM pos_sessions),
latest AS (
  SELECT session_guid,
         arg_max(struct_pack(active, created, expires, closed, closing_transmitted),
                 struct_pack(snapshot_at, t := coalesce(closing_transmitted = 'True', false),
                             f := coalesce(active = 'False', false), c1 := coalesce(closed, ''),
                             c2 := coalesce(expires, ''), c3 := coalesce(created, ''))) AS v,
         min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
         arg_min(created, snapshot_at) AS first_created
  FROM s GROUP BY session_guid
)"""

LOAD_POS_SNAPSHOTS_SQL = f"""
WITH {_LATEST_SESSION_CTE}
SELECT session_guid,
       CASE trim(v.active) WHEN 'True' THEN true WHEN 'False' THEN false END AS active,
       try_strptime(v.created, '%Y-%m-%d %H:%M:%S') AS created,
       try_strptime(v.expires, '%Y-%m-%d %H:%M:%S') AS expires,
       try_strptime(v.closed, '%Y-%m-%d %H:%M:%S') AS closed,
       coalesce(v.closing_transmitted = 'True', false) AS transmitted, first_seen, last_seen
FROM latest
"""

CLOSE_SESSIONS_SQL = f"""
WITH {_LATEST_SESSION_CTE},
t AS (
  SELECT session_guid,
         coalesce(CASE trim(v.active) WHEN 'True' THEN true WHEN 'False' THEN false END, true) AS active,
         try_strptime(v.expires, '%Y-%m-%d %H:%M:%S') AS expires,
         try_strptime(v.closed, '%Y-%m-%d %H:%M:%S') AS closed,
         coalesce(v.closing_transmitted = 'True', false) AS transmitted,
         try_strptime(first_created, '%Y-%m-%d %H:%M:%S') AS session_start
  FROM latest
)
SELECT session_guid, session_start,
       CASE WHEN transmitted THEN closed
            WHEN NOT active OR expires < TIMESTAMP '2025-01-01 00:00:00' THEN TIMESTAMP '2025-01-01 00:00:00'
            ELSE TIMESTAMP '2999-12-31 00:00:00' END AS session_closed,
       CASE WHEN transmitted THEN (CASE WHEN closed > expires THEN 'E' ELSE 'P' END)
            WHEN NOT active THEN 'P'
            WHEN expires < TIMESTAMP '2025-01-01 00:00:00' THEN 'E'
            ELSE 'O' END AS session_status
FROM t
"""

REGISTER_SESSIONS_SQL = """
SELECT upper(trim(session_key)) AS session_guid,
       try_strptime(arg_min(created, snapshot_at), '%Y-%m-%d %H:%M:%S') AS session_start,
       TIMESTAMP '2999-12-31 00:00:00' AS session_closed, 'O' AS session_status
FROM pos_sessions GROUP BY 1
"""

FLATTEN_ORDER_LINES_SQL = """
WITH l AS (SELECT *, upper(trim(session_key)) AS session_guid FROM pos_order_lines),
g AS (
  SELECT session_guid, order_time, line_key,
         arg_max(struct_pack(item_key, price_key, amount, selections, customizations),
                 struct_pack(snapshot_at, t := coalesce(transferred = 'True', false),
                             i := coalesce(item_key, -1), p := coalesce(price_key, -1),
                             a := coalesce(amount, -1))) AS v,
         bool_or(coalesce(transferred = 'True', false)) AS acknowledged,
         CAST(count(DISTINCT snapshot_at) AS INTEGER) AS deliveries,
         min(snapshot_at) AS first_seen
  FROM l GROUP BY session_guid, order_time, line_key
)
SELECT session_guid, order_time, line_key,
       date_trunc('minute', try_strptime(order_time, '%Y-%m-%d %H:%M:%S')) AS sold_at,
       CAST(strftime(try_strptime(order_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS INTEGER) AS dim_date_id,
       CAST(hour(try_strptime(order_time, '%Y-%m-%d %H:%M:%S')) * 60
            + minute(try_strptime(order_time, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS dim_time_id,
       v.item_key, v.price_key AS unit_price, v.amount AS quantity, v.selections, v.customizations,
       acknowledged, deliveries, first_seen
FROM g
"""

CATCH_UP_SESSIONS_SQL = """
WITH s AS (SELECT *, upper(trim(session_key)) AS session_guid FROM pos_sessions
           WHERE snapshot_at <= TIMESTAMP '2024-07-01 00:00:00'),
latest AS (
  SELECT session_guid,
         arg_max(struct_pack(active, closing_transmitted),
                 struct_pack(snapshot_at, t := coalesce(closing_transmitted = 'True', false),
                             f := coalesce(active = 'False', false))) AS v
  FROM s GROUP BY session_guid
)
SELECT session_guid, coalesce(v.active = 'False', false) AS needs_payment FROM latest
WHERE coalesce(v.active = 'True', false) OR NOT coalesce(v.closing_transmitted = 'True', false)
"""

ONLY_NEW_LINES_SQL = """
WITH f AS (
  SELECT upper(trim(session_key)) AS session_guid, order_time, line_key,
         min(snapshot_at) AS first_seen
  FROM pos_order_lines GROUP BY 1, 2, 3
)
SELECT session_guid, order_time, line_key, first_seen,
       coalesce(first_seen > try_strptime(order_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 1 DAY,
                false) AS late
FROM f WHERE first_seen >= TIMESTAMP '2024-01-01 00:00:00'
"""

TRACK_SESSION_STATES_SQL = """
WITH s AS (SELECT *, upper(trim(session_key)) AS session_guid,
                  try_strptime(expires, '%Y-%m-%d %H:%M:%S') AS exp FROM pos_sessions),
a AS (
  SELECT session_guid, min(snapshot_at) AS opened,
         min(CASE WHEN active = 'False' AND snapshot_at <= exp THEN snapshot_at END) AS paid,
         arg_max(exp, snapshot_at) AS expires
  FROM s GROUP BY session_guid
)
SELECT session_guid, 'O' AS state, opened AS reached_at FROM a
UNION ALL SELECT session_guid, 'P', paid FROM a WHERE paid IS NOT NULL
UNION ALL SELECT session_guid, 'E', expires FROM a
  WHERE paid IS NULL AND expires < TIMESTAMP '2025-01-01 00:00:00'
"""
