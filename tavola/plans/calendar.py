"""Static dimensions: calendar days, minutes of the day, placeholder members.

The calendar covers a configurable range of days. Facts outside it still get their
calendar parts, which follow from the date key itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import EARLIEST, OPEN_END, date_key

DEFAULT_START = "2010-01-01"
DEFAULT_END = "2030-12-31"


def date_dimension(spark: SparkSession, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) with calendar parts."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = spark.range(max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    return calendar_parts(d)


def calendar_columns(date: Column) -> dict[str, Column]:
    """The calendar parts of a date, by column name."""
    return {
        "year": F.year(date),
        # Half-year is quarter / 2 rounded half up: Q1-Q2 → 1, Q3-Q4 → 2.
        "halfyear": ((F.quarter(date) + 1) / 2).cast("int"),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "monthname": F.upper(F.date_format(date, "MMMM")),
        "day": F.dayofmonth(date),
        # ISO-8601 week number, shown beside the calendar year.
        "week": F.weekofyear(date),
        "weekday": F.weekday(date) + 1,
        "weekdayname": F.upper(F.date_format(date, "EEEE")),
        "dayofyear": F.dayofyear(date),
    }


def calendar_parts(days: DataFrame) -> DataFrame:
    """Calendar columns for a DataFrame with a ``date`` column."""
    return days.select(date_key("date").alias("dim_date_id"), "date",
                       *(part.alias(name) for name, part in calendar_columns(F.col("date")).items()))


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add the calendar parts, hour and minute of facts with ``dim_date_id`` and ``dim_time_id``.

    They follow from the keys themselves, so no date lies outside the calendar.
    """
    date = F.to_date(F.col("dim_date_id").cast("string"), "yyyyMMdd")
    return facts.withColumns(calendar_columns(date) | {
        "hour": (F.col("dim_time_id") / 60).cast("int"), "minute": (F.col("dim_time_id") % 60).cast("int")})


def time_dimension(spark: SparkSession) -> DataFrame:
    """1,440 rows, one per minute of the day; the key is the minute of the day."""
    return spark.range(1440).select(
        F.col("id").cast("int").alias("dim_time_id"),
        (F.col("id") / 60).cast("int").alias("hour"),
        (F.col("id") % 60).cast("int").alias("minute"))


# Placeholder members each dimension carries: (dimension, member_id, natural_key, label).
SPECIAL_MEMBERS = [
    ("prod_menus", -404, "-1", "Unknown Menu"),
    ("prod_menus", -2, "-2", "Weighted Menu"),
    ("prod_categories", -404, "-1", "Unknown Category"),
    ("prod_categories", -2, "-2", "Weighted Menu"),
    ("prod_items", -404, "-1", "Unknown Item"),
    ("prod_custom_items", -404, "-1", "Unknown Custom Item"),
    ("prod_custom_items", -1, "-1", "No Custom Item Selected"),
    ("dim_selections", -404, "-1", "Unknown Selection"),
    ("dim_selections", -1, "-1", "No Selection"),
    ("dim_extra_items", -404, "-1", "Unknown Extra Item"),
    ("dim_extra_items", -1, "-1", "No Extra Item Selected"),
    ("dim_employees", -404, "-1", "Unknown Employee"),
    ("dim_employees", -10, "-2", "Tablet PC"),
    ("dim_customers", -404, "-1", "N/A"),
    ("dim_sessions", -404, "-1", None),
    ("dim_payment_methods", -404, None, "Payment not recognized"),
]

# Payment methods the loader recognises, matched exactly.
PAYMENT_METHODS = ["Cash", "VISA", "Credit Card"]

UNKNOWN = -404
NOTHING_CHOSEN = -1
SELF_SERVICE_EMPLOYEE = -10


def special_members(spark: SparkSession) -> DataFrame:
    """The fixed placeholder members, valid from 1900-01-01 to the open end."""
    return (spark.createDataFrame(
        SPECIAL_MEMBERS, "dimension string, member_id bigint, natural_key string, label string")
        .select("*", F.lit(EARLIEST).cast("timestamp_ntz").alias("from_date"),
                F.lit(OPEN_END).cast("timestamp_ntz").alias("end_date")))


def with_special_members(dim: DataFrame, dimension: str, key_col: str,
                         label_col: str | None = None) -> DataFrame:
    """``dim`` plus the placeholder members of ``dimension``.

    The placeholder's id goes to ``key_col`` and its label to ``label_col``;
    validity columns, when ``dim`` has them, span 1900-01-01 to the open end.
    Other columns are NULL. Placeholder ids are negative, so they never meet
    the surrogate keys built from natural ids.
    """
    spark = dim.sparkSession
    rows = special_members(spark).filter(F.col("dimension") == dimension)
    cols = []
    for f in dim.schema.fields:
        if f.name == key_col:
            cols.append(F.col("member_id").cast(f.dataType).alias(f.name))
        elif f.name == label_col:
            cols.append(F.col("label").cast(f.dataType).alias(f.name))
        elif f.name in ("from_date", "end_date"):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return dim.unionByName(rows.select(*cols))


def payment_methods(spark: SparkSession) -> DataFrame:
    """The payment-method dimension: the recognised methods plus the unknown member."""
    rows = [(i + 1, m) for i, m in enumerate(PAYMENT_METHODS)] + [(UNKNOWN, "Payment not recognized")]
    return spark.createDataFrame(rows, "dim_payment_methods_id bigint, payment_method string")


def date_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension(spark)


def time_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_dimension(spark)


def special_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return special_members(spark)


DATE_DIMENSION_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2010-01-01', DATE '2030-12-31',
                                                               INTERVAL 1 DAY) t(g))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS dim_date_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST((quarter(date) + 1) // 2 AS INTEGER) AS halfyear,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       upper(monthname(date)) AS monthname, CAST(day(date) AS INTEGER) AS day,
       CAST(weekofyear(date) AS INTEGER) AS week, CAST(isodow(date) AS INTEGER) AS weekday,
       upper(dayname(date)) AS weekdayname, CAST(dayofyear(date) AS INTEGER) AS dayofyear
FROM d
"""

TIME_DIMENSION_SQL = """
SELECT CAST(i AS INTEGER) AS dim_time_id, CAST(i // 60 AS INTEGER) AS hour,
       CAST(i % 60 AS INTEGER) AS minute
FROM range(1440) t(i)
"""

SPECIAL_MEMBERS_SQL = """
SELECT dimension, CAST(member_id AS BIGINT) AS member_id, natural_key, label,
       TIMESTAMP '1900-01-01 00:00:00' AS from_date, TIMESTAMP '2999-12-31 00:00:00' AS end_date
FROM (VALUES
  ('prod_menus', -404, '-1', 'Unknown Menu'), ('prod_menus', -2, '-2', 'Weighted Menu'),
  ('prod_categories', -404, '-1', 'Unknown Category'), ('prod_categories', -2, '-2', 'Weighted Menu'),
  ('prod_items', -404, '-1', 'Unknown Item'),
  ('prod_custom_items', -404, '-1', 'Unknown Custom Item'),
  ('prod_custom_items', -1, '-1', 'No Custom Item Selected'),
  ('dim_selections', -404, '-1', 'Unknown Selection'), ('dim_selections', -1, '-1', 'No Selection'),
  ('dim_extra_items', -404, '-1', 'Unknown Extra Item'),
  ('dim_extra_items', -1, '-1', 'No Extra Item Selected'),
  ('dim_employees', -404, '-1', 'Unknown Employee'), ('dim_employees', -10, '-2', 'Tablet PC'),
  ('dim_customers', -404, '-1', 'N/A'), ('dim_sessions', -404, '-1', NULL),
  ('dim_payment_methods', -404, NULL, 'Payment not recognized')
) AS m(dimension, member_id, natural_key, label)
"""
