"""Calendar parts of any date, numbering without gaps, and wide surrogate keys."""

import datetime as dt

from pyspark.sql import functions as F

from tavola.functions.columns import CHANGE_TIME_FORMAT, parse_ts, sale_minute, stable_key, time_text
from tavola.operators.numbering import dense_sequence
from tavola.plans.calendar import with_calendar


def test_facts_beyond_the_stored_calendar_have_their_parts(spark):
    facts = spark.createDataFrame([(20310502, 755), (19991231, 0)], "dim_date_id int, dim_time_id int")
    rows = {r.dim_date_id: r for r in with_calendar(facts).collect()}
    late = rows[20310502]
    assert (late.year, late.month, late.day, late.weekday, late.hour, late.minute) == (2031, 5, 2, 5, 12, 35)
    assert (rows[19991231].year, rows[19991231].quarter, rows[19991231].halfyear) == (1999, 4, 2)


def test_large_tables_are_numbered_without_gaps(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("at"), F.md5(F.col("id").cast("string")).alias("payload"))
    found = dense_sequence(rows, ["at"]).agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)


def test_keys_use_63_bits(spark):
    keys = [row[0] for row in spark.range(2000).select(stable_key("id")).collect()]
    assert min(keys) >= 0 and 2 ** 62 < max(keys) < 2 ** 63 and {key % 8 for key in keys} == set(range(8))


def test_times_do_not_depend_on_the_session_zone(spark):
    # Clocks in Berlin skip the hour from 02:00 on this day.
    texts = ["2024-03-31 02:30:15", "2024-02-30 10:00:00", "2024-03-31 02:30", "2024-03-31 02:30:15\n", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = rows.orderBy("i").select(
            parse_ts("t"), sale_minute("t"), time_text(parse_ts("t")),
            parse_ts(F.translate("t", "-", "."), CHANGE_TIME_FORMAT)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    time = dt.datetime(2024, 3, 31, 2, 30, 15)
    assert tuple(got[0]) == (time, time.replace(second=0), texts[0], time)
    assert all(tuple(r) == (None,) * 4 for r in got[1:])
