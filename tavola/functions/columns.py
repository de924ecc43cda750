"""Column expressions shared by the warehouse jobs.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open validity interval.
OPEN_END = "2999-12-31 00:00:00"
# Start of the fixed placeholder members' validity.
EARLIEST = "1900-01-01 00:00:00"

# Person rule: an e-mail contains an address-like run (unanchored, upper case).
EMAIL_PATTERN = r"[A-Z0-9._%-]+@[A-Z0-9._%-]+\.[A-Z]{2,4}"

POS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CHANGE_TIME_FORMAT = "yyyy.MM.dd HH:mm:ss"
BIRTHDATE_FORMAT = "dd.MM.yyyy"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def open_end() -> Column:
    return ts_literal(OPEN_END)


def parse_ts(c: Column | str, fmt: str = POS_TIME_FORMAT) -> Column:
    """Parse text to ``timestamp_ntz``; NULL when it does not match ``fmt``.

    ``fmt`` is a date from year to day and a time to the second. The session's time zone plays
    no part, so times that its clock skips in spring stay as written.
    """
    text = col_or(c)
    digits = re.sub("[A-Za-z]", "[0-9]", fmt.replace(".", "[.]"))
    return F.when(text.rlike(rf"\A{digits}\z"), F.translate(text, ".", "-")).try_cast("timestamp_ntz")


def time_text(c: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    return F.substring(col_or(c).cast("string"), 1, 19)


def sale_minute(c: Column | str, fmt: str = POS_TIME_FORMAT) -> Column:
    """POS time text parsed and truncated to the minute, as ``timestamp_ntz``."""
    time = parse_ts(c, fmt)
    return time - F.make_dt_interval(secs=F.second(time))


def parse_date(c: Column | str, fmt: str = BIRTHDATE_FORMAT) -> Column:
    """Parse text to a date; NULL when it does not match ``fmt``."""
    return F.try_to_timestamp(col_or(c), F.lit(fmt)).cast("date")


def session_guid(c: Column | str = "session_key") -> Column:
    """The session identity: the POS key trimmed and upper-cased."""
    return F.upper(F.trim(col_or(c)))


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` as an integer, the date dimension key."""
    t = col_or(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def minute_key(ts: Column | str) -> Column:
    """Minute of the day, the time dimension key."""
    t = col_or(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def text_entry(c: Column | str) -> Column:
    """Catalog text: ``[{language: 'en', value: text}]`` with NULL as ''."""
    return F.array(F.struct(F.lit("en").alias("language"),
                            F.coalesce(col_or(c), F.lit("")).alias("value")))


def price_text(c: Column | str) -> Column:
    """A price with two decimals, right-aligned in 8 characters."""
    return F.lpad(col_or(c).cast("decimal(10,2)").cast("string"), 8, " ")


def blank_to_null(c: Column | str) -> Column:
    """Empty or blank text becomes NULL, other text is kept as is."""
    text = col_or(c)
    return F.when(F.trim(text) == "", F.lit(None).cast("string")).otherwise(text)


def email_ok(c: Column | str) -> Column:
    """Whether the upper-cased value contains an address-like run (NULL passes)."""
    return F.upper(col_or(c)).rlike(EMAIL_PATTERN)


def full_name(last: Column | str, first: Column | str) -> Column:
    """``last first`` with NULL parts written as empty text."""
    return F.concat(F.coalesce(col_or(last), F.lit("")), F.lit(" "),
                    F.coalesce(col_or(first), F.lit("")))


def stable_key(*parts: Column | str) -> Column:
    """A non-negative 63-bit key derived from the given identity columns only.

    The first 63 bits of the SHA-256 of the identity are taken, so the key is the same in every run, for any input order and any batch split.
    """
    ident = F.concat_ws("\u0001", *[F.coalesce(col_or(p).cast("string"), F.lit("\u0000"))
                                    for p in parts])
    digest = F.sha2(ident, 256)
    last_bits = F.conv(F.substring(digest, 16, 1), 16, 10).cast("long") % 8
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") * 8 + last_bits


def hex_guid(*parts: Column | str) -> Column:
    """A 32-character upper-case hex id derived from the identity columns."""
    ident = F.concat_ws("\u0001", *[F.coalesce(col_or(p).cast("string"), F.lit("\u0000"))
                                    for p in parts])
    return F.upper(F.md5(ident))
