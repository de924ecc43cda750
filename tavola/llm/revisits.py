"""Web captures answered with "304 Not Modified", given back their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table
from tavola.session import written

# Header fields of a 304 response that replace the stored ones.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Spans of time into which the captures of one page are split.
TIME_SPANS = 128

_URL = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and port 80 or 443, path without a final slash, sorted query.

    Scheme and fragment are left out. Text that is no URL stays as it is.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, _URL, 2), "/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, _URL, 3), "&")), "&")
    return F.when(host == "", url).otherwise(F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def header_values(captures: DataFrame) -> Column:
    """Trimmed header values by name in lower case; of a repeated header the first that is not empty.

    ``headers`` is a map or a list of (name, value). Null gives no headers.
    """
    if captures.schema["headers"].dataType.typeName() == "map":
        pairs = F.transform(F.map_entries("headers"), lambda h: F.struct(h["key"].alias("name"), h["value"].alias("value")))
    else:
        pairs = F.col("headers")
    clean = F.transform(pairs, lambda h: F.struct(F.lower(F.trim(h["name"])).alias("name"), F.trim(h["value"]).alias("value")))
    filled = F.coalesce(F.filter(clean, lambda h: h["name"].isNotNull() & F.coalesce(h["value"] != "", F.lit(False))),
                        F.array().cast("array<struct<name:string,value:string>>"))
    names = F.array_distinct(F.transform(filled, lambda h: h["name"]))
    return F.map_from_arrays(names, F.transform(
        names, lambda name: F.get(F.filter(filled, lambda h: h["name"] == name), F.lit(0))["value"]))


def _latest_earlier(events: DataFrame) -> DataFrame:
    """Add ``source_id`` to each event: the latest ``response_id`` before it with the same ``page`` and ``validator``.

    Events follow each other by ``at`` and ``record_id``. Time is cut into spans with about
    equally many events. The last response of each span is carried into the later ones, so even a
    page with a third of all captures is spread over tasks.
    """
    events = written(events, "revisit-events")
    shares = [i / TIME_SPANS for i in range(1, TIME_SPANS)]
    bounds = sorted(set(events.agg(F.percentile_approx("at", shares)).first()[0] or []))
    span = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda bound: bound <= F.col("at")))
    events, of = events.withColumn("span", span), ["page", "validator"]
    within = F.last("response_id", ignorenulls=True).over(
        Window.partitionBy(*of, "span").orderBy("at", "record_id").rowsBetween(Window.unboundedPreceding, -1))
    carried = F.last("last_id", ignorenulls=True).over(
        Window.partitionBy(*of).orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    latest = F.max_by("response_id", F.when(F.col("response_id").isNotNull(), F.struct("at", "record_id")))
    spans = events.groupBy(*of, "span").agg(latest.alias("last_id")).select(*of, "span", carried.alias("carried"))
    return (events.withColumn("within", within).where("revisit IS NOT NULL").join(spans, [*of, "span"])
            .withColumn("source_id", F.coalesce("within", "carried")))


def resolve_revisits(captures: DataFrame, page: Column | None = None) -> DataFrame:
    """Find the content that each not-modified capture stands for.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status``, ``headers`` (a list of names
    and values, or a map) and ``payload``; other columns are ignored. Rows with status 304 are
    revisits, rows with status 200 are full responses, and others take no part. Returns one row
    per revisit, repeated ones included: ``record_id``, ``url``, ``fetched_at``, ``source_id``,
    ``headers`` and ``payload``.

    A revisit stands for the latest earlier response of its ``page`` (the canonical URL, if not
    given) with the same ETag; if it has no ETag, with the same Last-Modified; if it has neither,
    for the latest of all. At one instant, the smaller record_id is earlier. The headers are those
    of the response, updated by the permitted ones of the revisit. Without such a response, or
    without page or time, ``source_id`` and ``payload`` are null and the headers the revisit's own.
    """
    page = canonical_url(F.col("url")) if page is None else page
    known = captures.where("status IN (200, 304)").select(
        "record_id", "url", "fetched_at", "status", header_values(captures).alias("headers"), page.alias("page"),
        F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"))
    tag = F.concat(F.lit("etag "), F.regexp_replace(F.col("headers")["etag"], "^W/", ""))
    date = F.concat(F.lit("date "), F.col("headers")["last-modified"])
    validators = F.when(F.col("status") == 200, F.array_compact(F.array(F.lit(""), tag, date))).otherwise(
        F.array(F.coalesce(tag, date, F.lit(""))))
    events = known.select(
        "page", "at", "record_id", F.explode(validators).alias("validator"),
        F.when(F.col("status") == 200, F.col("record_id")).alias("response_id"),
        F.when(F.col("status") == 304, F.struct("url", "fetched_at", "headers")).alias("revisit"))
    placed = F.col("page").isNotNull() & F.col("at").isNotNull()
    found = _latest_earlier(events.where(placed)).select("record_id", "revisit", "source_id").unionByName(
        events.where(~placed & F.col("revisit").isNotNull()).select(
            "record_id", "revisit", F.lit(None).cast(known.schema["record_id"].dataType).alias("source_id")))
    responses = captures.where((F.col("status") == 200) & F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("source_id"), header_values(captures).alias("stored"), "payload",
        F.lit(0).cast("long").alias("spread")).dropDuplicates(["source_id"])
    # Revisits without a response match nothing; the second key keeps them from meeting in one task.
    spread = F.when(F.col("source_id").isNull(), F.xxhash64("record_id")).otherwise(0)
    own = F.col("revisit.headers")
    permitted = F.map_filter(own, lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(permitted, name)), permitted)
    return found.withColumn("spread", spread).join(responses, ["source_id", "spread"], "left").select(
        "record_id", "revisit.url", "revisit.fetched_at", "source_id", F.coalesce(merged, own).alias("headers"), "payload")


def resolved_revisits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content of every not-modified crawl record, from an earlier response of exactly its URL."""
    return resolve_revisits(read_corpus_table(spark, data_dir, "crawl_records"), F.col("url")).drop("headers")
