"""Contents of not-modified captures, which are made up, against a search through all records."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tavola.llm import revisits
from tavola.llm.revisits import resolve_revisits

SCHEMA = ("record_id long, url string, fetched_at timestamp_ntz, status int, headers array<struct<name:string,value:string>>, "
          "payload string, page string, at string")


def validator(headers, name):
    for key, value in headers or ():
        if key.lower() == name and value and value.strip():
            value = value.strip()
            return value[2:] if name == "etag" and value.startswith("W/") else value
    return None


def source(record, records):
    """The latest earlier response that qualifies, by trying all."""
    record_id, url, time, _, headers = record[:5]
    best = None
    for other in records:
        if other[3] != 200 or other[1] != url or (other[2], other[0]) >= (time, record_id):
            continue
        name = next((name for name in ("etag", "last-modified") if validator(headers, name)), None)
        if name and validator(other[4], name) != validator(headers, name):
            continue
        if best is None or (other[2], other[0]) > (best[2], best[0]):
            best = other
    return best and (best[0], best[5])


@pytest.mark.parametrize("seed", [1, 2])
def test_every_revisit_finds_what_a_full_search_finds(spark, seed):
    rng = random.Random(seed)
    records = []
    for i in range(400):
        headers = [(rng.choice(["ETag", "etag"]), rng.choice(["", None, ' "a"', 'W/"a"', '"b"', '"c"'])) for _ in range(rng.randrange(3))]
        headers += [("Last-Modified", rng.choice(["mon", "tue", " "]))] * rng.randrange(2)
        # One page has most of the captures, and many share a second.
        records.append((i, rng.choice(["http://a/x"] * 4 + ["http://b/y"]), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(90)),
                        rng.choice([200, 304, 304, 404]), headers or None, f"body {i}", "p", "a"))
    found = resolve_revisits(spark.createDataFrame(records, SCHEMA).repartition(5), F.col("url")).collect()
    assert len(found) == sum(record[3] == 304 for record in records)
    for row in found:
        assert (row.source_id, row.payload) == (source(records[row.record_id], records) or (None, None))


def test_canonical_urls_merged_headers_and_odd_rows(spark):
    def at(second):
        return dt.datetime(2024, 1, 1, 0, 0, second)
    rows = [(1, "http://www.Site.org/a/?y=1&x=2", at(10), 200, [("ETag", '"v1"'), ("Content-Length", "9"), ("Age", "1")], "one"),
            (2, "https://site.org/a?x=2&y=1#top", at(20), 304, [("etag", 'W/"v1"'), ("Date", "d2"), ("Content-Length", "0")], None),
            (3, "http://site.org/a?x=2&y=1", at(30), 200, [("ETag", '"v2"')], "two"), (3, None, None, 404, None, None),
            (4, None, at(50), 304, None, None), (5, "http://site.org/a?x=2&y=1", None, 304, None, None),
            (6, "http://site.org/a?x=2&y=1", at(50), 304, None, None), (6, "http://site.org/a?x=2&y=1", at(50), 304, None, None)]
    captures = spark.createDataFrame([(*row, "p", "a") for row in rows], SCHEMA)
    found = resolve_revisits(captures).collect()
    assert sorted((row.record_id, row.payload) for row in found if row.payload) == [(2, "one"), (6, "two"), (6, "two")]
    assert sorted(row.record_id for row in found if not row.payload) == [4, 5]
    assert [row.headers for row in found if row.record_id == 2] == [
        {"etag": 'W/"v1"', "content-length": "9", "age": "1", "date": "d2"}]
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_pages_are_split_by_time_without_loss(spark, monkeypatch):
    monkeypatch.setattr(revisits, "TIME_SPANS", 7)
    rows = [(i, "http://a/x", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), 200 if i % 10 == 0 else 304, None, str(i), "p", "a")
            for i in range(200)]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.record_id: row.source_id for row in found} == {i: i - i % 10 for i in range(200) if i % 10}
