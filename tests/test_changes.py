import datetime as dt
import os

import pytest
from pyspark.sql import Row

from tavola.plans import changes
from tavola.sources.tables import SCHEMAS
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (changes.load_change_files_job, changes.LOAD_CHANGE_FILES_SQL),
    (changes.quarantine_bad_changes_job, changes.QUARANTINE_BAD_CHANGES_SQL),
    (changes.decode_person_changes_job, changes.DECODE_PERSON_CHANGES_SQL),
    (changes.scd1_customers_job, changes.SCD1_CUSTOMERS_SQL),
], ids=["load", "quarantine", "decode_persons", "customers"])
def test_parse_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_accepted_and_quarantined_partition_lines(spark, sf001):
    feed = spark.read.schema(SCHEMAS["change_feed"]).parquet(f"{sf001}/change_feed.parquet")
    acc = changes.load_change_files(feed).select("file_name", "line_no")
    bad = changes.quarantine_bad_changes(feed).select("file_name", "line_no")
    distinct = feed.select("file_name", "line_no").distinct()
    assert acc.intersect(bad).count() == 0
    assert acc.union(bad).distinct().count() == distinct.count() == acc.count() + bad.count()


def _feed(spark, lines):
    return spark.createDataFrame(
        [("f1", i + 1, body) for i, body in enumerate(lines)], SCHEMAS["change_feed"])


def _env(action, seq, vals=None, key='{"original_pers_id":"7"}', ts="2024.03.01 09:00:00",
         target="DIM_CUSTOMERS"):
    v = "" if vals is None else f',"values":{vals}'
    return (f'{{"action":"{action}","targetDimension":"{target}","primaryKey":{key}{v},'
            f'"timestamp":"{ts}","seq":{seq}}}')


def test_quarantine_reasons(spark):
    lines = [
        "",  # empty body
        '{"action":"INSERT"',  # truncated
        _env("MERGE", 1, "{}"),
        _env("INSERT", 2, "{}", target="PROD_WINES"),
        _env("INSERT", 3, "{}", key="{}"),
        _env("INSERT", 4, "{}", ts="2024-03-01 09:00:00"),
        _env("INSERT", '"x"', "{}"),
        _env("UPDATE", 6),
        _env("UPDATE", 7, '{"birthdate":"1985-13-45"}'),
        _env("update", 8, '{"birthdate":"04.03.1995","middle_names":""}'),
        _env("DELETE", 9),
    ]
    feed = _feed(spark, lines)
    bad = {r.line_no: r.reason for r in changes.quarantine_bad_changes(feed).collect()}
    assert bad == {1: "unparsable", 2: "unparsable", 3: "bad_action", 4: "bad_target",
                   5: "bad_key", 6: "bad_time", 7: "bad_seq", 8: "missing_values",
                   9: "bad_value"}
    ok = {r.line_no: r for r in changes.load_change_files(feed).collect()}
    assert set(ok) == {10, 11}
    assert ok[10].action == "UPDATE" and ok[10].vals == {"birthdate": "04.03.1995",
                                                         "middle_names": None}
    assert ok[11].vals is None and ok[11].change_time == dt.datetime(2024, 3, 1, 9)


def _compact(spark, rows):
    feed = _feed(spark, [_env(a, s, v) for a, s, v in rows])
    out = changes.compact_changes(changes.load_change_files(feed)).collect()
    return sorted((r.seq, r.action, r.status, r.vals) for r in out)


def test_compact_insert_update_merges(spark):
    got = _compact(spark, [("INSERT", 1, '{"a":"1","b":"1"}'), ("UPDATE", 2, '{"b":"2"}')])
    assert got == [(2, "INSERT", "kept", {"a": "1", "b": "2"})]


def test_compact_nets_runs(spark):
    assert _compact(spark, [("INSERT", 1, '{"a":"1"}'), ("UPDATE", 2, '{"a":"2"}'),
                            ("DELETE", 3, None)]) == []
    assert _compact(spark, [("UPDATE", 1, '{"a":"1"}'), ("DELETE", 2, None)]) == [
        (2, "DELETE", "kept", None)]
    assert _compact(spark, [("DELETE", 1, None), ("INSERT", 2, '{"a":"1"}')]) == [
        (1, "DELETE", "kept", None), (2, "INSERT", "kept", {"a": "1"})]


def test_compact_rejects_invalid_pairs(spark):
    got = _compact(spark, [("INSERT", 1, '{"a":"1"}'), ("INSERT", 2, '{"a":"2"}'),
                           ("UPDATE", 3, '{"a":""}')])
    assert got == [(2, "INSERT", "rejected", {"a": "2"}), (3, "INSERT", "kept", {"a": None})]


def test_scd1_customers_overwrites_and_keeps_deleted(spark):
    feed = _feed(spark, [
        _env("UPDATE", 1, '{"last_name":"Early"}'),
        _env("INSERT", 2, '{"last_name":"Lund","first_name":"Ada","birthdate":"04.03.1995"}'),
        _env("UPDATE", 3, '{"first_name":""}'),
        _env("DELETE", 4),
        _env("INSERT", 5, '{"email":"a@b.example"}'),
    ])
    rows = changes.scd1_customers(changes.load_change_files(feed)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.original_pers_id, r.last_name, r.first_name, r.email, r.birthdate) == (
        7, "Lund", None, "a@b.example", dt.date(1995, 3, 4))


def _net_by_hand(group):
    """Straightforward sequential netting of one (file, target, key) group."""
    out, pending, last = [], None, None
    for seq, action, time, vals in sorted(group):
        ok = (last is None or (action == "INSERT" and last == "DELETE")
              or (action in ("UPDATE", "DELETE") and last in ("INSERT", "UPDATE")))
        if not ok:
            out.append((seq, action, vals, "rejected"))
            continue
        last = action
        if pending is None:
            pending = [seq, action, dict(vals or {}) if action != "DELETE" else None]
        elif action == "UPDATE":
            pending[0] = seq
            pending[2].update(vals or {})
        elif action == "DELETE":
            if pending[1] == "INSERT":
                pending = None
            else:
                pending = [seq, "DELETE", None]
        else:
            out.append((pending[0], pending[1], pending[2], "kept"))
            pending = [seq, action, dict(vals or {})]
    if pending is not None:
        out.append((pending[0], pending[1], pending[2], "kept"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_matches_sequential_netting(spark, data_root, folder):
    feed = spark.read.schema(SCHEMAS["change_feed"]).parquet(
        os.path.join(data_root, folder, "change_feed.parquet"))
    acc = changes.load_change_files(feed)
    groups = {}
    for r in acc.collect():
        k = (r.file_name, r.target, tuple(sorted(r.key.items())))
        groups.setdefault(k, []).append((r.seq, r.action, r.change_time, r.vals))
    want = sorted((k[0], k[1], k[2], *row) for k, g in groups.items() for row in _net_by_hand(g))
    got = sorted((r.file_name, r.target, tuple(sorted(r.key.items())), r.seq, r.action, r.vals,
                  r.status) for r in changes.compact_changes(acc).collect())
    assert got == want
