"""Version histories of slowly changing dimensions, folded per member.

A change's effect depends on the history that earlier changes (by ``seq``)
left behind: an UPDATE needs a version in force at its time, an INSERT needs
none, a change at a version's exact start replaces it, and a back-dated
change splits the version in force without touching later versions. That
rule is a sequential fold per member. Spark shuffles the changes by member
and sorts each partition by member and seq; ``mapInPandas`` then streams
each partition through the fold one member at a time, on the executors,
never on the driver. Only the current member's changes are held in memory.

Validity is half-open ``[from_date, end_date)``; an open version has a NULL
end inside the fold, written as 2999-12-31 by the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import open_end
from tavola.session import written

EVENT_VERSION = "version"
EVENT_DELETE = "delete"
EVENT_SPLICE = "splice"
EVENT_APPLIED = "applied"
# A change without a full key found this member in force.
EVENT_REACHED = "reached"
# Changes with seq < change <= until_seq find the member with an open version, or with any version.
EVENT_OPEN = "open"
EVENT_KNOWN = "known"


class Event(NamedTuple):
    kind: str
    seq: int
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    cut: dt.datetime | None = None
    member: int = 0
    price: str | None = None
    until: int | None = None


@dataclass
class Version:
    start: dt.datetime
    end: dt.datetime | None
    vals: dict
    seq: int
    member: int = 0


@dataclass
class Spec:
    """What a dimension versions.

    ``versioned``: columns that open a new version when they change.
    ``overwritten``: member-level columns; every version shows the latest value.
    ``needs_versioned``: an UPDATE naming no versioned column adds no version.
    ``skip_unchanged``: an UPDATE that changes nothing adds no version.
    ``parent``: name of a value column whose id must have an open version among the
    parents when the change is applied (the ``parents`` input column), else the
    change is ignored. Only ``seq`` decides that, not the change time.
    ``spans``: also report from which change to which the member has versions, for
    dimensions that others name as parents.
    """

    versioned: Sequence[str]
    overwritten: Sequence[str] = ()
    needs_versioned: bool = False
    skip_unchanged: bool = False
    parent: str | None = None
    spans: bool = False
    priced: bool = False
    key_overwrites: dict = field(default_factory=dict)


def _in_force(versions: Iterable[Version], t: dt.datetime) -> Version | None:
    for v in versions:
        if v.start <= t and (v.end is None or t < v.end):
            return v
    return None


def _next_start(versions: Iterable[Version], t: dt.datetime) -> dt.datetime | None:
    later = [v.start for v in versions if v.start > t]
    return min(later) if later else None


def _price(text):
    if text is None:
        return None
    try:
        return Decimal(str(text)).quantize(Decimal("0.01"))
    except (InvalidOperation, ValueError):
        return None


def _parent_ok(spec: Spec, vals: dict, parents, seq: int) -> bool:
    if spec.parent is None:
        return True
    pid = vals.get(spec.parent)
    if pid is None:
        return True
    return any(str(p["pid"]) == str(pid).strip() and p["after"] < seq
               and (p["until"] is None or seq <= p["until"]) for p in parents or ())


def _with_visible_deletes(events: list[Event], ends: set[tuple]) -> list[Event]:
    """Deletions whose end no remaining version shows count as applied changes only.

    ``ends`` holds (member, end, price) of the remaining versions.
    """
    return [e._replace(kind=EVENT_APPLIED)
            if e.kind == EVENT_DELETE and (e.member, e.end, e.price) not in ends else e
            for e in events]


def _apply_change(c: dict, spec: Spec, versions: list[Version], latest: dict) -> list[Event]:
    """Apply one change to a member's versions and overwritten values; return what it did."""
    t, action, vals, seq = c["time"], c["action"], c["vals"], c["seq"]
    cur = _in_force(versions, t)
    events = [Event(EVENT_REACHED, seq, t)] if cur is not None and not c["key"] else []
    if (cur is None) != (action == "INSERT"):
        return events
    if action == "DELETE":
        if cur.start == t:
            versions.remove(cur)
        else:
            cur.end = t
        return [*events, Event(EVENT_DELETE, seq, end=t)]
    if action == "INSERT":
        row = {k: vals.get(k) for k in spec.versioned}
        if not _parent_ok(spec, row, c.get("parents"), seq):
            return events
        versions.append(Version(t, _next_start(versions, t), row, seq))
        latest.update({k: vals[k] for k in spec.overwritten if k in vals})
        latest.update({k: c["key"][v] for k, v in spec.key_overwrites.items()
                       if c["key"].get(v) is not None})
        return [*events, Event(EVENT_APPLIED, seq, t)]
    patch = {k: vals[k] for k in spec.versioned if k in vals}
    row = {**cur.vals, **patch}
    if not _parent_ok(spec, row, c.get("parents"), seq):
        return events
    overwrites = {k: vals[k] for k in spec.overwritten if k in vals}
    latest.update(overwrites)
    if spec.needs_versioned and not patch:
        return [*events, Event(EVENT_APPLIED, seq, t)] if overwrites else events
    if spec.skip_unchanged and row == cur.vals:
        return events
    events.append(Event(EVENT_APPLIED, seq, t))
    if cur.start == t:
        cur.vals, cur.seq = row, seq
        return events
    if t < max(v.start for v in versions):
        events.append(Event(EVENT_SPLICE, seq, t, cur.end, cur.start))
    versions.append(Version(t, cur.end, row, seq))
    cur.end = t
    return events


def fold_member(changes: list[dict], spec: Spec) -> tuple[list[Version], dict, list[Event]]:
    """Apply one member's changes in seq order; return versions, overwrites, events.

    A change with an empty ``key`` was expanded from a partial key; an event
    records where it found the member in force.
    """
    versions: list[Version] = []
    latest: dict = {}
    events: list[Event] = []
    since: dict[str, int] = {}
    for c in changes:
        events.extend(_apply_change(c, spec, versions, latest))
        if not spec.spans:
            continue
        for kind, holds in ((EVENT_OPEN, any(v.end is None for v in versions)),
                            (EVENT_KNOWN, bool(versions))):
            if holds:
                since.setdefault(kind, c["seq"])
            elif kind in since:
                events.append(Event(kind, since.pop(kind), until=c["seq"]))
    events.extend(Event(kind, seq) for kind, seq in since.items())
    return versions, latest, _with_visible_deletes(events, {(0, v.end, None) for v in versions})


def _others_at_price(members: dict[int, list[Version]], price, but: int | None = None) -> list[Version]:
    """Versions at ``price`` of all variants but ``but``."""
    return [v for m, vs in members.items() if m != but for v in vs
            if _price(v.vals.get("price")) == price]


def _earliest(*times: dt.datetime | None) -> dt.datetime | None:
    return min((t for t in times if t is not None), default=None)


def fold_priced_item(changes: list[dict], spec: Spec) -> tuple[list[Version], list[Event]]:
    """Apply one item's changes to its price variants; each variant is a member.

    INSERT (item, price) opens a variant unless a live one has that price. A change
    keyed with a price targets the live variant whose current price equals it; keyed
    by the item alone, every live variant. An UPDATE opens a version only where a
    column then differs; a price in ``vals`` moves the variant unless another live
    variant has that price, be it since the same change. A back-dated version ends
    where another variant has a later version at its price, so that no two variants
    hold one price at one time.
    """
    members: dict[int, list[Version]] = {}
    events: list[Event] = []
    for c in changes:
        t, action, vals, key, seq = c["time"], c["action"], c["vals"], c["key"], c["seq"]
        live = {m: v for m, vs in members.items() if (v := _in_force(vs, t)) is not None}
        key_price = _price(key.get("price")) if "price" in key else None
        if action == "INSERT":
            same_price = _others_at_price(members, key_price)
            if key_price is None or _in_force(same_price, t) is not None:
                continue
            row = {k: vals.get(k) for k in spec.versioned}
            row["price"] = str(key_price)
            members[seq] = [Version(t, _next_start(same_price, t), row, seq, seq)]
            events.append(Event(EVENT_APPLIED, seq, t, member=seq))
            continue
        if "price" in key:
            targets = {m: v for m, v in live.items() if _price(v.vals.get("price")) == key_price}
        else:
            targets = live
        for m, cur in targets.items():
            versions, old_price = members[m], cur.vals.get("price")
            if action == "DELETE":
                if cur.start == t:
                    versions.remove(cur)
                else:
                    cur.end = t
                events.append(Event(EVENT_DELETE, seq, end=t, member=m, price=old_price))
                continue
            patch = {k: vals[k] for k in spec.versioned if k in vals}
            end = cur.end
            if "price" in patch:
                new_price = _price(patch.pop("price"))
                same_price = _others_at_price(members, new_price, m)
                if new_price is not None and _in_force(same_price, t) is None:
                    patch["price"] = str(new_price)
                    end = _earliest(end, _next_start(same_price, t))
            row = {**cur.vals, **patch}
            if row == cur.vals:
                continue
            events.append(Event(EVENT_APPLIED, seq, t, member=m))
            if cur.start == t:
                cur.vals, cur.seq, cur.end = row, seq, end
                continue
            if t < max(v.start for v in versions):
                events.append(Event(EVENT_SPLICE, seq, t, end, cur.start, m, old_price))
            cur.end = t
            versions.append(Version(t, end, row, seq, m))
    out = [v for vs in members.values() for v in vs]
    return out, _with_visible_deletes(events, {(v.member, v.end, v.vals.get("price")) for v in out})


def history_schema(member_cols: Sequence[tuple[str, T.DataType]], value_cols: Sequence[str]
                   ) -> T.StructType:
    fields = [T.StructField(n, t) for n, t in member_cols]
    fields += [
        T.StructField("member_seq", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("cut_start", T.TimestampNTZType()),
        T.StructField("until_seq", T.LongType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in value_cols]
    return T.StructType(fields)


PARENTS_TYPE = "array<struct<pid:bigint,after:bigint,until:bigint>>"
GROUP = ["dim", "m1", "m2"]
OUT_BATCH = 10_000


@dataclass
class FoldInput:
    """One dimension's changes: up to two id columns per member, and its rules."""

    changes: DataFrame
    members: Sequence[tuple[str, T.DataType]]
    spec: Spec


def _when(v) -> dt.datetime | None:
    if v is None or (not isinstance(v, dt.datetime) and pd.isna(v)):
        return None
    return pd.Timestamp(v).to_pydatetime()


def _change(r, with_parents: bool) -> dict:
    item = {"seq": int(r.seq), "action": r.action, "time": _when(r.change_time),
            "vals": dict(zip(r.vk if r.vk is not None else (),
                             r.vv if r.vv is not None else ())),
            "key": dict(zip(r.kk if r.kk is not None else (),
                            r.kv if r.kv is not None else ()))}
    if with_parents:
        parents = r.parents
        if parents is None or (isinstance(parents, float) and pd.isna(parents)):
            parents = ()
        item["parents"] = list(parents)
    return item


def _member_rows(dim: str, m1: int, m2: int, changes: list[dict], spec: Spec,
                 value_cols: Sequence[str]) -> list[dict]:
    """Fold one member's changes (in seq order) into version and event rows."""
    changes.sort(key=lambda c: c["seq"])
    ident = {"dim": dim, "m1": m1, "m2": m2}
    if spec.priced:
        versions, events = fold_priced_item(changes, spec)
        latest: dict = {}
    else:
        versions, latest, events = fold_member(changes, spec)
    rows = []
    for v in versions:
        row = {**ident, "member_seq": v.member, "event": EVENT_VERSION, "seq": v.seq,
               "from_date": v.start, "end_date": v.end, "cut_start": None, "until_seq": None}
        row.update({c: v.vals.get(c, latest.get(c)) for c in value_cols})
        for c in (*spec.overwritten, *spec.key_overwrites):
            row[c] = latest.get(c)
        rows.append(row)
    for e in events:
        row = {**ident, "member_seq": e.member, "event": e.kind, "seq": e.seq,
               "from_date": e.start, "end_date": e.end, "cut_start": e.cut, "until_seq": e.until}
        row.update({c: None for c in value_cols})
        if e.price is not None:
            row["price"] = e.price
        rows.append(row)
    return rows


def _fold_partitions(specs: dict[str, Spec], value_cols: Sequence[str]):
    """``mapInPandas`` body: rows arrive sorted by (dim, m1, m2); fold member by member.

    Only the current member's changes are held at a time, so memory per task
    is bounded by one member's history plus one output batch.
    """
    columns = [*GROUP, "member_seq", "event", "seq", "from_date", "end_date", "cut_start",
               "until_seq", *value_cols]

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        for c in ("from_date", "end_date", "cut_start"):
            out[c] = pd.to_datetime(out[c])
        out["until_seq"] = out["until_seq"].astype("Int64")
        return out

    def run(batches):
        key, pending, rows = None, [], []
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                k = (r.dim, int(r.m1), int(r.m2))
                if k != key:
                    if pending:
                        rows.extend(_member_rows(*key, pending, specs[key[0]], value_cols))
                    key, pending = k, []
                pending.append(_change(r, specs[k[0]].parent is not None))
            if len(rows) >= OUT_BATCH:
                yield frame(rows)
                rows = []
        if pending:
            rows.extend(_member_rows(*key, pending, specs[key[0]], value_cols))
        if rows:
            yield frame(rows)

    return run


def fold_together(inputs: dict[str, FoldInput], write: bool = False) -> dict[str, DataFrame]:
    """Fold the changes of one or more dimensions into version histories.

    Changes are hash-partitioned by (dimension, member) and sorted by member
    and seq within each partition; ``mapInPandas`` then walks each partition
    once, folding one member at a time. Several dimensions share the shuffle
    and the Python stage. Each dimension's result has its member columns plus
    ``member_seq, event, seq, from_date, end_date, cut_start, until_seq`` and its value
    columns as text (typed by the caller); an open version ends 2999-12-31.
    With ``write``, the folds run once, now, and the results are read from a written table.
    """
    value_cols = list(dict.fromkeys(
        c for i in inputs.values()
        for c in (*i.spec.versioned, *i.spec.overwritten, *i.spec.key_overwrites)))
    parts = []
    for name, i in inputs.items():
        ids = [n for n, _ in i.members]
        m2 = F.col(ids[1]).cast("bigint") if len(ids) > 1 else F.lit(0).cast("bigint")
        parents = F.col("parents") if i.spec.parent is not None else F.lit(None)
        parts.append(i.changes.select(
            F.lit(name).alias("dim"), F.col(ids[0]).cast("bigint").alias("m1"), m2.alias("m2"),
            "seq", "action", "change_time",
            F.map_keys("vals").alias("vk"), F.map_values("vals").alias("vv"),
            F.map_keys("key").alias("kk"), F.map_values("key").alias("kv"),
            parents.cast(PARENTS_TYPE).alias("parents")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = union.filter(F.col("m1").isNotNull() & F.col("m2").isNotNull())
    specs = {name: i.spec for name, i in inputs.items()}
    schema = history_schema([("dim", T.StringType()), ("m1", T.LongType()),
                             ("m2", T.LongType())], value_cols)
    out = (union.repartition(*GROUP).sortWithinPartitions(*GROUP, "seq")
           .mapInPandas(_fold_partitions(specs, value_cols), schema)
           .withColumn("end_date",
                       F.when((F.col("event") == EVENT_VERSION) & F.col("end_date").isNull(),
                              open_end()).otherwise(F.col("end_date"))))
    result = {}
    if write:
        out = written(out, "version-histories")
    for name, i in inputs.items():
        ids = [n for n, _ in i.members]
        own = list(dict.fromkeys([*i.spec.versioned, *i.spec.overwritten,
                                  *i.spec.key_overwrites]))
        cols = [F.col("m1").cast(i.members[0][1]).alias(ids[0])]
        if len(ids) > 1:
            cols.append(F.col("m2").cast(i.members[1][1]).alias(ids[1]))
        result[name] = out.filter(F.col("dim") == name).select(
            *cols, "member_seq", "event", "seq", "from_date", "end_date", "cut_start", "until_seq",
            *own)
    return result


def fold_versions(changes: DataFrame, member_cols: Sequence[tuple[str, T.DataType]],
                  spec: Spec) -> DataFrame:
    """Build one dimension's version histories from its accepted changes.

    ``changes`` has the member columns plus ``seq, action, change_time, key``
    (map) and ``vals`` (map), and ``parents`` when ``spec.parent`` is set.
    The result has one row per version (``event = 'version'``) and one per
    applied change, DELETE or back-dated split.
    """
    return fold_together({"history": FoldInput(changes, member_cols, spec)})["history"]
