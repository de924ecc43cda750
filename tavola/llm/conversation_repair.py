"""Repairing the turns of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in pairs. ``repair_conversations`` keeps, reroles, deletes and inserts turns so that
the costs are least; of equally cheap ways it takes the one whose edits, written as their
initials, come first in the alphabet.

Turns are read once, in order. For each place that the next turn may take, the cheapest
edits so far are a linked list, and the lists share what they have in common. To compare two
lists, binary lifting over hashes of their beginnings finds the first edit that differs; the
lists are then followed back to where they join, in case two hashes collided. Edits that
all lists share are final and leave memory with their turns, so a long conversation streams.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}

# Places in a conversation: before anything, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# From each place: the role that a reroled or inserted turn gets, and the place after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEPT = {(START, "s"): SYSTEM, **{(place, role[0]): after for place, (role, after) in NEXT.items()}}

_PRIME = 2 ** 61 - 1
# Turns held before final edits are looked for, and rows of one output batch.
_PENDING, _BATCH_ROWS = 1_000, 5_000


class Edits:
    """One edit after a shared list of earlier ones; the root stands for none."""

    __slots__ = ("before", "edit", "length", "hash", "lifts")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.before, self.edit = before, edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(edit)) % _PRIME if before else 0
        # The lists 1, 2, 4, ... edits shorter.
        self.lifts = []
        while before:
            self.lifts.append(before)
            before = before.lifts[len(self.lifts) - 1] if len(before.lifts) >= len(self.lifts) else None

    def shortened(self, length: int) -> Edits:
        """The list's first ``length`` edits."""
        found, surplus = self, self.length - length
        while surplus:
            found = found.lifts[surplus.bit_length() - 1]
            surplus = found.length - length
        return found

    def since(self, earlier: Edits) -> list[str]:
        """The edits after ``earlier``, which this list begins with."""
        found, edits = self, []
        while found is not earlier:
            edits.append(found.edit)
            found = found.before
        return edits[::-1]


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the edits of ``a``, as text, sort before those of ``b``."""
    length = min(a.length, b.length)
    x, y = a.shortened(length), b.shortened(length)
    if x.hash != y.hash:
        level = len(x.lifts) - 1
        while level >= 0:
            if level < len(x.lifts) and x.lifts[level].hash != y.lifts[level].hash:
                x, y = x.lifts[level], y.lifts[level]
            level -= 1
        first = x.edit, y.edit
        x, y = x.before, y.before
    else:
        first = None
    while x is not y:  # equal hashes: the lists are the same from here back, or the hashes collided
        if x.edit != y.edit:
            first = x.edit, y.edit
        x, y = x.before, y.before
    return first[0] < first[1] if first else a.length < b.length


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None


class Repair:
    """Repairs one conversation; yields (edit, old turn or None, new role, cost), in order."""

    def __init__(self):
        self._root = Edits()
        # The cheapest edits that lead to each place, with their cost.
        self._best: dict[int, tuple[int, Edits]] = {START: (0, self._root)}
        self._insert()
        self._place = START
        self._pending: deque[Turn] = deque()
        self._limit = _PENDING

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edits]], place: int, cost: int, before: Edits, edit: str) -> bool:
        """Take these edits for a place if they are cheaper, or as cheap and first in the alphabet."""
        known = best.get(place)
        if known and cost > known[0]:
            return False
        edits = Edits(before, edit)
        if known and cost == known[0] and not comes_first(edits, known[1]):
            return False
        best[place] = cost, edits
        return True

    def _insert(self) -> None:
        """Try inserted turns, until they improve no place."""
        tried = list(self._best)
        while tried:
            place = tried.pop()
            cost, edits = self._best[place]
            after = NEXT[place][1]
            if self._offer(self._best, after, cost + COSTS[INSERT], edits, INSERT):
                tried.append(after)

    def _drop_hopeless(self) -> None:
        """Forget beginnings that can no longer win, so that the others may agree on early edits.

        After an assistant turn all may follow that may follow a system turn. At the start a
        system turn may follow besides, which would cost a deletion there.
        """
        paired = self._best[ASSISTANT][0]
        for place, surplus in ((SYSTEM, 0), (START, COSTS[DELETE])):
            if place in self._best and self._best[place][0] > paired + surplus:
                del self._best[place]

    def add(self, turn: Turn) -> Iterator[tuple[str, Turn | None, str | None, int]]:
        self._pending.append(turn)
        extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        initial, best = (turn.role or "")[:1], {}
        for place, (cost, edits) in self._best.items():
            self._offer(best, place, cost + COSTS[DELETE], edits, DELETE)
            if turn.fault in (BLANK, DUPLICATE):
                continue
            if (place, initial) in KEPT:
                self._offer(best, KEPT[place, initial], cost + COSTS[KEEP] + extra, edits, KEEP)
            self._offer(best, NEXT[place][1], cost + COSTS[REROLE] + extra, edits, REROLE)
        self._best = best
        self._insert()
        self._drop_hopeless()
        if len(self._pending) >= self._limit:
            yield from self._settle()
            self._limit = max(_PENDING, 2 * len(self._pending))

    def _settle(self) -> Iterator[tuple[str, Turn | None, str | None, int]]:
        """Hand out the edits that all places share, and start the lists anew after them."""
        lists = [edits for _, edits in self._best.values()]
        length = min(edits.length for edits in lists)
        shared = [edits.shortened(length) for edits in lists]
        while any(edits is not shared[0] for edits in shared):
            shared = [edits.before for edits in shared]
        yield from self._done(shared[0].since(self._root))
        self._root = Edits()
        for place, (cost, edits) in self._best.items():
            anew = self._root
            for edit in edits.since(shared[0]):
                anew = Edits(anew, edit)
            self._best[place] = cost, anew

    def _done(self, edits: Iterable[str]) -> Iterator[tuple[str, Turn | None, str | None, int]]:
        for edit in edits:
            turn = None if edit == INSERT else self._pending.popleft()
            cost = COSTS[edit] + (TRUNCATED_COST if edit != DELETE and turn and turn.fault == TRUNCATED else 0)
            role = None
            if edit == KEEP:
                role, self._place = turn.role, KEPT[self._place, turn.role[0]]
            elif edit != DELETE:
                role, self._place = NEXT[self._place]
            yield edit, turn, role, cost

    def finish(self) -> Iterator[tuple[str, Turn | None, str | None, int]]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [self._best[place] for place in (START, ASSISTANT) if place in self._best]
        cost, edits = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and comes_first(other, edits)):
                cost, edits = other_cost, other
        yield from self._done(edits.since(self._root))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, each with its first fault."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("seen") > 1, DUPLICATE)
             .when(~F.substring(end, -1, 1).isin(*SENTENCE_ENDS), TRUNCATED))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "seen"]
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .withColumn("seen", F.row_number().over(alike)).sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


EDIT_FIELDS = [T.StructField("edit", T.StringType()), T.StructField("turn", T.LongType()),
               T.StructField("old_role", T.StringType()), T.StructField("fault", T.StringType()),
               T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
               T.StructField("cost", T.LongType())]


def _repaired(conversations: Iterable[tuple]) -> Iterator[tuple]:
    """(conv_id, edit, turn, old role, fault, role, text, cost) for each edit, from turns in order."""
    def rows(found):
        for edit, old, role, cost in found:
            turn, old_role, text, fault = (old.turn, old.role, old.text, old.fault) if old else (None, None, "", None)
            yield current, edit, turn, old_role, fault, role, None if edit == DELETE else text, cost

    current = repair = None
    for conv_id, *turn in conversations:
        if repair is None or conv_id != current:
            if repair:
                yield from rows(repair.finish())
            current, repair = conv_id, Repair()
        yield from rows(repair.add(Turn(*turn)))
    if repair:
        yield from rows(repair.finish())


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation (``conv_id``, ``turn``, ``role``, ``text``), in order.

    One row per edit: conv_id, ``edit`` (K keep, R rerole, D delete, I insert), ``turn``,
    ``old_role`` and ``fault`` of the turn as it was, the ``role`` and ``text`` it has now (null
    where deleted) and the edit's ``cost``. The rows without D are the repaired conversation.
    All rows of a conversation come from one task, in order.

    A turn's first fault counts: blank, duplicate (role and text stood earlier) or truncated
    (no sentence end). Blank and duplicate turns must go. Turns are taken by number, nulls
    first, then by role and text. A null text is blank; a turn without a role can't be kept as
    it is. Rows without a conv_id form one conversation. An empty table gives no rows.
    """
    schema = T.StructType([turns.select("conv_id").schema[0], *EDIT_FIELDS])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_repaired(_rows(batches)), to_arrow_schema(schema))

    return _with_faults(turns).mapInArrow(repaired, schema)


def conversation_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation from the output of ``repair_conversations``, in its order.

    conv_id; ``gaps`` in the turn numbers; turns that are ``blank``, ``duplicate`` and
    ``truncated``; ``illegal`` neighbours by role; ``cost``; ``audit``, the edits' initials; and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines.
    """
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = T.StructType([edits.schema["conv_id"], *(T.StructField(name, T.LongType()) for name in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summaries(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, key=lambda row: row[0]):
            found, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
            last_turn = last_role = None
            line_feed = b""
            for _, edit, turn, old_role, fault, role, text, cost in conversation:
                audit.append(edit)
                found["cost"] += cost
                if fault:
                    found[fault] += 1
                if edit != INSERT:
                    initial = (old_role or "")[:1]
                    found["illegal"] += last_role is not None and last_role + initial not in LEGAL_PAIRS
                    last_role = initial
                if turn is not None and turn != last_turn:
                    found["gaps"] += turn - last_turn - 1 if last_turn is not None else 0
                    last_turn = turn
                if edit != DELETE:
                    digest.update(line_feed + f"{role}:{text or ''}".encode("utf-8", "surrogatepass"))
                    line_feed = b"\n"
            yield conv_id, *found.values(), "".join(audit), digest.hexdigest()

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(summaries(_rows(batches)), to_arrow_schema(schema))

    return edits.mapInArrow(summarized, schema)
