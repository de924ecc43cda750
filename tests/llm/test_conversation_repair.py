"""Conversation repair against trying all edits. All turns are made up for these tests."""

import hashlib
import random
import re

import pytest

from tavola.llm import conversation_repair
from tavola.llm.conversation_repair import (COSTS, Edits, Repair, Turn, comes_first, conversation_summaries,
                                            repair_conversations)

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string"


def all_repairs(turns, inserts=3):
    """(cost, edits, roles) of every way to repair the turns with at most so many inserts."""
    if inserts:
        for cost, edits, roles in all_repairs(turns, inserts - 1) if not turns else []:
            for role in "ua":
                yield cost + 5, "I" + edits, role + roles
    if not turns:
        yield 0, "", ""
        return
    first, rest = turns[0], turns[1:]
    extra = 5 if first.fault == "truncated" else 0
    for cost, edits, roles in all_repairs(rest, inserts):
        yield cost + 2, "D" + edits, roles
        if first.fault not in ("blank", "duplicate"):
            yield cost + extra, "K" + edits, (first.role or "?")[0] + roles
            for role in "ua":
                yield cost + 1 + extra, "R" + edits, role + roles
    if inserts:
        for cost, edits, roles in all_repairs(turns, inserts - 1):
            for role in "ua":
                yield cost + 5, "I" + edits, role + roles


def repaired(turns):
    repair, found = Repair(), []
    for turn in turns:
        found.extend(repair.add(turn))
    return [*found, *repair.finish()]


@pytest.mark.parametrize("pending", [1, 1000])
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, pending):
    monkeypatch.setattr(conversation_repair, "_PENDING", pending)
    rng = random.Random(5)
    for _ in range(150):
        turns = [Turn(i, rng.choice(["system", "user", "assistant", "assistant", "tool", None]), "x",
                      rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(rng.randrange(5))]
        sound = [(cost, edits) for cost, edits, roles in all_repairs(turns, 2) if re.fullmatch("(s?(ua)+)?", roles)]
        found = repaired(turns)
        assert (sum(cost for *_, cost in found), "".join(edit for edit, *_ in found)) == min(sound)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for *_, role, _ in found if role))


def test_long_conversations_are_repaired_in_pieces():
    """Edits leave memory once they are final, and the result does not depend on where that happens."""
    rng = random.Random(6)
    turns = [Turn(i, rng.choice(["user", "assistant"]), "x", rng.choice([None, None, "truncated"])) for i in range(6000)]
    repair, early = Repair(), []
    for turn in turns:
        early.extend(repair.add(turn))
    assert len(early) > 4000
    whole = Repair()
    whole._limit = 10 ** 9
    for turn in turns:
        assert not list(whole.add(turn))
    assert [*early, *repair.finish()] == list(whole.finish())


def test_order_of_edit_lists_holds_when_hashes_collide(monkeypatch):
    rng = random.Random(7)
    for prime in (2 ** 61 - 1, 5):
        monkeypatch.setattr(conversation_repair, "_PRIME", prime)
        lists = {"": Edits()}
        for _ in range(300):
            text = rng.choice(list(lists))
            edit = rng.choice(list(COSTS))
            lists.setdefault(text + edit, Edits(lists[text], edit))
        texts = list(lists)
        for _ in range(3000):
            a, b = rng.choice(texts), rng.choice(texts)
            if not (a.startswith(b) or b.startswith(a)) or prime > 5:
                assert comes_first(lists[a], lists[b]) == (a < b)


def test_summaries_of_damaged_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, 4, "assistant", "Three!  \n"),
        (3, None, "user", " \t"), (3, None, None, None),
        (4, 5, "assistant", "Alone."), (None, 1, "user", "A?"), (None, 2, "assistant", "B.")]
    turns = spark.createDataFrame([(*row, "e", "c") for row in rows], SCHEMA)
    edits = repair_conversations(turns)
    found = {row.conv_id: row for row in conversation_summaries(edits).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {i: tuple(row)[1:] for i, row in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        2: (2, 0, 1, 1, 2, 4, "KDDK", sha("user:One?\nassistant:Three!  \n")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:A?\nassistant:B."))}
    assert repair_conversations(turns.limit(0)).count() == 0
    assert conversation_summaries(repair_conversations(turns.limit(0))).count() == 0
