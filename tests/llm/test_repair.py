"""Repairs of conversations against an exhaustive search; all turns are made up."""

import heapq
import random
import re

import pytest

from isobar.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def exhaustive(turns):
    """The cheapest edits by uniform-cost search over all of them, ties by their letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, speakers = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", speakers):
            return cost, edits
        if (place, speakers[-1:]) in seen:
            continue
        seen.add((place, speakers[-1:]))
        options = [(5, "I", place, speaker) for speaker in "ua"]
        if place < len(turns):
            speaker, fault = turns[place]
            options.append((2, "D", place + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                options += [(more, "K", place + 1, speaker or "?"), *((1 + more, "R", place + 1, s) for s in "ua")]
        for price, edit, following, speaker in options:
            if re.fullmatch("s?(ua)*u?", speakers + speaker):
                heapq.heappush(queue, (cost + price, edits + edit, following, speakers + speaker))


def cost_of(turns, edits):
    return sum(row[4] for row in repair.edit_rows(0, turns)) if edits else 0


def test_search_equals_exhaustive_search():
    rng = random.Random(11)
    for _ in range(1500):
        turns = [(rng.choice("ssuuuaaat") if rng.random() < 0.95 else "", rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randrange(12))]
        cost, edits = exhaustive(turns)
        assert repair.cheapest_edits(turns) == edits and cost_of(turns, edits) == cost


@pytest.mark.parametrize("speakers", ["u" * 3000, "ua" * 700 + "u" + "ua" * 700 + "a" + "ua" * 700, "sa" * 1000])
def test_long_conversations_are_repaired(speakers):
    turns = [(s, None) for s in speakers]
    cost, edits = exhaustive(turns) if len(set(speakers)) > 1 else (len(speakers) // 2, "KR" * (len(speakers) // 2))
    assert repair.cheapest_edits(turns) == edits and cost_of(turns, edits) == cost


def test_report_of_odd_conversations(spark):
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", None), (1, 1, "user", "Hi!", None), (1, 4, "assistant", "Hello. \n", "x"), (1, 5, "user", None, "x")]
    rows += [(2, None, None, None, "x"), (3, 7, "assistant", "It broke o", "x"), (None, 0, "user", "long " * 100_000 + ".", "x"), (None, 1, "assistant", "Yes?", "x")]
    found = {row.conv_id: tuple(row)[1:8] for row in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2, 1, 1, 0, 1, 4, "KKDKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_inserted_and_reassigned_turns(spark):
    rows = [(1, 0, "user", "One.", "x"), (1, 1, "user", "Two.", "x"), (1, 2, "system", "Late.", "x"), (1, 3, "assistant", "Four.", "x")]
    turns = repair.repaired_turns(repair.judged_turns(spark.createDataFrame(rows, SCHEMA))).orderBy("step").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [("K", "user", "One."), ("R", "assistant", "Two."), ("R", "user", "Late."), ("K", "assistant", "Four.")]
