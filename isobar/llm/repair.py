"""Repair of conversations by iterative-deepening A*.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn.  Lost, repeated and broken turns disturb that order.  A repair
keeps, deletes or inserts turns, or gives one to the other speaker, and the
cheapest repair is wanted; of several, the one whose edits come first in the
alphabet.

The search goes depth first, trying edits in the order of their letters, and gives
up a path whose cost so far and least cost ahead exceed a bound.  The bound rises by
one until a path gets through, so the first one that does is the answer.
What failed with some cost left is not tried again with less.  The least cost
ahead adds up the costs of short runs of turns, each repaired by itself.

Spark finds each turn's faults and puts the turns in order; the search sees only
a turn's speaker and fault, so long texts never gather in one place.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

#: The speakers that may follow in each state, by their initials.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = {START, ASSISTANT}
RUN = 4

SPACE = " \t\n\x0b\f\r"
EDITS = "conv_id long, step long, place long, edit string, cost long, speaker string"

#: A turn's speaker, by its initial, and its fault, if any.
Turn = tuple[str, str | None]


def moves(turn: Turn | None, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible before or at ``turn`` in the order of their letters, each with its cost and the state after it; None is the end."""
    due = "a" if state == USER else "u"
    if turn:
        yield DELETE, COSTS[DELETE], state
    yield INSERT, COSTS[INSERT], FOLLOWING[state][due]
    if turn and turn[1] not in ("blank", "duplicate"):
        more = TRUNCATED_COST if turn[1] else 0
        if turn[0] in FOLLOWING[state]:
            yield KEEP, COSTS[KEEP] + more, FOLLOWING[state][turn[0]]
        yield REROLE, COSTS[REROLE] + more, FOLLOWING[state][due]


@lru_cache(maxsize=100_000)
def run_cost(turns: tuple[Turn, ...]) -> int:
    """The least cost of repairing a few neighbouring turns, whatever stands around them."""
    costs = dict.fromkeys(FOLLOWING, 0)
    for i, turn in enumerate(turns):
        for _ in range(2 if i else 0):
            for state, cost in list(costs.items()):
                after = next(s for edit, _, s in moves(turn, state) if edit == INSERT)
                costs[after] = min(costs.get(after, cost + COSTS[INSERT]), cost + COSTS[INSERT])
        reached: dict[int, int] = {}
        for state, cost in costs.items():
            for edit, price, after in moves(turn, state):
                if edit != INSERT:
                    reached[after] = min(reached.get(after, cost + price), cost + price)
        costs = reached
    return min(costs.values())


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place a cost that repairing the turns from there on takes at least."""
    ahead = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        ahead[i] = max(run_cost(tuple(turns[i : i + size])) + ahead[i + size] for size in range(1, min(RUN, len(turns) - i) + 1))
    return ahead


def path_within(turns: list[Turn], bound: int, ahead: list[int], failed: dict[tuple[int, int], int]) -> str | None:
    """The first path of edits that costs at most ``bound``; ``failed`` has the largest rest with which each place and state got nowhere."""
    edits: list[str] = []
    stack = [(0, START, bound, moves(turns[0] if turns else None, START))]
    while stack:
        place, state, left, options = stack[-1]
        if place == len(turns) and state in COMPLETE:
            return "".join(edits)
        for edit, cost, after in options:
            following, rest = place + (edit != INSERT), left - cost
            if rest >= ahead[following] and rest > failed.get((following, after), -1):
                edits.append(edit)
                stack.append((following, after, rest, moves(turns[following] if following < len(turns) else None, after)))
                break
        else:
            failed[place, state] = left
            stack.pop()
            if edits:
                edits.pop()
    return None


def cheapest_edits(turns: list[Turn]) -> str:
    """The letters of the cheapest repair's edits, the first in the alphabet if several cost the same."""
    ahead, failed = least_costs(turns), {}
    bound = ahead[0]
    while (edits := path_within(turns, bound, ahead, failed)) is None:
        bound += 1
    return edits


def edit_rows(conv_id: int, turns: list[Turn]) -> Iterator[tuple]:
    """One row for each edit: the turn's place, if it has one, the edit's cost and the speaker that it sets."""
    place, state = 0, START
    for step, edit in enumerate(cheapest_edits(turns), 1):
        due = "assistant" if state == USER else "user"
        cost, state = next((c, s) for e, c, s in moves(turns[place] if place < len(turns) else None, state) if e == edit)
        place += edit != INSERT
        yield conv_id, step, None if edit == INSERT else place, edit, cost, due if edit in (INSERT, REROLE) else None


def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads turns in order; gives each conversation's edits."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in EDITS.split(", ")]
    current, turns, rows = None, [], []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for incoming in batches:
        for conv_id, initial, fault in zip(*(incoming.column(c).to_pylist() for c in ("conv_id", "initial", "fault")), strict=True):
            if conv_id != current:
                rows.extend(edit_rows(current, turns))
                current, turns = conv_id, []
            turns.append((initial, fault))
        if len(rows) > 10_000:
            yield batch()
            rows.clear()
    rows.extend(edit_rows(current, turns))
    yield batch()


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in its conversation, from 1, its speaker's ``initial`` and its ``fault``.

    Turns ascend by turn, then role, then text, nulls first.  A turn's fault is the
    first that holds: ``blank`` if it says nothing, ``duplicate`` if an
    earlier turn has the same role and text, ``truncated`` if it does not end a sentence.
    ``follows`` tells whether its speaker may follow the one before.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.select("*", F.row_number().over(in_order).alias("place"), F.substring("role", 1, 1).alias("initial"))
    rows = rows.withColumn("pair", F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place")), "initial"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", "blank").when(copies > 1, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    return rows.select("conv_id", "turn", "role", "text", F.col("place").cast("long"), "initial", fault.alias("fault"), F.coalesce(F.col("pair").isin("su", "ua", "au"), F.lit(True)).alias("follows"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, from :func:`judged_turns`: one row for each edit, in steps from 1.

    Deleted turns are in the result too, with the edit ``D``; an inserted turn has
    an empty text and no place.  ``role`` is the speaker after the edit.
    """
    light = turns.select("conv_id", "place", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    edits = light.select("conv_id", "initial", "fault").mapInArrow(edit_batches, EDITS)
    texts = turns.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), "turn", "role", "text")
    joined = edits.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left")
    return joined.select("conv_id", "step", "edit", "cost", "place", "turn", F.coalesce("speaker", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads edits in order; gives each conversation's cost, letters and a digest of what it says now."""
    names = ["conv_id", "cost", "audit", "repaired_sha256"]
    current, cost, audit, digest = None, 0, [], None

    def batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)

    for incoming in batches:
        done = []
        for conv_id, edit, price, role, text in zip(*(incoming.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text")), strict=True):
            if digest is None or conv_id != current:
                if digest:
                    done.append((current, cost, "".join(audit), digest.hexdigest()))
                current, cost, audit, digest, first = conv_id, 0, [], hashlib.sha256(), True
            cost += price
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        if done:
            yield batch(done)
    if digest:
        yield batch([(current, cost, "".join(audit), digest.hexdigest())])


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong in each of ``conversations`` (conv_id, turn, role, text), and its repair.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` turns with that fault, ``illegal``
    neighbours whose speakers may not follow each other.  ``cost`` and ``audit`` are
    the repair's cost and the letters of its edits, ``repaired_sha256`` the digest of
    its lines ``role:text``.  Null roles and texts count as empty; turns without a
    number come first, and those without a conv_id make up one conversation.
    """
    turns = stored(judged_turns(conversations), "turns")
    count = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    faults = turns.groupBy("conv_id").agg(gaps, *count.values(), F.count_if(~F.col("follows")).alias("illegal"))
    edits = repaired_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    repairs = edits.select("conv_id", "edit", "cost", "role", "text").mapInArrow(digest_batches, "conv_id long, cost long, audit string, repaired_sha256 string")
    repairs = repairs.withColumnRenamed("conv_id", "of")
    return faults.join(repairs, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
