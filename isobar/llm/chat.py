"""Chat formatting that is checked by reading it back.

A turn is written as ``### Assistant: text </turn>`` and a line end.  Texts can
hold these control strings themselves.  Every turn is therefore parsed again
after rendering; where the parser does not recover the same role and text, a
backslash is put into the control strings in the text, which the parser takes
away again, and the turn is rendered anew.

Turns are rendered one by one and stay in order within their conversation, so a
conversation of any length needs only the memory of one batch.
"""

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

HEADERS = {"system": "System", "user": "User", "assistant": "Assistant"}
ROLES = {header: role for role, header in HEADERS.items()}

_TURN = re.compile(r"### (?P<role>System|User|Assistant|=[^:\s]*): (?P<text>(?:(?!###| </turn>).)*) </turn>\n", re.DOTALL)
#: The backslashes, if any, inside what would otherwise read as a header's ### or as the end of a turn.
_CONTROL = re.compile(r"(?<=#)\\*(?=#)|(?<= )\\*(?=</turn>)")
_ESCAPED = re.compile(r"(?<=#)\\+(?=#)|(?<= )\\+(?=</turn>)")

TURNS = "conv_id long, place long, formatted string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put one more backslash into every control string."""
    return _CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][1:], text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns; an error if anything else is found."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"not a turn at character {at}")
        role = found["role"]
        turns.append((ROLES.get(role) or unquote(role[1:]), unescape(found["text"])))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and where its text begins and ends in it."""
    head = f"### {HEADERS.get(role) or '=' + quote(role, safe='')}: "
    for body in (text, escape(text)):
        formatted = f"{head}{body} </turn>\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(head), len(head) + len(body)
        except ValueError:
            continue
    raise ValueError("an escaped turn does not read back")


def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, place = None, 0
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            place = place + 1 if rows and conv_id == rows[-1][0] or conv_id == conversation and place else 1
            conversation = conv_id
            formatted, start, end = render(role or "", text or "")
            learn = role == "assistant"
            rows.append((conv_id, place, formatted, start if learn else None, end if learn else None))
        if rows:
            columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["conv_id", "place", "formatted", "loss_start", "loss_end"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format all turns of ``conversations`` (conv_id, turn, role, text).

    The result has a row per turn, and each conversation's rows follow each
    other in order: ``place`` counts its turns from 1, ``formatted`` is the
    turn's part of the output, and ``loss_start`` to ``loss_end`` are the
    characters in it that a model learns to write, null except in assistant
    turns.  Turns sort by turn, role and text, nulls first; repeated rows
    are turns of their own.  Null roles and texts are written as empty ones.
    """
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(format_batches, TURNS)


class Digest:
    """What a conversation's formatted turns read back as."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def batch(digests: list[Digest]) -> pa.RecordBatch:
        columns = zip(*(digest.row() for digest in digests), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

    current = None
    for turns in batches:
        done = []
        for conv_id, place, *formatted in zip(*(turns.column(i).to_pylist() for i in range(5)), strict=True):
            if place == 1:
                if current:
                    done.append(current)
                current = Digest(conv_id)
            current.add(*formatted)
        if done:
            yield batch(done)
    if current:
        yield batch([current])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of :func:`format_conversations` back: one row per conversation.

    ``turns_sha256`` covers every role and text, each followed by a line end;
    ``loss_chars`` and ``loss_sha256`` cover the texts that a model learns from.
    """
    return formatted.mapInArrow(digest_batches, DIGESTS)
