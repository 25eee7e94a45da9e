"""Removal of passages that repeat across documents, by suffix automata.

A passage counts as repeated from ``window`` words on.  Comparing every document
with all earlier ones is out of the question, so documents meet only where they
can share a passage: from each window the short runs of words with the smallest
hash are its anchors, and equal windows have equal anchors.  Each document sends
the parts around anchors that other documents have too to the shard of the
first document that holds them.

A shard reads its parts in the order of document ids.  Streaming a part through
the suffix automaton of what came before gives, at each word, the length of the
longest match that ends there; where it reaches the window, the window is a
repeat.  Only windows that are new, but come again in a later document, are then
added to the automaton.  So it holds each repeated passage once, and nothing of
the text around a passage that thousands of documents share.  A pass in the
opposite order finds out what comes again, with a filter of fixed size that may
keep a window too many, but never misses one.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isobar.llm.automaton import SuffixAutomaton
from isobar.llm.frames import read_table, stored
from isobar.llm.words import find_words, mix, prefix_sums, slice_hashes, small_batches

WINDOW = 50
ANCHOR = 12
FILTER_BITS = 26

KEY = ["doc_id", "text_hash", "text_check"]
PARTS = "shard long, doc_id long, text_hash long, text_check int, start int, words array<int>"


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbouring values, from running ones within blocks."""
    count = len(values) - size + 1
    if count < 1:
        return values[:0]
    blocks = np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[size - 1 : size - 1 + count])


def anchors(hashes: np.ndarray, first: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``size`` words that have the smallest hash in some window of one text."""
    if len(hashes) < window:
        return hashes[:0], np.zeros(0, np.int64)
    begins = np.arange(len(hashes) - size + 1)
    runs = slice_hashes(prefix_sums(hashes), begins, begins + size) >> np.uint64(1)
    span = window - size + 1
    least = sliding(runs, span, np.minimum) + np.uint64(1)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    least[np.arange(len(least)) + window > first[text_of + 1]] = 0
    # a run is an anchor if it is the smallest in any of the windows around it
    edge = np.zeros(span - 1, dtype=np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), span, np.maximum) == runs + np.uint64(1))
    return runs[chosen], chosen


def anchor_batches(window: int, size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            runs, places = anchors(words.hashes, words.first, window, size)
            text_of = np.searchsorted(words.first, places, side="right") - 1
            offsets = pa.array(np.searchsorted(text_of, np.arange(len(batch) + 1)), pa.int32())
            columns = [batch.column(name) for name in KEY]
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(runs.astype(np.int64))))
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(places - words.first[text_of], pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "runs", "places"])

    return find


def part_batches(window: int, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            rows = []
            keys = zip(*(batch.column(name).to_pylist() for name in KEY), strict=True)
            for i, (key, shared) in enumerate(zip(keys, batch.column("shared").to_pylist(), strict=True)):
                if not shared:
                    continue
                begin, end = words.first[i], words.first[i + 1]
                open_parts: dict[int, list[int]] = {}
                for anchor in sorted(shared, key=lambda a: a["place"]):
                    a, b = max(0, anchor["place"] + size - window), min(end - begin, anchor["place"] + window)
                    part = open_parts.get(anchor["shard"])
                    if part and a <= part[1]:
                        part[1] = b
                        continue
                    if part:
                        rows.append((anchor["shard"], *key, part[0], codes[begin + part[0] : begin + part[1]]))
                    open_parts[anchor["shard"]] = [a, b]
                rows += [(shard, *key, a, codes[begin + a : begin + b]) for shard, (a, b) in open_parts.items()]
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", *KEY, "start", "words"])

    return cut


def spans(places: list[int], before: int, after: int) -> list[tuple[int, int]]:
    """Join the stretches from ``before`` words before to ``after`` words after ascending places."""
    joined: list[list[int]] = []
    for place in places:
        if joined and place - before <= joined[-1][1]:
            joined[-1][1] = place + after
        else:
            joined.append([place - before, place + after])
    return [(a, b) for a, b in joined]


class Seen:
    """Remembers 64-bit hashes in a fixed number of bits: it may take a new one for known, but never a known one for new."""

    def __init__(self):
        self.bits = np.zeros(1 << FILTER_BITS, dtype=bool)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[hashes >> np.uint64(64 - FILTER_BITS)] & self.bits[hashes & np.uint64((1 << FILTER_BITS) - 1)]

    def add(self, hashes: np.ndarray) -> None:
        self.bits[hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.bits[hashes & np.uint64((1 << FILTER_BITS) - 1)] = True


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[tuple]]]:
    """Parts sorted by shard and document, those of a document together."""
    owner, parts = None, []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("shard", *KEY, "start", "comes_again") if name in batch.schema.names]
        words = batch.column("words")
        for i, (shard, *part) in enumerate(zip(*columns, strict=True)):
            if owner != (shard, part[0]):
                if parts:
                    yield *owner, parts
                owner, parts = (shard, part[0]), []
            parts.append((*part, words[i].values.to_numpy()))
    if parts:
        yield *owner, parts


def later_batches(window: int):
    """Reads each shard's parts from the last document to the first; adds which of their windows come again in a later one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = Seen(), []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.binary()]

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", *KEY, "start", "words", "comes_again"])

        for shard, _, parts in by_document(batches):
            own = []
            for *key, start, words in parts:
                begins = np.arange(max(0, len(words) - window + 1))
                sums = prefix_sums(mix(words.view(np.uint32).astype(np.uint64) + np.uint64(1)))
                own.append(mix(slice_hashes(sums, begins, begins + window) ^ np.uint64(shard & (2**64 - 1))))
                rows.append((shard, *key, start, words, np.packbits(seen.known(own[-1])).tobytes()))
            seen.add(np.concatenate(own))
            if len(rows) > 10_000:
                yield batch()
                rows.clear()
        yield batch()

    return search


def repeat_batches(window: int):
    """Reads each shard's parts from the first document to the last; gives the stretches that repeat an earlier one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton = None, SuffixAutomaton()
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, [*KEY, "start", "end"])

        for shard, _, parts in by_document(batches):
            if shard != current:
                current, automaton = shard, SuffixAutomaton()
            new = []
            for *key, start, comes_again, words in parts:
                words = words.tolist()
                ends = automaton.repeated(words, window)
                rows.extend((*key, start + a, start + b) for a, b in spans(ends, window, 0))
                again = np.flatnonzero(np.unpackbits(np.frombuffer(comes_again, np.uint8))) + window
                new += [words[a:b] for a, b in spans(np.setdiff1d(again, ends).tolist(), window, 0)]
            for passage in new:
                automaton.add(passage)
            if len(rows) > 10_000:
                yield batch()
                rows.clear()
        yield batch()

    return search


def keyed(documents: DataFrame) -> DataFrame:
    """Documents with hashes of their text, which tell apart rows that share an id."""
    return documents.withColumns({"text_hash": F.xxhash64("text"), "text_check": F.hash("text")})


def repeated_spans(texts: DataFrame, dealt: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Which words of each document repeat an earlier one.

    ``texts`` is the result of :func:`keyed`, and ``dealt`` the same, shuffled by its key.  The result has the document's
    key and ``spans``, an array of start and end words; documents without
    repeats are absent.  Earlier means a smaller doc_id; rows without an id
    take no part.  Of exact copies only the first meets other documents, and
    the others repeat it as a whole: their one span ends at the largest int.
    """
    long_enough = texts.select(*KEY, "text").where(F.col("doc_id").isNotNull() & (F.length("text") >= 2 * window - 1))
    held = stored(long_enough.mapInArrow(anchor_batches(window, anchor), "doc_id long, text_hash long, text_check int, runs array<long>, places array<int>"), "anchors")
    held = held.where(F.size("runs") > 0)
    first = held.groupBy("text_hash", "text_check").agg(F.min("doc_id").alias("first_id"))
    classes = held.join(first, ["text_hash", "text_check"])
    copies = classes.where("doc_id > first_id").select(*KEY, F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    places = classes.where("doc_id = first_id").dropDuplicates(KEY).select(*KEY, F.explode(F.arrays_zip("runs", "places")).alias("anchor"))
    places = places.select(*KEY, "anchor.runs", "anchor.places")
    shards = places.groupBy("runs").agg(F.min("doc_id").alias("shard"), F.max("doc_id").alias("last")).where("shard < last").drop("last")
    shared = places.join(shards, "runs").groupBy(*KEY).agg(F.collect_list(F.struct(F.col("places").alias("place"), "shard")).alias("shared"))
    # a left join without a filter, so that the texts shuffled here serve the caller's join too
    parts = dealt.join(shared, KEY, "left").mapInArrow(part_batches(window, anchor), PARTS)
    descending = parts.repartition("shard").sortWithinPartitions("shard", F.desc("doc_id"))
    marked = descending.mapInArrow(later_batches(window), f"{PARTS}, comes_again binary")
    # shuffled again, so that a task runs only one of the two passes and its Python worker
    ascending = marked.repartition("shard").sortWithinPartitions("shard", *KEY, "start")
    repeats = ascending.mapInArrow(repeat_batches(window), "doc_id long, text_hash long, text_check int, start int, end int")
    return repeats.unionAll(copies).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of every text."""
    for batch in small_batches(batches, "text"):
        words = find_words(batch.column("text"))
        kept = np.ones(len(words.start) + 1, dtype=bool)
        for i, found in enumerate(batch.column("spans").to_pylist()):
            for span in found or ():
                kept[words.first[i] + span["start"] : min(words.first[i] + span["end"], words.first[i + 1])] = False
        n_words = np.diff(words.first)
        gone = np.concatenate([[0], np.cumsum(~kept[:-1])])[words.first]
        texts, digests = [], []
        data = words.data.tobytes()
        for i in range(len(batch)):
            chosen = np.flatnonzero(kept[words.first[i] : words.first[i + 1]]) + words.first[i]
            text = b" ".join([data[a:b] for a, b in zip(words.start[chosen].tolist(), words.end[chosen].tolist(), strict=True)])
            texts.append(text)
            digests.append(hashlib.sha256(text).hexdigest())
        columns = {"kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(np.diff(gone), pa.int64()), "kept_sha256": pa.array(digests)}
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in batch.schema.names), *columns.values()], [*batch.schema.names, *columns])


def without_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``documents`` without the words that lie in a passage which an earlier document has too.

    Words are taken as they are, case and punctuation included.  Added are
    ``kept_text``, the remaining words joined by one space, its ``kept_sha256``,
    ``n_words`` and ``n_removed``.  Windows are judged on the texts as given, not
    on what other removals leave.  Null and empty texts have no words; rows
    without a doc_id, and a document's repeats of itself, stay as they are.
    Columns besides doc_id and text are carried in the struct ``other``.
    """
    other = [c for c in documents.columns if c not in ("doc_id", "text")]
    texts = keyed(documents.select("doc_id", "text", *([F.struct(*other).alias("other")] if other else [])))
    dealt = texts.repartition(*KEY)
    joined = dealt.join(repeated_spans(texts, dealt, window, anchor), KEY, "left")
    schema = StructType(joined.schema.fields[:]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return joined.mapInArrow(keep_words, schema).drop("spans", "text_hash", "text_check")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each stored document repeat earlier documents, and what remains."""
    kept = without_repeats(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
