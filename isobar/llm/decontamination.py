"""Benchmark decontamination by greedy string tiling.

A document that holds a benchmark item with its sentences in another order, or
with words changed here and there, shares no long passage with it.  Tiling still
finds it: from the places where a few consecutive words agree, the longest
common run is marked, then the longest among the words that are left, and so
on until no run of the minimum length remains.  The share of the item's words
that got marked tells how much of it the document gives away.

Runs are found by rolling hashes over whole batches of documents; only the few
documents that share a run with an item are tiled.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import read_table, stored
from isobar.llm.words import FOLDED_VALUES, find_words, prefix_sums, slice_hashes, text_slices, trimmed

MIN_MATCH = 4
MIN_COVERAGE = 0.5
SHARD_WORDS = 4_000_000
PAIRS = 1_000_000

SCHEMA = "array<struct<item_id:long,coverage:double,tiles:int>>"

#: Length, first word in the document and first word in the item.
Run = tuple[int, int, int]


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words that hold a letter or digit, without case and punctuation, and each text's first one."""
    words = find_words(texts)
    start, end = trimmed(words)
    kept = start < end
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return slice_hashes(prefix_sums(FOLDED_VALUES[words.data]), start[kept], end[kept]), first


def run_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text, and where they begin."""
    begins = np.arange(max(len(words) - size + 1, 0))
    text_of = np.searchsorted(first, begins, side="right") - 1
    begins = begins[begins + size <= first[text_of + 1]]
    return slice_hashes(prefix_sums(words), begins, begins + size), begins


def tile(runs: list[Run], size: int, min_match: int) -> list[Run]:
    """Choose non-overlapping tiles from common runs with an item of ``size`` words, the longest first.

    What a tile leaves of an overlapping run competes again with its new length.
    """
    heap = [(-length, i, j) for length, i, j in runs]
    heapq.heapify(heap)
    marked_doc: set[int] = set()
    marked_item: set[int] = set()
    tiles = []
    while heap and size - len(marked_item) >= min_match:
        length, i, j = heapq.heappop(heap)
        length = -length
        free = [i + k not in marked_doc and j + k not in marked_item for k in range(length)]
        if all(free):
            tiles.append((length, i, j))
            marked_doc.update(range(i, i + length))
            marked_item.update(range(j, j + length))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= min_match:
                    heapq.heappush(heap, (begin - k, i + begin, j + begin))
                begin = None
    return tiles


def neighbours(words: np.ndarray, first: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after runs of ``size`` words, 0 at the ends of a text."""
    text_of = np.searchsorted(first, begins, side="right") - 1
    padded = np.concatenate([words, np.zeros(size + 1, np.uint64)])
    before = np.where(begins > first[text_of], padded[begins - 1], np.uint64(0))
    return before, np.where(begins + size < first[text_of + 1], padded[begins + size], np.uint64(0))


@dataclass
class Benchmark:
    """The runs of a bounded set of items, sorted by hash, with the words around each."""

    item_ids: list[int | None]
    sizes: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    before: np.ndarray
    after: np.ndarray
    min_match: int
    min_coverage: float

    @classmethod
    def of(cls, item_ids: list[int | None], texts: list[str | None], min_match: int, min_coverage: float) -> "Benchmark":
        words, first = plain_words(pa.array(texts, pa.string()))
        hashes, begins = run_hashes(words, first, min_match)
        order = np.argsort(hashes, kind="stable")
        begins = begins[order]
        items = np.searchsorted(first, begins, side="right") - 1
        return cls(item_ids, np.diff(first), hashes[order], items, begins - first[items], *neighbours(words, first, begins, min_match), min_match, min_coverage)

    def __post_init__(self):
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.hashes & np.uint64((1 << 20) - 1)] = True

    def ends(self, begins: np.ndarray, left: np.ndarray, counts: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where common runs begin and end, as (place in the texts, entry here) pairs.

        Equal runs whose preceding words are equal too continue a longer run.  Pairs are
        formed in blocks, since a repeated word pairs with itself at every place.
        """
        heads, tails = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
        block = np.cumsum(counts) // PAIRS
        for a, b in zip(edges := np.flatnonzero(np.diff(block, prepend=-1)), [*edges[1:], len(counts)]):
            size = counts[a:b]
            pair = np.repeat(left[a:b] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            place = np.repeat(np.arange(a, b), size)
            for found, own, other in ((heads, before, self.before), (tails, after, self.after)):
                edge = (own[place] != other[pair]) | (own[place] == 0)
                found.append(np.stack([begins[place[edge]], pair[edge]]))
        return np.concatenate(heads, axis=1), np.concatenate(tails, axis=1)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it covers, with their coverage."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words, first = plain_words(texts)
        hashes, begins = run_hashes(words, first, self.min_match)
        maybe = np.flatnonzero(self.hint[hashes & np.uint64((1 << 20) - 1)])
        left = np.searchsorted(self.hashes, hashes[maybe], side="left")
        counts = np.searchsorted(self.hashes, hashes[maybe], side="right") - left
        begins, left, counts = (x[counts > 0] for x in (begins[maybe], left, counts))
        if not len(begins):
            return found
        ends = self.ends(begins, left, counts, *neighbours(words, first, begins, self.min_match))
        # along each diagonal of a text and an item, every head is followed by its tail
        runs = []
        for places, pair in ends:
            text_of = np.searchsorted(first, places, side="right") - 1
            i, j, item = places - first[text_of], self.places[pair], self.items[pair]
            order = np.lexsort((i, i - j, item, text_of))
            runs.append([x[order] for x in (text_of, item, i, j)])
        (text_of, item, i, j), (*_, last, _) = runs
        lengths = last - i + self.min_match
        edges = np.flatnonzero(np.append(True, (np.diff(text_of) != 0) | (np.diff(item) != 0)))
        for a, b in zip(edges, [*edges[1:], len(text_of)], strict=True):
            size = int(self.sizes[item[a]])
            if lengths[a:b].sum() < self.min_coverage * size:
                continue  # the tiles cannot mark more than all runs together
            tiles = tile(list(zip(lengths[a:b].tolist(), i[a:b].tolist(), j[a:b].tolist(), strict=True)), size, self.min_match)
            coverage = sum(length for length, _, _ in tiles) / size
            if coverage >= self.min_coverage:
                found[text_of[a]].append({"item_id": self.item_ids[item[a]], "coverage": coverage, "tiles": len(tiles)})
        return found


def benchmark_shards(items: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE, shard_words: int = SHARD_WORDS) -> Iterator[Benchmark]:
    """The items (item_id, text) in shards of about ``shard_words`` words, one at a time, each small enough to send to every task."""
    items = items.select("item_id", "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-total // (6 * shard_words)))
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        yield Benchmark.of([row.item_id for row in rows], [row.text for row in rows], min_match, min_coverage)


def covered_items(text: Column | str, benchmark: Benchmark) -> Column:
    """The benchmark items that a text gives away: an array of item_id, coverage and number of tiles.

    Null and empty texts, and texts shorter than the minimum match, cover
    nothing.  Items shorter than that cannot be found.
    """

    def search(texts: pa.Array) -> pa.Array:
        found = []
        for begin, end in text_slices(texts):
            found += benchmark.matches(texts.slice(begin, end - begin))
        kind = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])
        return pa.array(found, pa.list_(kind))

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, SCHEMA)(text)


def contaminated(documents: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """A row for each document and benchmark item of which it holds at least the minimum share."""
    result = None
    for shard in benchmark_shards(items, **settings):
        found = documents.select("doc_id", F.explode(covered_items("text", shard)).alias("found")).select("doc_id", "found.*")
        # written before the next shard is built, so that only one is in memory
        found = stored(found, "contaminated")
        result = found if result is None else result.unionAll(found)
    return result


def without_contaminated(documents: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents, all columns kept, that give no benchmark item away; each shard of items reads what the one before it left."""
    for i, shard in enumerate(benchmark_shards(items, **settings)):
        documents = (stored(documents, "clean") if i else documents).where(F.size(covered_items("text", shard)) == 0)
    return documents


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which stored documents give which benchmark items away, and how much of them."""
    return contaminated(read_table(spark, sf_dir, "documents", "doc_id", "text"), read_table(spark, sf_dir, "benchmark", "item_id", "text"))
