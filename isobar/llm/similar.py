"""Near-duplicate documents: an exact join on the overlap of their shingles.

Two documents link when the runs of words they share make up at least a given
percentage of all runs they have.  The join takes three steps.

Documents with equal sets are one node from the start.  A set is then cut into
more parts than two linked sets of its size can differ by, so that linked sets
have a part in common; nodes that agree in a part form a group.  Within a group,
each node searches an inverted index for the nodes that share enough of its
shingles: the short lists are merged, and only nodes that occur there often
enough are looked up in the long lists by binary search.  Nodes that are
connected already are not searched for again, so thousands of copies of one
document do not cost the square of their number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import read_table, stored
from isobar.llm.words import find_words, mix, shingles, small_batches
from isobar.operators.components import connected_components

SHINGLE = 3
PERCENT = 90
MAX_PARTS = 64
GROWTH = 1.35
BLOCK = 10_000
BLOCK_SHINGLES = 10_000_000

KEY = ["doc_id", "text_hash", "text_check"]
BITS = 48


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as sorted 48-bit numbers, and each text's first one."""
    hashes, text_of = shingles(find_words(texts, fold_case=True), size)
    keys = np.unique((text_of.astype(np.uint64) << np.uint64(BITS)) | (hashes >> np.uint64(64 - BITS)))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return keys & np.uint64((1 << BITS) - 1), first


def part_hashes(sets: np.ndarray, first: np.ndarray, percent: int, max_parts: int | None = MAX_PARTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each whole set, hashes of its parts, and where each set's parts begin.

    Sets are filed by size class; one that may link with a larger set of the next
    class is cut for that class as well.  A class has some parts to spare, so
    that linked sets also agree in a part that is not empty; only sets with
    more empty parts than that file these too.

    Large sets have many parts, of which linked sets share a third or more.  They
    file the first ``max_parts`` that have two members or more: that linked sets agree in none of these
    is less likely than one in a thousand million.  Without ``max_parts`` they file all.
    """
    counts = np.diff(first)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(1)), dtype=np.uint64)])
    whole = mix((sums[first[1:]] - sums[first[:-1]]) ^ mix(counts.astype(np.uint64)))
    own = np.floor(np.log(np.maximum(counts, 1)) / np.log(GROWTH)).astype(np.int64)
    hashes, owners = [], []
    for step in (0, 1):
        level = own + step
        reaches = counts > 0 if step == 0 else (counts > 0) & (counts * 100 >= percent * np.floor(GROWTH**level))
        differ = np.floor(GROWTH ** (level + 1) * (100 - percent) / percent + 1e-9).astype(np.int64)
        chosen = np.flatnonzero(reaches & (differ > 0))
        spare = 3 + differ[chosen] // 5
        parts = differ[chosen] + 1 + spare
        limit = max_parts or parts.max(initial=1)
        filed = np.minimum(parts, limit)
        owner, size, spare = (np.repeat(x, filed) for x in (chosen, parts, spare))
        part = np.arange(len(owner)) - np.repeat(np.cumsum(filed) - filed, filed)
        # sets are sorted, so a part is the slice that falls into one of equal ranges
        order = (np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(BITS)) | sets
        base = owner.astype(np.uint64) << np.uint64(BITS)
        width = np.uint64(1 << BITS) // size.astype(np.uint64)
        begin = np.searchsorted(order, base + part.astype(np.uint64) * width)
        end = np.where(part + 1 == size, first[owner + 1], np.searchsorted(order, base + (part + 1).astype(np.uint64) * width))
        empty = begin == end
        many = np.bincount(owner, empty, minlength=len(counts))[owner] > spare
        kept = np.where(size > limit, end - begin > 1, ~empty | many)
        place = mix(level[owner].astype(np.uint64) * np.uint64(1_000_003) + part.astype(np.uint64))
        hashes.append(mix((sums[end] - sums[begin]) + place)[kept])
        owners.append(owner[kept])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return whole, np.concatenate(hashes)[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))


def set_batches(size: int, percent: int, max_parts: int | None):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets, first = shingle_sets(batch.column("text"), size)
            whole, parts, part_first = part_hashes(sets, first, percent, max_parts)
            columns = [batch.column(name) for name in KEY]
            columns += [pa.array(np.diff(first)), pa.array(whole.view(np.int64))]
            columns.append(pa.ListArray.from_arrays(pa.array(part_first, pa.int32()), pa.array(parts.view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "n_shingles", "node", "parts"])

    return summarise


class OccurrenceIndex:
    """Inverted lists from shingles to sets, for finding sets with a large overlap."""

    def __init__(self, codes: np.ndarray, owners: np.ndarray, sizes: np.ndarray, n_codes: int, percent: int):
        self.sizes, self.percent = sizes, percent
        self.entries = np.sort(codes * len(sizes) + owners)
        self.first = np.searchsorted(self.entries, np.arange(n_codes + 1) * len(sizes))

    def search(self, codes: np.ndarray, size: int) -> np.ndarray:
        """Indexed sets that link with a set of ``size`` shingles, of which ``codes`` occur elsewhere."""
        count = len(self.sizes)
        lengths = self.first[codes + 1] - self.first[codes]
        codes, lengths = codes[lengths > 0], lengths[lengths > 0]
        # a linked set shares this many shingles at least, whatever its size
        needed = -(-self.percent * size // 100)
        if len(codes) < needed:
            return codes[:0]
        order = np.argsort(lengths, kind="stable")
        n_long = min(needed - 1, int(needed / (0.01 * np.log2(lengths.max() + 1) + 1)))
        short, long = codes[order[: len(codes) - n_long]], codes[order[len(codes) - n_long :]]
        spans = self.first[short + 1] - self.first[short]
        places = np.repeat(self.first[short] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        found, overlap = np.unique(self.entries[places] % count, return_counts=True)
        enough = overlap >= needed - n_long
        found, overlap = found[enough], overlap[enough]
        if len(long) and len(found):
            wanted = (long[:, None] * count + found[None, :]).ravel()
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            overlap = overlap + (self.entries[at] == wanted).reshape(len(long), -1).sum(axis=0)
        return found[100 * overlap >= self.percent * (size + self.sizes[found] - overlap)]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links, directly or over others."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    names, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = spread[codes] > 1
    codes, owners = codes[common], owners[common]
    first = np.searchsorted(owners, np.arange(len(sets) + 1))
    root = np.full(len(sets), -1)
    # sets made of the group's most frequent shingles reach the most others, so they come first
    weight = np.bincount(owners, spread[codes], minlength=len(sets)) / sizes
    waiting = indexed = len(sets)
    index = OccurrenceIndex(codes, owners, sizes, len(names), percent)
    for seed in np.argsort(-weight, kind="stable"):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        waiting -= 1
        while queue and waiting:
            node = queue.pop()
            found = index.search(codes[first[node] : first[node + 1]], int(sizes[node]))
            found = found[root[found] < 0]
            root[found] = seed
            queue.extend(found.tolist())
            waiting -= len(found)
            if waiting < indexed // 2:  # leave out of the index what is connected already
                indexed = waiting
                free = root[owners] < 0
                index = OccurrenceIndex(codes[free], owners[free], sizes, len(names), percent)
    return root


def link_batches(size: int, percent: int):
    """Reads texts sorted by group; gives each node and the one it is connected with."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []
        rows: list[np.ndarray] = []

        def finish() -> None:
            if len(nodes) > 1:
                names = np.array(nodes)
                rows.append(np.stack([names, names[linked(sets, percent)]]))

        def batch() -> pa.RecordBatch:
            a, b = np.concatenate(rows, axis=1) if rows else np.zeros((2, 0), np.int64)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for incoming in small_batches(batches, "text"):
            found, first = shingle_sets(incoming.column("text"), size)
            keys = zip(*(incoming.column(name).to_pylist() for name in ("component", "low", "high", "node")), strict=True)
            for i, (*key, node) in enumerate(keys):
                if key != group:
                    finish()
                    group, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(found[first[i] : first[i + 1]].copy())
            if len(rows) > 1000:
                yield batch()
        finish()
        yield batch()

    return search


def similar_documents(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, max_parts: int | None = MAX_PARTS) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose word shingles overlap by at least ``percent``.

    The overlap is that of sets: shared shingles over all shingles of both.
    Words are compared without regard to the case of A to Z; a text with fewer
    words than a shingle has its whole sequence as its only one.  The result
    has a row per document with its id, the size of its set and
    ``component_id``, the smallest id that it reaches over links.  Null texts
    and texts without words link with nothing.  Rows that share an id are
    told apart by their text.  ``max_parts`` None finds the links of large sets
    with certainty, for three times as much to shuffle; see :func:`part_hashes`.
    """
    texts = documents.select("doc_id", "text").withColumns({"text_hash": F.xxhash64("text"), "text_check": F.hash("text")})
    sets = stored(texts.mapInArrow(set_batches(shingle, percent, max_parts), "doc_id long, text_hash long, text_check int, n_shingles long, node long, parts array<long>"), "shingles")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.max("n_shingles").alias("size"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct(*KEY))).alias("first"), F.min("doc_id").alias("first_id"))
    filed = nodes.select("node", "first.*").join(sets.where(F.size("parts") > 0).select(*KEY, "node", "parts").dropDuplicates(KEY), [*KEY, "node"])
    parts = filed.select(F.explode("parts").alias("part"), "node")
    least = parts.groupBy("part").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last")
    hubs = parts.join(least, "part").select(F.col("node").alias("a"), "b").where("a > b")
    groups = stored(connected_components(hubs).join(nodes.select("node", "size"), "node"), "groups")
    # a large group is cut into blocks, and each pair of blocks is searched by itself
    blocks = groups.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    members = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    placed = members.join(nodes.select("node", "first.*"), "node")
    grouped = texts.join(placed, KEY).dropDuplicates([*KEY, "component", "low", "high"]).select("component", "low", "high", "node", "text")
    grouped = grouped.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
    links = grouped.mapInArrow(link_batches(shingle, percent), "a long, b long")
    found = connected_components(links)
    smallest = found.join(nodes.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = found.join(smallest, "component").select("node", "component_id")
    named = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    result = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "node").join(named, "node").select("doc_id", "n_shingles", "component_id")
    return result.unionAll(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each stored document belongs to."""
    return similar_documents(read_table(spark, sf_dir, "documents", "doc_id", "text"))
