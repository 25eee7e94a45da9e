"""Vectorised word hashing of Arrow string columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  Every word gets a 64-bit hash of its bytes, computed for a whole batch
at once: the hash of a slice is the difference of two prefix sums of a
polynomial over the bytes, shifted back by the inverse power of its start.
Nothing here depends on Spark; the functions run inside ``mapInArrow`` tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 2 << 20
MAX_ROWS = 1 << 15
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256)
_FOLDED[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, MASK, 256, dtype=np.uint64) | np.uint64(1)
FOLDED_VALUES = BYTE_VALUES[_FOLDED]


@dataclass
class Words:
    """The words of a batch of texts.

    ``first`` has one entry per text and one more: text ``i`` owns the words
    ``first[i]`` to ``first[i + 1]``.  ``start`` and ``end`` are byte offsets
    into ``data``, the texts' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)])) for b in (BASE, INVERSE))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    room = MAX_BYTES // 2 + 1
    while room < size:
        room = 2 * room - 1
    return _powers(room)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values`` times the base's powers, for :func:`slice_hashes`."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each slice from ``start`` to ``end``; equal slices have equal hashes."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and each text's offsets; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split every text into words and hash them; ``fold_case`` lower-cases A to Z first."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    # two neighbouring texts may touch without a space between them
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(inside[:-1] & ~inside[1:])
    if len(cuts):
        cuts = np.unique(cuts)
        start = np.sort(np.concatenate([start, cuts]))
        end = np.sort(np.concatenate([end, cuts]))
    hashes = slice_hashes(prefix_sums((FOLDED_VALUES if fold_case else BYTE_VALUES)[data]), start, end)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def trimmed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends without the ASCII punctuation around it."""
    start, end = words.start.copy(), words.end.copy()
    rest = np.arange(len(start))
    while len(rest := rest[(start[rest] < end[rest]) & ~_LETTER[words.data[np.minimum(start[rest], len(words.data) - 1)]]]):
        start[rest] += 1
    rest = np.arange(len(start))
    while len(rest := rest[(start[rest] < end[rest]) & ~_LETTER[words.data[end[rest] - 1]]]):
        end[rest] -= 1
    return start, end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` consecutive words and the text it lies in.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle.
    """
    counts = np.diff(words.first)
    sums = prefix_sums(words.hashes)
    text_of = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(words.hashes))
    end = start + size
    last = words.first[1:][text_of]
    whole = (start == words.first[:-1][text_of]) & (end > last)
    keep = (end <= last) | whole
    return slice_hashes(sums, start[keep], np.minimum(end, last)[keep]), text_of[keep]


def text_slices(texts: pa.Array, max_bytes: int = MAX_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``MAX_ROWS`` rows that hold about ``max_bytes`` of text each, or a single longer row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    begin, filled = 0, 0
    while begin < len(sizes):
        end = min(begin + MAX_ROWS, max(begin + 1, int(np.searchsorted(sizes, filled + max_bytes, side="right"))))
        yield begin, end
        begin, filled = end, sizes[end - 1]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into those of :func:`text_slices`."""
    for batch in batches:
        for begin, end in text_slices(batch.column(column), max_bytes):
            yield batch.slice(begin, end - begin)
