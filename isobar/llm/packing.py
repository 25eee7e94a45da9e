"""Packing of token sequences by minimum bin slack.

Every task packs the documents of its own partition, so nothing is shuffled.
Documents longer than a sequence give full sequences first; what remains of
them, and all shorter documents, wait in a bounded pool.  A window takes the
longest waiting piece and then the multiset of waiting lengths that fills it
closest to the capacity, found by subset sums over a bitset.  Only where no
multiset fills the window is a piece cut to close the gap.  The few tokens left
at a partition's end form sequences whose lengths are powers of two, which need
no padding.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from isobar.llm.frames import read_table
from isobar.llm.tokens import chunk_encoder, tokenizer_file
from isobar.llm.words import small_batches

END_ID = 2
POOL_TOKENS = 2_000_000
BATCH_BYTES = 8 << 20

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: doc_id, first id's place in the document, ids, the document's number of ids
Piece = tuple[int | None, int, np.ndarray, int]


def closest_subset(lengths: list[int], room: int) -> list[int]:
    """Indexes of a subset of ``lengths`` whose sum is the largest that fits ``room``.

    Bit ``n`` of ``sums`` tells whether some subset of the lengths seen so far
    adds up to ``n``.  The walk back through the earlier bitsets recovers
    which lengths were taken.
    """
    full, sums, before = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        if sums >> room:
            break
        before.append(sums)
        sums |= (sums << length) & full
    left, taken = sums.bit_length() - 1, []
    for i in range(len(before) - 1, -1, -1):
        if not before[i] >> left & 1:
            taken.append(i)
            left -= lengths[i]
    return taken


def windows(pool: list[Piece], capacity: int, keep_tokens: int) -> Iterator[list[Piece]]:
    """Fill sequences from ``pool`` until at most ``keep_tokens`` wait in it.

    With ``keep_tokens`` 0 the pool is emptied; the rest that cannot fill a
    sequence is cut into sequences whose lengths are powers of two.
    """
    pool.sort(key=lambda piece: -len(piece[2]))
    waiting = sum(len(piece[2]) for piece in pool)
    while waiting >= max(capacity, keep_tokens):
        window = [pool.pop(0)]
        room = capacity - len(window[0][2])
        taken = closest_subset([len(piece[2]) for piece in pool], room)
        for i in taken:  # from the last to the first
            window.append(pool.pop(i))
            room -= len(window[-1][2])
        if room:  # every piece that waits is longer than the gap
            head, pool[-1] = cut(pool[-1], room)
            window.append(head)
        waiting -= capacity
        yield window
    if not keep_tokens:
        while waiting:
            size = 1 << (waiting.bit_length() - 1)
            waiting -= size
            window = []
            while size:
                piece = pool.pop()
                if len(piece[2]) > size:
                    piece, rest = cut(piece, size)
                    pool.append(rest)
                size -= len(piece[2])
                window.append(piece)
            yield window


def cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    """The first ``size`` ids of a piece, and the rest."""
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:size], total), (doc_id, start + size, ids[size:], total)


def packer(tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder, pool, waiting = chunk_encoder(tokenizer_path), [], 0
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids, first = encoder.encode(batch.column("text"))
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                piece = (doc_id, 0, np.append(ids[first[i] : first[i + 1]], np.int32(end_id)), int(first[i + 1] - first[i]) + 1)
                while len(piece[2]) >= capacity:
                    head, piece = cut(piece, capacity)
                    yield [head]
                if len(piece[2]):
                    pool.append(piece)
                    waiting += len(piece[2])
            if waiting >= POOL_TOKENS:
                yield from windows(pool, capacity, POOL_TOKENS // 4)
                waiting = sum(len(piece[2]) for piece in pool)
        yield from windows(pool, capacity, 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = [pa.array(column, pa.int64()) for column in list(zip(*rows, strict=True))[:7]]
            if with_ids:
                names.append("ids")
                columns.append(pa.array([row[7] for row in rows], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(columns, names)

        for window in sequences(batches):
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence_id, offset, ids if with_ids else None))
                offset += len(ids)
            held += offset
            sequence_id += 1
            if held > POOL_TOKENS:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return pack


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by ``end_id``; a null or empty
    text is that id alone.  Every row counts as a document of its own, also
    where ids repeat or are null.  The result has a row per piece: its document,
    the place of its first id there, its length and the CRC-32 of its ids, the
    document's number of ids, the sequence it lies in and its place there.
    ``with_ids`` adds the ids themselves.  Other columns are ignored; an empty
    table gives an empty result.  Sequence ids are unique but not gapless.
    """
    schema = SCHEMA + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(packer(tokenizer_path, capacity, end_id, with_ids), schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents", "doc_id", "text"), tokenizer_file())
