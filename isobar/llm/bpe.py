"""Encoding with a byte-level BPE vocabulary, and decoding.

Merging pairs one after the other takes long on long pieces of text.  This
encoder reads each piece once.  Every prefix of a piece has one encoding, so it
has one last token.  That is the longest token ending the prefix that can follow
the last token of what stands before it; two tokens can stand side by side if
merging their joined bytes gives back the same two.  A suffix automaton
over the vocabulary names the tokens that end at each place, and the last tokens,
followed backwards, are the piece's ids.

A text is first cut into words with their leading space, numbers, punctuation and
white space, as byte-level vocabularies expect.  Pieces repeat a lot, so a worker
keeps the ids of those it met lately.
"""

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.automaton import SuffixAutomaton
from isobar.llm.frames import read_table
from isobar.llm.tokens import byte_letters, tokenizer_file
from isobar.llm.words import text_slices

MAX_CACHED = 600_000
MAX_CACHED_CHARS = 64

#: All white space, as ranges for a regular expression.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def characters(kind: str, last: int) -> str:
    """The characters up to ``last`` of a general category, L or N, as ranges for a regular expression.

    Libraries follow different Unicode versions.  Characters that Python does not
    know yet count if the tokenizers library keeps them together with others of their kind.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    found = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, range(last + 1))))
    codes = np.array([ord(c) for c in found if unicodedata.category(c) != "Cn" or len(cut({"L": "a", "N": "1"}[kind] + c)) == 1])
    breaks = np.flatnonzero(np.diff(codes) > 1)
    begins, ends = codes[np.append(0, breaks + 1)], codes[np.append(breaks, len(codes) - 1)]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(begins.tolist(), ends.tolist(), strict=True))


@lru_cache
def piece_pattern(last: int) -> re.Pattern:
    """For texts of characters up to ``last``: English contractions, then runs of letters, numbers or other signs with a space before them, then white space."""
    letters, numbers, space = characters("L", last), characters("N", last), SPACE
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+")


def pieces_of(text: str) -> list[str]:
    """Cut a text into the pieces that are encoded one by one."""
    # the many ranges beyond the basic plane slow the search down, and few texts need them
    basic = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return piece_pattern(0xFFFF if basic else sys.maxunicode).findall(text)


class Pieces(dict):
    """The ids of pieces met lately, as the bytes of 32-bit integers; missing ones are encoded."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), "<i4").tobytes()
        if len(piece) <= MAX_CACHED_CHARS:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[piece] = ids
        return ids


def read_tokens(path: str) -> tuple[dict, dict[int, bytes]]:
    """A tokenizer file's content, and the bytes of every token that is not special."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {token["id"] for token in stored["added_tokens"]}
    return stored, {i: bytes(map(byte_of.__getitem__, token)) for token, i in stored["model"]["vocab"].items() if i not in special}


class ByteVocabulary:
    """A byte-level BPE vocabulary from a tokenizer file, for encoding."""

    def __init__(self, path: str):
        stored, self.token_bytes = read_tokens(path)
        ids = stored["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.formed: dict[int, int] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = ids[left + right]
            self.ranks[ids[left], ids[right]] = rank
            if token not in self.parts:
                self.parts[token], self.formed[token] = (ids[left], ids[right]), rank
        self._index(set(self.token_bytes))
        self.pieces = Pieces(self.encode_piece)
        self.fits = lru_cache(maxsize=MAX_CACHED)(self._fits)

    def _index(self, tokens: set[int]) -> None:
        """File every token under the automaton's state for its bytes."""
        self.automaton = SuffixAutomaton()
        for token in tokens:
            self.automaton.add(self.token_bytes[token])
        ends: dict[int, list[tuple[int, int]]] = {}
        for token in tokens:
            state = 0
            for byte in self.token_bytes[token]:
                state = self.automaton.next[state][byte]
            ends.setdefault(state, []).append((len(self.token_bytes[token]), token))
        # every state gets the tokens that end its longest run, the longest first
        self.endings: list[tuple[tuple[int, int], ...]] = [()] * len(self.automaton.link)
        for state in sorted(range(1, len(self.endings)), key=self.automaton.length.__getitem__):
            shorter = self.endings[self.automaton.link[state]]
            self.endings[state] = (*sorted(ends[state], reverse=True), *shorter) if state in ends else shorter

    def _spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` while it is merged, each with the rank of the merge that ends it."""
        spine, until = [(token, float("inf"))], 0
        while token in self.parts:
            until, token = self.formed[token], self.parts[token][side]
            spine.append((token, until))
        return spine

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of ``left`` with the beginning of ``right``.

        Of two equal pairs that overlap, the first is merged.
        """
        for a, a_until in self._spine(left, 1):
            for b, b_until in self._spine(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        following, link, longest, endings, fits = self.automaton.next, self.automaton.link, self.automaton.length, self.endings, self.fits
        last, begins = [-1] * (len(piece) + 1), [0] * (len(piece) + 1)
        state = matched = 0
        for end, byte in enumerate(piece, 1):
            while byte not in following[state]:
                state = link[state]
                matched = longest[state]
            state = following[state][byte]
            matched += 1
            for length, token in endings[state]:
                if length <= matched and (length == end or fits(last[end - length], token)):
                    last[end], begins[end] = token, end - length
                    break
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end = begins[end]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the bytes of 32-bit integers; special tokens in it keep their own."""
        ids = self.pieces.__getitem__
        parts, at = [], 0
        for found in self._special.finditer(text):
            parts += [*map(ids, pieces_of(text[at : found.start()])), np.array(self.special[found[0]], "<i4").tobytes()]
            at = found.end()
        parts += map(ids, pieces_of(text[at:]))
        return b"".join(parts)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> ByteVocabulary:
    """The worker's vocabulary of a file, kept between tasks."""
    return ByteVocabulary(path)


@lru_cache(maxsize=1)
def all_token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token, special ones included: all that decoding needs."""
    stored, tokens = read_tokens(path)
    return tokens | {token["id"]: token["content"].encode() for token in stored["added_tokens"]}


def encode_array(texts: pa.Array, path: str) -> pa.Array:
    encoder, chunks = vocabulary(path), []
    for begin, end in text_slices(texts):
        ids = [encoder.encode(t or "") for t in texts.slice(begin, end - begin).to_pylist()]
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
        chunks.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
    return pa.concat_arrays(chunks) if chunks else pa.array([], pa.list_(pa.int32()))


def decode_array(ids: pa.Array, path: str) -> pa.Array:
    token = all_token_bytes(path).__getitem__
    texts = (b"".join(map(token, row.values.to_numpy().tolist() if row.is_valid else ())) for row in ids)
    return pa.array((text.decode("utf-8", "replace") for text in texts), pa.string())


def encode_text(text: Column | str, path: str) -> Column:
    """The token ids of a whole text by the byte-level tokenizer file at ``path``, without added tokens; null and empty texts have none."""

    def encode(texts: pa.Array) -> pa.Array:
        return encode_array(texts, path)

    # a deterministic function would run again for every use of its ids
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The text that token ids stand for, special tokens included; null gives an empty text.

    Bytes that are no UTF-8 become replacement characters.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return decode_array(ids, path)

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column | str, path: str) -> Column:
    """A struct of a text's ``ids`` and the text ``decoded`` from them, without sending the ids to a second worker."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_array(texts, path)
        return pa.StructArray.from_arrays([ids, decode_array(ids, path)], ["ids", "decoded"])

    return F.arrow_udf(encode_and_decode, "ids array<int>, decoded string").asNondeterministic()(text)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored document encoded and decoded again: its number of ids and digests of the ids and of the decoded text."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = read_table(spark, sf_dir, "documents", "doc_id", "text").select("doc_id", round_trip("text", path).alias("found"))
    return encoded.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
