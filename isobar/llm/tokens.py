"""Token ids of whole Arrow batches, each distinct chunk of text encoded once.

The word-level tokenizer drops white space and never joins text across it, so
the ids of a text are the ids of its chunks between white space, one after the
other.  Chunks repeat a lot, so a batch is split and dictionary-encoded first and only chunks that
the worker has not met lately go through the tokenizer.
"""

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHED = 400_000
MAX_CACHED_CHARS = 64

#: Latin letters that lower-casing and normalisation treat one by one, and ASCII.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: The tokenizer's own split pattern, for plain text.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ChunkEncoder:
    """Encodes lists of texts with a tokenizer whose ids do not cross white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x21, 0x100)}
        # ids as the bytes of 32-bit integers, a quarter of the memory that lists take
        self.chunks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = array("i", [t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.letters))]).tobytes()
            if len(part) <= MAX_CACHED_CHARS:
                self.parts[part] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        if "<|" not in chunk and _PLAIN.fullmatch(chunk):
            return b"".join(map(self._part, _PARTS.findall(chunk.lower())))
        return array("i", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, joined, and the offsets of each text's ids; a null text has none."""
        if len(self.chunks) > MAX_CACHED:
            self.chunks = {}
        if len(self.parts) > MAX_CACHED:
            self.parts = {}
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        chunk_of = split.flatten().dictionary_encode()
        known = self.chunks
        ids = []
        for chunk in chunk_of.dictionary.to_pylist():
            found = known.get(chunk)
            if found is None:
                found = self._chunk(chunk)
                if len(chunk) <= MAX_CACHED_CHARS:
                    known[chunk] = found
            ids.append(found)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        joined = np.frombuffer(b"".join(ids), dtype=np.int32)
        chunks = chunk_of.indices.to_numpy()
        counts = sizes[chunks]
        ends = np.cumsum(counts)
        places = np.repeat(begins[chunks] - (ends - counts), counts)
        places += np.arange(len(places))
        first = np.asarray(split.offsets) - split.offsets[0].as_py()
        return joined[places], np.concatenate([[0], ends])[first]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return ChunkEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
