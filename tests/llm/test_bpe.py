"""Byte-level encoding against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F

from isobar.llm import bpe
from isobar.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, ids string"
PARTS = ["a", "aa", "ab", " ", "  ", "\n", "\t", "\x1c", " ", "é", "中文", "😀", "𝟘", "ª²", "!", "--", "_", "12", "'s", "'re", "'S", "the", "ing", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    made += ["".join(chr(rng.choice([rng.randrange(0x250), rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])) for _ in range(30)) for _ in range(3000)]
    return [*made, None, "", "same", "same", "word " * 50_000, "aab" * 50_000]


def test_ids_and_texts_equal_the_library(spark, library, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    encoded = rows.select("doc_id", bpe.encode_text("text", path).alias("ids")).select("*", bpe.decode_ids("ids", path).alias("text"))
    found = {row.doc_id: (row.ids, row.text) for row in encoded.collect()}
    assert found == {row.doc_id: (row.found.ids, row.found.decoded) for row in rows.select("doc_id", bpe.round_trip("text", path).alias("found")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_empty_tables_and_broken_ids(spark, library):
    path = tokenizer_file("byte_bpe_50k.json")
    assert spark.createDataFrame([], SCHEMA).select(bpe.encode_text("text", path)).count() == 0
    half = library.encode("😀", add_special_tokens=False).ids[:1]
    row = spark.range(1).select(bpe.decode_ids(F.array(*map(F.lit, half)), path).alias("a"), bpe.decode_ids(F.lit(None).cast("array<int>"), path).alias("b")).first()
    assert tuple(row) == (library.decode(half), "")
    assert os.path.isfile(path)
