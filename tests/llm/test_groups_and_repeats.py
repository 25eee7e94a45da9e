"""Near duplicates and repeated passages against brute-force versions."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm import repeats
from isobar.llm.automaton import SuffixAutomaton
from isobar.llm.repeats import without_repeats
from isobar.llm.similar import similar_documents
from isobar.operators.components import connected_components

SCHEMA = "doc_id long, text string, spans string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    # made-up text: near copies, a chain of ever more changed copies, exact copies and odd rows
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    made = []
    for base in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 200, 700]))]
        for _ in range(6):
            made.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 90)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    passage = " ".join(vocabulary[:55])
    made += [f"one {passage} two", f"three\n{passage}  four", passage, passage, None, "", " \n", "Only", "only", "two words", "same " * 300]
    rng.shuffle(made)
    return [(3 * i, text, "x") for i, text in enumerate(made)] + [(None, passage, None)]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, rows, size, percent):
    sets = {}
    for doc_id, text, _ in rows:
        found = words((text or "").lower())
        sets[doc_id] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    for a in sorted(group):
        for b in sorted(group):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    result = similar_documents(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: r.component_id for r in result if r.doc_id is not None} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in result)


def test_automaton_matches_substrings():
    rng = random.Random(1)
    automaton, seen = SuffixAutomaton(), set()
    for _ in range(200):
        text = [rng.randrange(3) for _ in range(rng.randrange(1, 40))]
        assert automaton.repeated(text, 5) == [i for i in range(5, len(text) + 1) if tuple(text[i - 5 : i]) in seen]
        automaton.add(text)
        seen |= {tuple(text[i : i + 5]) for i in range(len(text) - 4)}


def test_repeats_equal_brute_force(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(rows[:-1]):
        found = words(text)
        windows = [tuple(found[i : i + 50]) for i in range(len(found) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(word for i, word in enumerate(found) if i not in gone)
        expected[doc_id] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest(), "x")
    result = without_repeats(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_words", "n_removed", "kept_sha256", "other.spans").collect()
    assert len(result) == len(rows)
    assert {r.doc_id: tuple(r[1:]) for r in result if r.doc_id is not None} == expected
    assert [r.n_removed for r in result if r.doc_id is None] == [0]


def shared_passage_parts(documents, order):
    """Parts of many documents that share one passage, each with words of its own around it."""
    passage = np.arange(60)
    for first in range(0, documents, 1000):
        ids = [i for i in range(documents)[::order]][first : first + 1000]
        words = [np.concatenate([1000 + 100 * i + np.arange(38), passage, 1050 + 100 * i + np.arange(38)]).astype(np.int32) for i in ids]
        columns = [pa.array([1] * len(ids)), pa.array(ids), pa.array(ids), pa.array(ids, pa.int32()), pa.array([0] * len(ids), pa.int32()), pa.array(words, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["shard", *repeats.KEY, "start", "words"])


def test_memory_does_not_grow_with_the_documents_that_share_a_passage():
    peaks = []
    for documents in (2000, 8000):
        marked = pa.Table.from_batches(repeats.later_batches(50)(shared_passage_parts(documents, -1))).sort_by("doc_id")
        tracemalloc.start()
        found = sum(len(batch) for batch in repeats.repeat_batches(50)(iter(marked.to_batches(1000))))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert found == documents - 1
    assert peaks[1] < peaks[0] + 5_000_000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == without_repeats(empty).count() == 0
    assert connected_components(empty.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))).count() == 0
