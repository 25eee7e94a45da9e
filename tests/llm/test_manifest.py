"""The Merkle manifest against one built and folded in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from isobar.llm import manifest

SCHEMA = "id long, group string, value string, proof string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way(levels, place):
    """The siblings before and after a node and its parents."""
    for level in levels[:-1]:
        run = place // 16 * 16
        yield level[run:place], level[place + 1 : run + 16]
        place //= 16


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.fixture(scope="module", params=[0, 1, 17, 4300])
def rows(request):
    # one group holds nearly all rows; ids repeat, are null, and texts are odd
    values = [None, "", "é", "same", "x" * 100_000]
    made = [(i, "large", f"value {i}", "x") for i in range(request.param)]
    if request.param:
        made += [(i % 30, None if i % 3 else "gröup", values[i % 5], None) for i in range(40)] + [(None, "alone", "same", "x")]
    return made


def test_every_proof_equals_plain_python(spark, rows):
    groups = {}
    for i, group, value, _ in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, digest(written(i), written(value)), i))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for *_, leaf, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    dataset = tree([trees[name][-1][0] for name in names])
    expected = []
    for place, name in enumerate(names):
        for k, (_, _, leaf, i) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            siblings = [*way(trees[name], k), *way(dataset, place)]
            folded = digest("changed") if i == 7 else leaf
            for before, after in siblings:
                folded = digest(*before, folded, *after)
            proof = digest(*(part for pair in siblings for side in pair for part in side))
            expected.append((i, leaf, trees[name][-1][0], dataset[-1][0], proof, folded, i != 7))
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_hash(F.col("id"), F.col("value")))
    frame = frame.withColumn("received", F.when(F.col("id") == 7, digest("changed")).otherwise(F.col("leaf")))
    found = [tuple(row) for row in manifest.checked_rows(frame).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
