"""A Merkle manifest of a dataset, which proves and checks single rows.

Every row is a leaf.  The rows of a group, such as a source, are put in order and
every 16 neighbours are hashed into a parent, level by level up to the group's root;
the groups' roots are joined likewise into the dataset's.  Whoever holds the
root can check one row with nothing but the hashes beside its way up.

A parent keeps a copy of its hash state from before each child.  Checking what a
changed child does to the root resumes the state at its place and hashes only the
child and its right siblings.

A tree of any size is built by many tasks: each takes a block of 4096 neighbours,
three levels high, and the blocks' tops are the leaves of the next round.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import stored

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS
DIGEST = 64

NODES = "tree string, place long, size long, digest string"
WAY = "way array<struct<children:string,slot:int>>"
PATHS = f"tree string, place long, top string, {WAY}"
PROOFS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_hash(*values: Column) -> Column:
    """The SHA-256 of some values, as hexadecimal text.

    Each value is written as its size in bytes, a colon and its text, a null as a
    dash, so different rows never give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A node's digest, its children's, and the hash state from before each child."""

    def __init__(self, children: bytes):
        self.children = children
        self.before = []
        state = hashlib.sha256()
        for at in range(0, len(children), DIGEST):
            self.before.append(state.copy())
            state.update(children[at : at + DIGEST])
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(child)
        state.update(self.children[DIGEST * (slot + 1) :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: DIGEST * slot] + self.children[DIGEST * (slot + 1) :]


def levels(digests: list[bytes], alone: bool) -> list[list[Parent]]:
    """The parents over neighbouring nodes, level by level: up to one node if they are a whole tree, else ``LEVELS``."""
    found: list[list[Parent]] = []
    while len(digests) > 1 if alone else len(found) < LEVELS:
        found.append([Parent(b"".join(digests[i : i + FANOUT])) for i in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in found[-1]]
    return found


@dataclass
class Block:
    """The part of a tree over neighbouring nodes of one level, and the way from its top to the root."""

    nodes: pa.Table
    way: list[tuple[Parent, int]]

    def __post_init__(self):
        self.nodes = self.nodes.sort_by("place")
        digests = [digest.encode() for digest in self.nodes.column("digest").to_pylist()]
        self.levels = levels(digests, self.nodes.column("size")[0].as_py() <= BLOCK)

    def way_from(self, node: int) -> list[tuple[Parent, int]]:
        """The parents over the block's ``node``, each with the slot that the way takes, up to the root."""
        own = []
        for parents in self.levels:
            node, slot = divmod(node, FANOUT)
            own.append((parents[node], slot))
        return own + self.way


def top_of_block(key: tuple, nodes: pa.Table) -> pa.Table:
    block = Block(nodes, [])
    size = nodes.column("size")[0].as_py()
    top = block.levels[-1][0].digest.decode() if block.levels else nodes.column("digest")[0].as_py()
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [top]})


def block_with_way(nodes: pa.Table, paths: pa.Table) -> Block:
    return Block(nodes, [(Parent(step["children"].encode()), step["slot"]) for step in paths.column("way")[0].as_py()])


def ways_of_block(nodes: pa.Table, paths: pa.Table) -> pa.Table:
    block = block_with_way(nodes, paths)
    ways = [[{"children": parent.children.decode(), "slot": slot} for parent, slot in block.way_from(i)] for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("children", pa.string()), ("slot", pa.int32())]))
    columns = [block.nodes.column("tree"), block.nodes.column("place"), pa.array(paths.column("top").to_pylist() * len(nodes)), pa.array(ways, kind)]
    return pa.Table.from_arrays(columns, ["tree", "place", "top", "way"])


def proofs_of_block(nodes: pa.Table, paths: pa.Table) -> pa.Table:
    block = block_with_way(nodes, paths)
    proofs, folded = [], []
    for i, current in enumerate(block.nodes.column("received").to_pylist()):
        way, current = block.way_from(i), current.encode()
        proofs.append(hashlib.sha256(b"".join(parent.siblings(slot) for parent, slot in way)).hexdigest())
        for parent, slot in way:
            current = parent.replaced(slot, current)
        folded.append(current.decode())
    leaves, top = block.nodes.column("digest"), paths.column("top")[0].as_py()
    root = way[-1][0].digest.decode() if way else top
    columns = [block.nodes.column("id"), leaves, *(pa.array(c) for c in ([top] * len(nodes), [root] * len(nodes), proofs, folded))]
    return pa.Table.from_arrays(columns, ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, by ``order``, and the tree's ``size``.

    Rows are dealt out in ranges of the order, so many tasks number a large tree.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")  # a row for each task that holds some of the tree
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ranged.join(counts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each round of blocks, and at last the trees' roots."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("place > 0").isEmpty():
        rounds.append(stored(in_blocks(rounds[-1].select("tree", "place", "size", "digest")).applyInArrow(top_of_block, NODES), "manifest"))
    return rounds


def descend(rounds: list[DataFrame], ways: DataFrame, last=ways_of_block, schema: str = PATHS) -> DataFrame:
    """Follow the ways from the trees' roots upwards down to the first nodes, and give theirs to ``last``."""
    for i in range(len(rounds) - 2, -1, -1):
        pairs = in_blocks(rounds[i]).cogroup(ways.groupBy("tree", "place"))
        ways = pairs.applyInArrow(ways_of_block, PATHS) if i else pairs.applyInArrow(last, schema)
    return ways


def checked_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest over ``rows`` and check the hashes that were received for them.

    ``rows`` has an id, a ``group`` (text), the ``leaf`` that :func:`row_hash` gives
    for the original row, and ``received``, the hash of the row to check.  The
    result has a row for each: its leaf, the roots of its group and of the
    dataset, a digest of the proof (the siblings on its way up, from left to right,
    level by level), the root folded from the received hash and these siblings,
    and whether it is the dataset's.

    Rows ascend by id, nulls first, and groups by the bytes of their name, the
    null one first; rows that share an id are ordered by their leaves.  A row
    alone in its group is the group's root.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = stored(rows.select("id", tree.alias("tree"), F.col("leaf").alias("digest"), "received"), "leaves")
    groups = climb(stored(numbered(leaves, "id", "digest", "received"), "manifest"))
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    dataset = climb(stored(numbered(tops, "name"), "manifest"))
    above_root = dataset[-1].select("tree", "place", F.lit("").alias("top"), F.array().cast(WAY.split(" ", 1)[1]).alias("way"))
    above_groups = descend(dataset, above_root).join(dataset[0].select("place", "name", "digest"), "place")
    above_groups = stored(above_groups.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "way"), "manifest")
    return descend(groups, above_groups, proofs_of_block, PROOFS).withColumn("verified", F.col("folded_root") == F.col("root"))
