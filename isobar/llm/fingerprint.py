"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

Every node's hash is made of its children's, so two texts are equal if their
roots are, and where they differ the differing branches lead to the edit.
Sections end at paragraphs that their own hash picks out, which keeps the other
sections as they are when a paragraph is added or removed.

A fingerprint is the tree itself: the whole hash of the root, and the beginnings of the
hashes of all other nodes.  The share of nodes that two trees have in common tells how alike
their texts are.  Splitting drops no character, so only equal texts have equal roots.

All of it is column expressions; no Python runs on the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 4
DIGITS = 8


def paragraphs(text: Column) -> Column:
    """A text's paragraphs, in order, each an array of its sentences' hashes; lines make paragraphs."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(lines, lambda line: F.transform(F.split(line, "(?<=[.!?] )", -1), lambda sentence: F.sha2(sentence, 256)))


def node(children: Column) -> Column:
    """The hash of a node over the hashes of its children."""
    return F.sha2(F.concat_ws(",", children), 256)


def sections(paragraph_hashes: Column) -> Column:
    """The paragraphs' hashes grouped by section: an array of arrays.

    A paragraph whose hash starts with a digit below 4 of 16 ends its section, so
    a section has ``SECTION_PARAGRAPHS`` of them on average.
    """
    joined = F.concat_ws(",", F.transform(paragraph_hashes, lambda h: F.when(F.substring(h, 1, 1) < hex(16 // SECTION_PARAGRAPHS)[2:], F.concat(h, F.lit(";"))).otherwise(h)))
    return F.transform(F.split(F.regexp_replace(F.regexp_replace(joined, ";,", ";"), ";$", ""), ";"), lambda s: F.split(s, ","))


def fingerprint(text: Column) -> Column:
    """The tree of a whole text: its levels from the root down, separated by points; a null text counts as empty."""

    def levels(sentences: Column) -> Column:
        lower = F.transform(sentences, node)
        upper = F.transform(sections(lower), node)
        short = [F.array_join(F.transform(hashes, lambda h: F.substring(h, 1, DIGITS)), "") for hashes in (upper, lower, F.flatten(sentences))]
        return F.concat_ws(".", node(upper), *short)

    # a transform over one element, so that each level is computed once
    return F.transform(F.array(paragraphs(text)), levels)[0]


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints' texts have in common, from 0 to 1: the share of common nodes among those of both trees.

    Only equal texts have 1, since the root is a node too.
    """
    nodes = [F.array_distinct(F.regexp_extract_all(x, F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0))) for x in (F.substring_index(a, ".", -3), F.substring_index(b, ".", -3))]
    both = F.size(F.array_union(*nodes)) + 1
    return F.when(F.substring_index(a, ".", 1) == F.substring_index(b, ".", 1), 1.0).otherwise(F.size(F.array_intersect(*nodes)) / both)


def changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Locate the edits between two states of documents (doc_id, text).

    The result has a row for each paragraph that is ``added``, ``deleted`` or
    ``moved``, with its place, from 0, among the paragraphs of the later text, or of the
    earlier one if it was deleted.  A paragraph has moved if those that both texts
    have stand in another order there.  Only documents whose roots differ are
    opened.  Documents that only one state has are left out.
    """

    def trees(documents: DataFrame, name: str) -> DataFrame:
        return documents.select("doc_id", F.transform(paragraphs(F.col("text")), node).alias(name))

    both = trees(after, "new").join(trees(before, "old"), "doc_id").where(node(F.col("new")) != node(F.col("old")))

    def places(hashes: str, wanted) -> Column:
        """The hashes that are ``wanted``, with their places."""
        return F.filter(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))), lambda p: wanted(p["hash"]))

    added = places("new", lambda h: ~F.array_contains("old", h))
    deleted = places("old", lambda h: ~F.array_contains("new", h))
    common = places("new", lambda h: F.array_contains("old", h))
    kept = F.filter("old", lambda h: F.array_contains("new", h))
    moved = F.filter(F.zip_with(common, kept, lambda p, h: F.struct(p["place"].alias("place"), (p["hash"] != h).alias("other"))), lambda p: p["other"])

    def named(edit: str, found: Column) -> Column:
        return F.transform(found, lambda p: F.struct(F.lit(edit).alias("edit"), p["place"].alias("paragraph")))

    edits = F.concat(named("added", added), named("deleted", deleted), named("moved", moved))
    return both.select("doc_id", F.explode(edits).alias("found")).select("doc_id", "found.*")
