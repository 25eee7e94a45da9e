"""Each document together with the one after it, in descending order of doc_id.

Documents are dealt out in ranges of ids, so neighbours meet in one shuffle and no
task sees them all; the last document is followed by the first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 1000
MAX_RANGES = 50_000
QUANTILES = 200


def id_range(documents: DataFrame) -> Column:
    """The number of the range that a doc_id lies in; ranges ascend and hold about equally many rows."""
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    count, bounds = documents.agg(F.count("*"), F.percentile_approx("doc_id", steps, 10_000)).first()
    bounds = sorted(set(bounds or [0]))
    parts = max(1, min(count // RANGE_ROWS, MAX_RANGES) // len(bounds))
    edges = F.array(*(F.lit(bound).cast("long") for bound in bounds))
    doc_id = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    place = F.greatest(F.size(F.filter(edges, lambda edge: edge <= doc_id)), F.lit(1))
    low, high = F.element_at(edges, place), F.element_at(edges, F.least(place + 1, F.lit(len(bounds))))
    within = F.floor((doc_id - low) / F.greatest(high - low, F.lit(1)) * parts)
    return place * parts + F.greatest(F.least(within, F.lit(parts - 1)), F.lit(0))


def with_next(documents: DataFrame, **derived: Column) -> DataFrame:
    """Adds to documents (doc_id, text) the columns ``derived`` from each, and the struct ``next`` with the next one's text and derived columns.

    Null ids come last, and rows that share an id are ordered by text.
    """
    names = ["text", *derived]
    ranged = documents.withColumn("range", id_range(documents.select("doc_id")))
    window = Window.partitionBy("range").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    following = ranged.withColumns(derived).withColumn("next", F.lead(F.struct(*names)).over(window))
    # a range's last document is followed by the first of the next range that has any
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head_id"))
    lower = Window.orderBy(F.col("range").desc())  # at most MAX_RANGES rows
    first = heads.agg(F.max("range").alias("first_range"))
    pairs = heads.select("range", F.lead("range").over(lower).alias("head_range")).crossJoin(F.broadcast(first))
    pairs = pairs.select("range", F.coalesce("head_range", "first_range").alias("head_range"))
    head_rows = ranged.join(F.broadcast(heads), "range").where(F.col("doc_id").eqNullSafe(F.col("head_id")))
    head_rows = head_rows.groupBy(F.col("range").alias("head_range")).agg(F.min("text").alias("text")).withColumns(derived)
    heads = pairs.join(head_rows, "head_range").select("range", F.struct(*names).alias("head"))
    return following.join(heads, "range", "left").select("doc_id", *names, F.coalesce("next", "head").alias("next"))
