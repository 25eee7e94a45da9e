"""Connected components of a graph that only exists as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.sinks import stored


def tangled(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or one that has a smaller one itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    ends = ends.unionAll(edges.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return not nodes.where("below > 1 or below = 1 and above = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with.

    The result has a row (node, component) for every node with a neighbour.
    Each round links all larger neighbours of a node to its smallest one, then
    all smaller neighbours, which at least halves long chains; it ends when
    every node hangs on its component's smallest.  Each round's edges are written to
    the shared folder.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    while tangled(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.withColumnRenamed("least", "b"))
        edges = stored(small.where("a > b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
