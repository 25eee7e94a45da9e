"""Tables written in numbered batches, made visible by one commit log.

A batch's rows go to the folder ``batch=<id>`` of each of its tables; the
batch becomes visible only when its id is appended to the commit log, as the
last write.  Batches run one after another, so every batch up to the largest
committed id is complete.  A stop before the commit leaves rows that no
reader sees and that the next run, taking the same id, replaces.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.session import path_exists


class BatchLedger:
    """A folder of tables sharing one commit log.

    A table either adds up over its batches (:meth:`read`) or is written
    whole by each batch (:meth:`newest`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self, before: int = None):
        """The largest committed batch id (below ``before`` if given), or None."""
        if not path_exists(self.spark, f"{self.path}/_commits"):
            return None
        log = self.spark.read.schema("batch bigint").parquet(f"{self.path}/_commits")
        if before is not None:
            log = log.where(F.col("batch") < before)
        return log.agg(F.max("batch")).first()[0]

    def next_batch(self) -> int:
        """One more than the largest committed batch id."""
        last = self.last()
        return 0 if last is None else last + 1

    def write(self, table: str, rows: DataFrame, batch: int) -> DataFrame:
        """Write (or rewrite) ``rows`` as batch ``batch`` of ``table``;
        returns the rows as written."""
        folder = f"{self.path}/{table}/batch={int(batch)}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def commit(self, batch: int) -> None:
        """Make batch ``batch`` visible in every table."""
        row = self.spark.range(batch, batch + 1, 1, 1).withColumnRenamed("id", "batch")
        row.write.mode("append").parquet(f"{self.path}/_commits")

    def read(self, table: str, through: int = None):
        """Rows of all batches of ``table`` with their ``batch``, up to the
        last committed one or ``through``; None without any."""
        last = self.last() if through is None else through
        if last is None or not path_exists(self.spark, f"{self.path}/{table}"):
            return None
        return self.spark.read.parquet(f"{self.path}/{table}").where(F.col("batch") <= last)

    def newest(self, table: str, before: int = None):
        """Rows of the last committed batch (below ``before`` if given); None without any."""
        last = self.last(before)
        return None if last is None else self.spark.read.parquet(f"{self.path}/{table}/batch={last}")

    def upsert(self, table: str, updates: DataFrame, keys: list, batch: int, replaced: DataFrame = None) -> None:
        """Write the previous batch's table with ``updates`` in place of the
        rows whose keys are in ``replaced`` (by default those of ``updates``)."""
        merged, previous = updates, self.newest(table, before=batch)
        if previous is not None and replaced is None:
            # The updates are used once: a second use would compute them again, for a stream with all its state.
            both = previous.withColumn("_updated", F.lit(False)).unionByName(updates.withColumn("_updated", F.lit(True)))
            any_updated = F.max("_updated").over(Window.partitionBy(*keys))
            merged = both.withColumn("_any_updated", any_updated).where("_updated = _any_updated").drop("_updated", "_any_updated")
        elif previous is not None:
            gone = replaced.select(*(F.col(k).alias(f"gone_{k}") for k in keys))
            same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"gone_{k}")) for k in keys))
            merged = previous.join(gone, same, "left_anti").unionByName(updates)
        self.write(table, merged, batch)
