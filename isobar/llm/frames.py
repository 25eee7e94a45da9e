"""Small helpers that the text operators share."""

from pyspark.sql import DataFrame, SparkSession

from isobar.sinks import stored

__all__ = ["read_table", "stored"]


def read_table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a stored table."""
    table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return table.select(*columns) if columns else table
