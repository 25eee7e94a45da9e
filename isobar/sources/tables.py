"""Readers of the landed tables, one Parquet dataset per table in a folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``{source_dir}/{name}.parquet``; filters and projections applied
    later are pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed readings: the 21 weather fields, then source_file, line_no and
    received_at."""
    return read_table(spark, source_dir, "observations")


def read_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station list, one row per listing, with ``listed_at``."""
    return read_table(spark, source_dir, "locations")


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw delivered weather files, one row per text line."""
    return read_table(spark, source_dir, "feed_lines")


def read_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """What-if inputs for the evapotranspiration model."""
    return read_table(spark, source_dir, "scenarios")
