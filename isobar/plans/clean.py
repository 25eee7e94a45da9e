"""The clean weather table: typed readings with calendar parts and station
attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.dates import add_calendar_parts, parse_date
from isobar.operators.locations import attach_locations
from isobar.schemas import CALENDAR_COLUMNS, CLEAN_COLUMNS, LOCATION_COLUMNS, WEATHER_COLUMNS
from isobar.session import run_dir
from isobar.sinks import write_parquet
from isobar.sources.tables import read_locations, read_observations


def clean_rows(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of the clean table, as a lazy plan.

    The 21 weather fields with ``date`` read strictly as ``M/d/yyyy`` (NULL
    otherwise), its calendar year, month, ISO week and day, then the
    attributes of every listing of the station (left join: unlisted stations
    keep NULLs, an id listed n times gives n rows).  Nothing is dropped or
    deduplicated.
    """
    weather = observations.select(*WEATHER_COLUMNS).withColumn("date", parse_date("date"))
    dated = add_calendar_parts(weather)
    return attach_locations(dated, locations).select(*CLEAN_COLUMNS)


def run_clean(observations: DataFrame, locations: DataFrame, out: str, partition_by=None) -> None:
    """Write the clean table as Parquet, replacing earlier output."""
    write_parquet(clean_rows(observations, locations), out, partition_by)


def clean_weather_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the clean table; returns the written table."""
    out = run_dir(spark, "clean_weather_table")
    run_clean(read_observations(spark, source_dir), read_locations(spark, source_dir), out)
    return spark.read.parquet(out)


def clean_rows_as_listed(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """The clean rows, each under the station listing valid on its day, so a rename changes no older reading.

    The valid listing is the latest of that day or before; readings without one,
    or without a date, have null attributes.  A station's few listings are gathered in
    an array first, so every reading stays one row and a busy station's can be split.
    """
    listing = F.struct("listed_at", *LOCATION_COLUMNS)
    listings = locations.groupBy("location_id").agg(F.array_sort(F.collect_set(listing)).alias("listings"))
    weather = add_calendar_parts(observations.select(*WEATHER_COLUMNS).withColumn("date", parse_date("date")))
    valid = F.filter("listings", lambda row: F.to_date(row["listed_at"]) <= F.col("date"))
    found = weather.join(listings, "location_id", "left").withColumn("listing", F.try_element_at(valid, F.lit(-1)))
    attributes = [F.col(f"listing.{name}").alias(name) for name in (*LOCATION_COLUMNS, "listed_at")]
    return found.select(*WEATHER_COLUMNS, *CALENDAR_COLUMNS, *attributes)


def clean_weather_table_as_listed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the clean table with the listings of their time; returns the written table."""
    out = run_dir(spark, "clean_weather_table_as_listed")
    write_parquet(clean_rows_as_listed(read_observations(spark, source_dir), read_locations(spark, source_dir)), out)
    return spark.read.parquet(out)


def clean_partition_sizes(clean: DataFrame) -> DataFrame:
    """Rows per ``(year, month)`` partition, the undated rows in one NULL
    partition."""
    return clean.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def clean_weather_by_month_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean table partitioned by year and month, so monthly jobs
    read only their months; report each written partition's size.

    A rerun replaces only the partitions it writes.  The sizes are counted
    from the written table, where a filter on year and month prunes files.
    """
    out = run_dir(spark, "clean_weather_by_month_partitions")
    run_clean(read_observations(spark, source_dir), read_locations(spark, source_dir), out, ["year", "month"])
    return clean_partition_sizes(spark.read.parquet(out))
