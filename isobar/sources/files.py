"""Readers of delivered files: weather CSV, location CSV, raw text lines and
the monthly key/value text written by :mod:`isobar.sinks`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.numbers import parse_integer
from isobar.functions.text import trim_control
from isobar.schemas import WEATHER_SCHEMA


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read weather CSV files by position into the 21 typed columns.

    The header line is skipped but its names are not used: the fixed schema
    binds fields by position.  Bad or missing fields become NULL and the row
    stays (Spark's permissive CSV mode); short rows are padded with NULLs.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .schema(WEATHER_SCHEMA)
        .csv(path)
    )


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the station list CSV, names from its header, types inferred."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_clean_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan the clean weather table."""
    return spark.read.parquet(path)


def read_weather_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered files with the file they came from and their
    position, for the line-path readers.

    Columns: ``file_name``, ``line_no`` (a per-file ordering key taken at the
    scan; consecutive within a split) and ``line``.
    """
    return (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )


def read_district_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Station id (as trimmed text) to district from the station list CSV.

    Fields 0 and 7 are taken after trimming; lines that contain
    ``location_id`` or split into fewer than eight fields (trailing empty
    fields not counted) are skipped.  When an id is listed more than once,
    the last line in file order wins.
    """
    lines = read_weather_text_lines(spark, path)
    body = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), ",+$", "")
    fields = F.split(body, ",", -1)
    usable = lines.where(~F.col("line").contains("location_id") & (F.size(fields) >= 8))
    keyed = usable.select(
        trim_control(F.get(fields, 0)).alias("location_id"),
        trim_control(F.get(fields, 7)).alias("district"),
        F.struct("file_name", "block_start", "position").alias("order"),
    )
    return keyed.groupBy("location_id").agg(F.max_by("district", "order").alias("district"))


def read_monthly_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``district,year,month<TAB>hours,mean`` lines back into five
    typed columns, skipping lines that do not hold exactly one tab."""
    lines = spark.read.text(path)
    halves = F.split(F.col("value"), "\t", -1)
    kv = (
        lines.where(F.size(halves) == 2)
        .select(F.split(F.get(halves, 0), ",", -1).alias("k"), F.split(F.get(halves, 1), ",", -1).alias("v"))
        .where((F.size("k") >= 3) & (F.size("v") >= 2))
    )
    # District names may hold commas, so the year and month are the last two
    # key fields and the name is everything before them.
    n = F.size("k")
    return kv.select(
        F.array_join(F.slice("k", F.lit(1), n - 2), ",").alias("district"),
        parse_integer(F.get("k", n - 2)).alias("year"),
        parse_integer(F.get("k", n - 1)).alias("month"),
        F.get("v", 0).try_cast("double").alias("total_precipitation_hours"),
        F.get("v", 1).try_cast("double").alias("mean_temperature"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
