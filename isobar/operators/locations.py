"""Operators on the station list: district names, name history and the
attachment of station attributes to readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.text import trim_control
from isobar.schemas import LOCATION_COLUMNS


def district_lookup(locations: DataFrame) -> DataFrame:
    """One district per station id: the trimmed ``city_name`` of its latest
    listing whose trimmed name is not empty.

    Later listings with a NULL or blank name do not erase an earlier name,
    and ids with no usable name are absent.  Case, inner spaces, brackets and
    accents are kept.  Columns: ``location_id``, ``district``.
    """
    named = locations.select("location_id", "listed_at", trim_control("city_name").alias("district")).where(
        F.col("district") != ""
    )
    return named.groupBy("location_id").agg(F.max_by("district", "listed_at").alias("district"))


def latest_listing(locations: DataFrame) -> DataFrame:
    """Each station's listing with the latest ``listed_at`` (listings at the
    same time are identical)."""
    cols = [c for c in locations.columns if c not in ("location_id", "listed_at")]
    latest = locations.groupBy("location_id").agg(
        F.max(F.struct("listed_at", *cols)).alias("row")
    )
    return latest.select("location_id", "row.*")


def attach_locations(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join of readings with every listing of their station id.

    Readings of unlisted ids stay with NULL attributes; an id listed n times
    gives n rows, as a plain left join does.
    """
    dim = locations.select("location_id", *LOCATION_COLUMNS)
    return weather.join(dim, "location_id", "left")


def attach_district(weather: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``district`` from :func:`district_lookup`; readings of stations
    without one are dropped (inner) or kept with NULL (left)."""
    return weather.join(lookup, "location_id", how)


def location_name_history(locations: DataFrame) -> DataFrame:
    """Name history per station with validity periods.

    Identical listings count once; each distinct ``(location_id, listed_at)``
    is a version valid from its ``listed_at`` until the next version's.
    ``name_changed`` compares trimmed names, NULL and blank being equal.
    """
    versions = locations.dropDuplicates(["location_id", "listed_at"])
    w = Window.partitionBy("location_id").orderBy("listed_at")
    name_key = F.coalesce(trim_control("city_name"), F.lit(""))
    prev_key = F.lag(name_key).over(w)
    nxt = F.lead("listed_at").over(w)
    return versions.select(
        "location_id",
        F.col("listed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "city_name",
        F.when(prev_key.isNull(), F.lit(False)).otherwise(prev_key != name_key).alias("name_changed"),
        "latitude",
        "longitude",
        "elevation",
    )


def location_reference_check(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Audit of the station list against the readings, one row per id seen
    in either: listings, readings, distinct trimmed names, the current
    district, and whether a listing is repeated identically."""
    trimmed = trim_control("city_name")
    listing_counts = locations.groupBy(*locations.columns).agg(F.count(F.lit(1)).alias("copies"))
    listed = listing_counts.groupBy("location_id").agg(
        F.sum("copies").alias("listed_rows"),
        F.count_distinct(F.when(trimmed != "", trimmed)).alias("name_count"),
        F.max(F.col("copies") > 1).alias("repeated_listing"),
    )
    readings = observations.groupBy("location_id").agg(F.count(F.lit(1)).alias("readings"))
    names = district_lookup(locations).withColumnRenamed("district", "current_name")
    joined = listed.join(readings, "location_id", "full").join(names, "location_id", "left")
    return joined.select(
        "location_id",
        F.coalesce("listed_rows", F.lit(0)).cast("bigint").alias("listed_rows"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("name_count", F.lit(0)).cast("bigint").alias("name_count"),
        "current_name",
        (F.coalesce("listed_rows", F.lit(0)) > 0).alias("listed"),
        F.coalesce("repeated_listing", F.lit(False)).alias("repeated_listing"),
    )
