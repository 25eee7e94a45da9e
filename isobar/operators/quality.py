"""Data-quality audits of the landed readings and delivered files."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.dates import date_text_class, parse_date
from isobar.functions.text import trim_spaces_tabs
from isobar.operators.climate import valid
from isobar.schemas import READING_FIELDS
from isobar.sources.feed import BAD_STATUSES, line_status, strip_carriage_return

RECORD_START = dt.date(2010, 1, 1)
RECORD_END = dt.date(2024, 6, 8)


def _value_text(field: T.StructField, c):
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _distinct_key(field: T.StructField, c):
    """Text that is equal exactly when the values are equal: NaN is left
    out, -0.0 counts as 0.0, timestamps and numbers compare by value."""
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), (c + F.lit(0.0).cast(field.dataType)).cast("string"))
    return c.cast("string")


def quality_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, NaNs, distinct non-NULL non-NaN
    values, and the smallest and largest such value as text (ordered by the
    column's own type).

    Counts and extremes come from one flat aggregation.  Distinct values are
    counted on a stacked ``(column, value)`` table: duplicates collapse
    map-side before the shuffle, and no per-column expansion of the whole
    aggregation is planned.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        v = valid(c) if is_float else c
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")).alias(f"nan{i}"),
            _value_text(f, F.min(v)).alias(f"lo{i}"),
            _value_text(f, F.max(v)).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"nan{i}").cast("bigint").alias("nan_count"),
            F.col(f"lo{i}").alias("min_text"),
            F.col(f"hi{i}").alias("max_text"),
        )
        for i, f in enumerate(fields)
    ]
    profile = stats.select("rows", F.explode(F.array(*per_column)).alias("p")).select("rows", "p.*")
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), _distinct_key(f, F.col(f.name)).alias("v")) for i, f in enumerate(fields)])
        ).alias("s")
    ).select("s.i", "s.v")
    distinct = (
        stacked.where(F.col("v").isNotNull()).distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return profile.join(F.broadcast(distinct), "i", "left").select(
        "column_name",
        "rows",
        "null_count",
        "nan_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_text",
        "max_text",
    )


def date_text_audit(observations: DataFrame) -> DataFrame:
    """Readings counted by the shape of their date text."""
    return (
        observations.select(date_text_class("date").alias("date_class"), "date")
        .groupBy("date_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("distinct_texts"))
    )


def arrival_lag_days(date_col="date", received_col="received_at"):
    """Calendar days from the described day to the arrival day."""
    return F.datediff(F.to_date(F.col(received_col)), F.col(date_col))


def late_arrival_report(observations: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per arrival year and month: rows, undated rows, rows landing more than
    ``late_after_days`` after their date, and the largest and mean lag."""
    dated = observations.select(parse_date("date").alias("date"), "received_at")
    lag = arrival_lag_days()
    return dated.groupBy(
        F.year("received_at").alias("arrival_year"), F.month("received_at").alias("arrival_month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.count_if(F.coalesce(lag > late_after_days, F.lit(False))).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
    )


def conflicting_daily_readings(observations: DataFrame) -> DataFrame:
    """Station-days with at least two different readings (the 17 measured
    fields; NaN equals NaN and NULL equals NULL), with how far they
    disagree."""
    dated = observations.withColumn("date", parse_date("date")).where(F.col("date").isNotNull())
    reading = F.struct(*READING_FIELDS)
    t = valid("temperature_mean").cast("double")
    h = valid("precipitation_hours").cast("double")
    groups = dated.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(reading).alias("distinct_readings"),
        (F.max(t) - F.min(t)).alias("temp_mean_spread"),
        (F.max(h) - F.min(h)).alias("hours_spread"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.where(F.col("distinct_readings") >= 2)


def station_coverage(observations: DataFrame, start: dt.date = RECORD_START, end: dt.date = RECORD_END) -> DataFrame:
    """Per station and calendar year: rows, distinct days reported, days of
    the year inside the record span, coverage and extra rows."""
    dated = observations.select("location_id", parse_date("date").alias("date")).where(F.col("date").isNotNull())
    per_year = dated.groupBy("location_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days_reported")
    )
    first = F.greatest(F.make_date("year", F.lit(1), F.lit(1)), F.lit(start))
    last = F.least(F.make_date("year", F.lit(12), F.lit(31)), F.lit(end))
    span = F.greatest(F.datediff(last, first) + 1, F.lit(0)).cast("int")
    return per_year.withColumn("days_in_span", span).select(
        "location_id",
        "year",
        "rows",
        "days_reported",
        "days_in_span",
        F.when(F.col("days_in_span") > 0, F.col("days_reported") / F.col("days_in_span")).alias("coverage"),
        (F.col("rows") - F.col("days_reported")).alias("extra_rows"),
    )


def unknown_location_readings(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings of station ids missing from the station list, per id.

    Readings are aggregated per id first (partial aggregation absorbs busy
    stations), so the anti-join only meets one row per id.
    """
    d = parse_date("date")
    per_id = observations.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )
    listed = locations.select("location_id").distinct()
    return per_id.join(listed, "location_id", "left_anti")


def feed_line_statuses(feed: DataFrame) -> DataFrame:
    """Every delivered line with its status and, for the checks that need
    them, its cleaned text and date."""
    line = strip_carriage_return(F.col("line"))
    date_field = trim_spaces_tabs(F.get(F.split(line, ",", -1), 1))
    return feed.select(
        "file_name",
        "line_no",
        "received_at",
        line.alias("line"),
        line_status().alias("status"),
        parse_date(date_field).alias("date"),
    )


def delivery_file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, lines, good and
    bad lines (distinct line numbers; headers count in neither) and the date
    range of its good lines."""
    statuses = feed_line_statuses(feed)
    ok = F.col("status") == "ok"
    bad = F.col("status").isin(*BAD_STATUSES)
    return statuses.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct(F.when(ok, F.col("line_no"))).alias("ok_lines"),
        F.count_distinct(F.when(bad, F.col("line_no"))).alias("bad_lines"),
        F.min(F.when(ok, F.col("date"))).alias("first_date"),
        F.max(F.when(ok, F.col("date"))).alias("last_date"),
    )


def station_freshness(observations: DataFrame, as_of, silent_after_days: int = 7) -> DataFrame:
    """Per station: last reported day, last arrival, days from the last
    reported day to ``as_of`` (a date), rows landed in the 30 days up to
    ``as_of``, and whether the station has been silent for more than
    ``silent_after_days``."""
    d = parse_date("date")
    since = F.date_sub(F.lit(as_of), 29)
    per_station = observations.groupBy("location_id").agg(
        F.max(d).alias("last_date"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(F.to_date("received_at").between(since, F.lit(as_of))).alias("rows_last_30_days"),
    )
    gap = F.datediff(F.lit(as_of), F.col("last_date"))
    return per_station.select(
        "location_id",
        "last_date",
        "last_received_at",
        gap.alias("days_since_report"),
        "rows_last_30_days",
        F.coalesce(gap > silent_after_days, F.lit(True)).alias("silent"),
    )
