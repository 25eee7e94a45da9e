"""Daily time series per station: gaps, interpolation, rolling sums, runs
of dry or hot days, day-over-day change and growing degree days.

They all take deduplicated station-days, at most one row per station and
calendar day, so a station's series is bounded by the length of the record
however many times a day it reports.  Windows partition by station and
order by day; runs of consecutive days are found with the
date-minus-row-number key instead of any pairwise comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.climate import valid

def _by_station():
    return Window.partitionBy("location_id").orderBy("date")


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Every run of missing days between a station's first and last reported
    day: ``gap_start``, ``gap_end`` and ``gap_days``."""
    reported = days.select("location_id", "date").distinct()
    prev = F.lag("date").over(_by_station())
    steps = reported.select("location_id", "date", prev.alias("prev"))
    gaps = steps.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "location_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).alias("gap_days"),
    )


def consecutive_runs(flagged: DataFrame, min_days: int, extra_aggs=()) -> DataFrame:
    """Maximal runs of consecutive calendar days among ``flagged`` station-
    days, of at least ``min_days``: ``start_date``, ``end_date``, ``days``.

    Consecutive days share ``date - row_number``, so a run is one group.
    """
    rn = F.row_number().over(_by_station())
    keyed = flagged.withColumn("_run", F.date_sub("date", rn))
    runs = keyed.groupBy("location_id", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra_aggs,
    )
    return runs.where(F.col("days") >= min_days).drop("_run")


def dry_spells(days: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with precipitation
    hours exactly 0; a missing day, NULL, NaN or rain ends a run."""
    dry = days.where(F.col("precipitation_hours") == 0).select("location_id", "date")
    return consecutive_runs(dry, min_days)


def heatwaves(days: DataFrame, min_days: int = 3, threshold: float = 34.0) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a maximum of at
    least ``threshold`` (sensor spikes count), with the run's peak."""
    t = F.col("temperature_max")
    hot = days.where((t >= threshold) & ~F.isnan(t)).select("location_id", "date", "temperature_max")
    runs = consecutive_runs(hot, min_days, [F.max("temperature_max").alias("peak_temp")])
    return runs.select("location_id", "start_date", "end_date", "days", "peak_temp")


def gap_filled_series(days: DataFrame) -> DataFrame:
    """Daily mean temperature per station on every day from its first to its
    last reading, missing values linearly interpolated by day count.

    One window pass over the reported days finds, for each, the next
    reported day and the nearest valued days on either side; each reported
    day then expands into itself and the missing days before the next one.
    No calendar table is joined back, so the plan has a single shuffle.
    """
    value = F.when(valid("temperature_mean").isNotNull(), F.col("temperature_mean").cast("double"))
    values = days.select("location_id", "date", value.alias("v"))
    before = _by_station().rowsBetween(Window.unboundedPreceding, 0)
    # The nearest valued day after each row, as a running frame over the
    # reversed order: a frame that grows from the start is evaluated
    # incrementally, one that shrinks towards the end would be recomputed
    # for every row.
    after = Window.partitionBy("location_id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    valued_day = F.when(F.col("v").isNotNull(), F.col("date"))
    base = values.select(
        "location_id",
        F.col("date").alias("reported"),
        "v",
        F.lead("date").over(_by_station()).alias("next_reported"),
        F.last("v", ignorenulls=True).over(before).alias("v0"),
        F.last(valued_day, ignorenulls=True).over(before).alias("d0"),
        F.last("v", ignorenulls=True).over(after).alias("v1"),
        F.last(valued_day, ignorenulls=True).over(after).alias("d1"),
    )
    last_day = F.coalesce(F.date_sub("next_reported", 1), F.col("reported"))
    expanded = base.withColumn("date", F.explode(F.sequence("reported", last_day)))
    own = (F.col("date") == F.col("reported")) & F.col("v").isNotNull()
    interpolated = F.col("v0") + (F.col("v1") - F.col("v0")) * F.datediff("date", "d0") / F.datediff("d1", "d0")
    result = F.when(own, F.col("v")).when(F.col("v0").isNotNull() & F.col("v1").isNotNull(), interpolated)
    return expanded.select(
        "location_id",
        "date",
        result.alias("temperature_mean"),
        F.when(own, F.lit(False)).when(result.isNotNull(), F.lit(True)).alias("filled"),
    )


def rolling_precipitation(days: DataFrame, span_days: int = 7) -> DataFrame:
    """Trailing ``span_days`` sum of precipitation hours per station-day (the
    day and the ones before), with the number of days that had a value."""
    w = Window.partitionBy("location_id").orderBy(F.unix_date("date")).rangeBetween(-(span_days - 1), 0)
    hours = valid("precipitation_hours")
    return days.select(
        "location_id",
        "date",
        F.coalesce(F.sum(hours).over(w), F.lit(0.0)).cast("double").alias(f"precip_hours_{span_days}d"),
        F.count(hours).over(w).cast("int").alias("days_with_value"),
    )


def day_over_day_change(days: DataFrame) -> DataFrame:
    """Change of daily mean temperature from the previous calendar day, for
    days whose previous day also has a reading."""
    t = F.when(valid("temperature_mean").isNotNull(), F.col("temperature_mean").cast("double"))
    series = days.select("location_id", "date", t.alias("temperature_mean"))
    prev_date = F.lag("date").over(_by_station())
    prev_temp = F.lag("temperature_mean").over(_by_station())
    paired = series.select("location_id", "date", "temperature_mean", prev_date.alias("pd"), prev_temp.alias("prev_temp"))
    return paired.where(F.datediff("date", "pd") == 1).select(
        "location_id",
        "date",
        "temperature_mean",
        "prev_temp",
        (F.col("temperature_mean") - F.col("prev_temp")).alias("change"),
    )


def growing_degree_days(days: DataFrame, base: float = 10.0) -> DataFrame:
    """Growing degree days above ``base`` per station-day and their running
    total within the calendar year."""
    t = F.col("temperature_mean").cast("double")
    gdd = F.when(t.isNull() | F.isnan(t), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), t - F.lit(base)))
    year_to_date = (
        Window.partitionBy("location_id", F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    daily = days.select("location_id", "date", gdd.alias("gdd"))
    return daily.withColumn("gdd_ytd", F.sum("gdd").over(year_to_date))
