"""Reports over the deduplicated station-day readings.

Every operator here takes the output of
:func:`isobar.operators.dedup.observation_dedup` (one reading per station
and day), optionally with a ``district``.  All aggregates ignore NULL and
NaN values unless stated otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.climate import radiation_share_with_counts, valid
from isobar.operators.locations import attach_district, district_lookup, latest_listing


def with_calendar(days: DataFrame) -> DataFrame:
    """Add calendar ``year`` and ``month`` of ``date``."""
    return days.withColumns({"year": F.year("date"), "month": F.month("date")})


def district_days(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Station-days of stations that have a district, with ``district``,
    ``year`` and ``month``; other stations are left out."""
    return with_calendar(attach_district(days, district_lookup(locations), "inner"))


def monthly_hours(readings: DataFrame, keys=("district", "year", "month")) -> DataFrame:
    """Per key: readings, sum of precipitation hours (0 if no value) and the
    mean temperature (NULL if no value)."""
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(valid("precipitation_hours")), F.lit(0.0)).alias("total_precipitation_hours"),
        F.avg(valid("temperature_mean")).alias("mean_temp"),
    )


def peak_month_per_district(readings: DataFrame) -> DataFrame:
    """Each district's wettest year-month; ties to the earliest."""
    totals = monthly_hours(readings)
    best = F.max(F.struct("total_precipitation_hours", (-F.col("year")).alias("y"), (-F.col("month")).alias("m")))
    return totals.groupBy("district").agg(best.alias("b")).select(
        "district",
        (-F.col("b.y")).alias("year"),
        (-F.col("b.m")).alias("month"),
        F.col("b.total_precipitation_hours").alias("total_precipitation_hours"),
    )


def top_wettest_district_months(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` wettest district-months ranked 1..n; ties ordered by
    district, year and month.  Planned as a top-k, so only ``n`` rows per
    task reach the final ranking."""
    totals = monthly_hours(readings)
    order = [F.col("total_precipitation_hours").desc(), F.col("district"), F.col("year"), F.col("month")]
    top = totals.orderBy(*order).limit(n)
    # The window spans at most n rows, already cut by the top-k.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), "district", "year", "month", "total_precipitation_hours")


def yearly_district_summary(readings: DataFrame) -> DataFrame:
    """Per district and year: readings, rain hours and amounts, mean, max and
    min temperature and rainy days."""
    hours = valid("precipitation_hours")
    return readings.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(hours).alias("total_precip_hours"),
        F.sum(valid("precipitation_sum")).alias("total_precip_mm"),
        F.avg(valid("temperature_mean")).alias("mean_temp"),
        F.max(valid("temperature_max")).alias("max_temp"),
        F.min(valid("temperature_min")).alias("min_temp"),
        F.count_if(F.coalesce(hours > 0, F.lit(False))).alias("rainy_days"),
    )


def district_climate_rollup(readings: DataFrame) -> DataFrame:
    """Readings, precipitation hours and mean temperature at four levels:
    district-month, district-year, district and overall, in one ``rollup``
    (a mean of readings, not a mean of means)."""
    agg = readings.rollup("district", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(valid("precipitation_hours")).alias("total_precip_hours"),
        F.avg(valid("temperature_mean")).alias("mean_temp"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("month"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .when(F.col("_gid") == 3, F.lit("district"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "district", "year", "month", "readings", "total_precip_hours", "mean_temp")


def monthly_climatology(readings: DataFrame) -> DataFrame:
    """Per district and calendar month: years on record, mean of the yearly
    hour totals and mean of the yearly mean temperatures."""
    monthly = monthly_hours(readings)
    return monthly.groupBy("district", "month").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("total_precipitation_hours").alias("normal_hours"),
        F.avg("mean_temp").alias("normal_temp"),
    )


def temperature_anomaly(readings: DataFrame) -> DataFrame:
    """Each district-month's mean temperature against the district's normal
    for that calendar month (the mean over years of monthly means).

    The normal is a window over the few years of one district and month,
    taken on the already-aggregated monthly table.
    """
    monthly = monthly_hours(readings)
    normal = F.avg("mean_temp").over(Window.partitionBy("district", "month"))
    return monthly.select(
        "district", "year", "month", "mean_temp", normal.alias("normal_temp")
    ).withColumn("anomaly", F.col("mean_temp") - F.col("normal_temp"))


def radiation_share_by_district_month(readings: DataFrame) -> DataFrame:
    """Percentage of days above 15 MJ/m² per district and calendar month."""
    return radiation_share_with_counts(readings, ["district", "month"]).select(
        "district", "month", "readings", "percentage_above_15"
    )


def radiation_share_by_year_month(days: DataFrame) -> DataFrame:
    """Percentage of days above 15 MJ/m² per year and month, all stations."""
    return radiation_share_with_counts(with_calendar(days), ["year", "month"]).select(
        "year", "month", "readings", "percentage_above_15"
    )


def weekly_max_by_district(readings: DataFrame) -> DataFrame:
    """Highest daily maximum per district, calendar year, month and ISO week
    (NaN ignored)."""
    return readings.withColumn("week", F.weekofyear("date")).groupBy("district", "year", "month", "week").agg(
        F.max(valid("temperature_max")).alias("weekly_max_temp")
    )


def rain_day_counts(days: DataFrame) -> DataFrame:
    """Per station and month: readings, rainy days (hours > 0), heavy days
    (hours >= 10) and the rainfall total in mm."""
    hours = F.col("precipitation_hours")
    return with_calendar(days).groupBy("location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(valid(hours) > 0, F.lit(False))).alias("rainy_days"),
        F.count_if(F.coalesce(valid(hours) >= 10, F.lit(False))).alias("heavy_days"),
        F.sum(valid("precipitation_sum")).alias("total_mm"),
    )


def monthly_temperature_extremes(readings: DataFrame) -> DataFrame:
    """Hottest maximum and coldest minimum per district-month with the
    earliest day reaching each."""
    day = F.unix_date("date")
    hot = F.max(F.when(valid("temperature_max").isNotNull(), F.struct(F.col("temperature_max").alias("t"), (-day).alias("d"))))
    cold = F.min(F.when(valid("temperature_min").isNotNull(), F.struct(F.col("temperature_min").alias("t"), day.alias("d"))))
    agg = readings.groupBy("district", "year", "month").agg(hot.alias("hot"), cold.alias("cold"))
    return agg.select(
        "district",
        "year",
        "month",
        F.col("hot.t").alias("max_temp"),
        F.date_from_unix_date(-F.col("hot.d")).alias("max_date"),
        F.col("cold.t").alias("min_temp"),
        F.date_from_unix_date(F.col("cold.d")).alias("min_date"),
    )


def elevation_band(elevation) -> "F.Column":
    """low under 100 m, mid 100-499, high 500-999, mountain from 1000."""
    e = F.col(elevation) if isinstance(elevation, str) else elevation
    return (
        F.when(e < 100, F.lit("low"))
        .when(e < 500, F.lit("mid"))
        .when(e < 1000, F.lit("high"))
        .when(e >= 1000, F.lit("mountain"))
    )


def elevation_band_climate(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Per elevation band and calendar month: stations, readings, mean
    temperature and mean precipitation hours.  A station's elevation is that
    of its latest listing; unlisted stations are left out."""
    stations = latest_listing(locations).select("location_id", elevation_band("elevation").alias("band"))
    joined = days.join(stations, "location_id", "inner")
    return joined.groupBy("band", F.month("date").alias("month")).agg(
        F.count_distinct("location_id").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg(valid("temperature_mean")).alias("mean_temp"),
        F.avg(valid("precipitation_hours")).alias("mean_hours"),
    )


def daily_network_summary(days: DataFrame) -> DataFrame:
    """Per day, for the whole network: stations reporting, mean and peak
    temperature and total rain hours."""
    return days.groupBy("date").agg(
        F.count_distinct("location_id").alias("stations"),
        F.avg(valid("temperature_mean")).alias("mean_temp"),
        F.max(valid("temperature_max")).alias("max_temp"),
        F.sum(valid("precipitation_hours")).alias("total_hours"),
    )


# Compass sectors of 45 degrees, clockwise from north.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_rose_counts(days: DataFrame) -> DataFrame:
    """Per station: days by sector of the dominant wind and speed band."""
    d = F.pmod(F.col("wind_direction"), F.lit(360))
    index = F.pmod(F.floor((d + 22.5) / 45), F.lit(8)).cast("int")
    sector = F.element_at(F.array(*[F.lit(s) for s in SECTORS]), index + 1)
    speed = F.col("wind_speed_max")
    band = (
        F.when(speed < 10, F.lit("<10"))
        .when(speed < 20, F.lit("10-20"))
        .when(speed < 40, F.lit("20-40"))
        .otherwise(F.lit(">=40"))
    )
    present = F.col("wind_direction").isNotNull() & speed.isNotNull() & ~F.isnan(speed)
    return (
        days.where(present)
        .groupBy("location_id", sector.alias("sector"), band.alias("speed_band"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def monthly_wetness_rank(readings: DataFrame) -> DataFrame:
    """Rank of each district-month among the same calendar month of other
    years, wettest first (ties share a rank)."""
    totals = monthly_hours(readings)
    w = Window.partitionBy("district", "month")
    return totals.select(
        "district",
        "year",
        "month",
        "total_precipitation_hours",
        F.rank().over(w.orderBy(F.col("total_precipitation_hours").desc())).alias("rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("years_compared"),
    )


def year_over_year_change(readings: DataFrame) -> DataFrame:
    """Monthly hours against the same district and month a year earlier;
    NULL when that month has no reading."""
    totals = monthly_hours(readings)
    w = Window.partitionBy("district", "month").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.when(prev_year == F.col("year") - 1, F.lag("total_precipitation_hours").over(w))
    return totals.select(
        "district", "year", "month", F.col("total_precipitation_hours").alias("total"), prev_total.alias("prev_total")
    ).withColumn("change", F.col("total") - F.col("prev_total"))


def precipitation_consistency(days: DataFrame) -> DataFrame:
    """Station-months where precipitation hours and amounts contradict each
    other (hours 0 with an amount, or hours with no amount).  Readings with
    more rain than precipitation count whether or not hours are known."""
    h = F.col("precipitation_hours")
    s = F.col("precipitation_sum")
    judged = valid(h).isNotNull() & valid(s).isNotNull()
    contradictory = ((h == 0) & (s > 0)) | ((h > 0) & (s == 0))
    rain = F.col("rain_sum")
    rain_below = valid(rain).isNotNull() & valid(s).isNotNull() & (rain > s)
    return (
        with_calendar(days)
        .groupBy("location_id", "year", "month")
        .agg(
            F.count_if(judged).alias("judged"),
            F.count_if(judged & contradictory).alias("contradictory"),
            F.count_if(rain_below).alias("rain_below_sum"),
        )
        .where("judged > 0")
    )


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per district
    and calendar month; each is a value of the group whose rank is within
    ``1 / accuracy`` of the exact one."""
    t = F.col("temperature_max")
    q = F.percentile_approx(t.cast("double"), [0.5, 0.9], accuracy)
    return (
        readings.where(t.isNotNull() & ~F.isnan(t))
        .groupBy("district", "month")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("district", "month", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def wettest_week_per_district(readings: DataFrame) -> DataFrame:
    """Per district and ISO year, the ISO week (Monday to Sunday) with the
    most precipitation hours; ties go to the earliest week."""
    week_start = F.date_trunc("week", F.col("date")).cast("date")
    weekly = readings.groupBy("district", week_start.alias("week_start")).agg(
        F.coalesce(F.sum(valid("precipitation_hours")), F.lit(0.0)).alias("total_precipitation_hours"),
        F.count(F.lit(1)).alias("readings"),
    )
    iso_year = F.year(F.date_add("week_start", 3))
    best = F.max(F.struct("total_precipitation_hours", F.negative(F.unix_date("week_start")).alias("k"), "readings"))
    return weekly.groupBy("district", iso_year.alias("iso_year")).agg(best.alias("b")).select(
        "district",
        "iso_year",
        F.weekofyear(F.date_from_unix_date(-F.col("b.k"))).alias("week"),
        F.date_from_unix_date(-F.col("b.k")).alias("week_start"),
        F.col("b.total_precipitation_hours").alias("total_precipitation_hours"),
        F.col("b.readings").alias("readings"),
    )
