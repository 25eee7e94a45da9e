"""What changed: restated months, droughts, slow warming, and quantiles of any period from stored summaries."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.climate import valid
from isobar.operators.dedup import with_parsed_date
from isobar.operators.locations import attach_district, district_lookup

#: Size of a quantile summary; ranks are off by less than half a percent.
SKETCH_SIZE = 1000


def restated_months(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Each district-month as first reported and as known now.

    First reported is what had arrived before the 8th of the following month.  Both
    states take the latest arrival per station and day, in the same pass over the readings.
    """
    order = ["received_at", "source_file", "line_no"]
    measures = ["precipitation_hours", "temperature_mean"]
    dated = with_parsed_date(observations.select("location_id", "date", *measures, *order)).where("date is not null")
    closing = F.date_add(F.add_months(F.trunc("date", "month"), 1), 7).cast("timestamp_ntz")
    row = F.struct(*order, *measures)
    days = dated.groupBy("location_id", "date").agg(F.max(row).alias("now"), F.max(F.when(F.col("received_at") < closing, row)).alias("first"))
    named = attach_district(days, district_lookup(locations))
    known = F.col("first").isNotNull()
    changed = known & ((F.col("first.source_file") != F.col("now.source_file")) | (F.col("first.line_no") != F.col("now.line_no")))
    months = named.groupBy("district", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_if(known).alias("first_readings"),
        F.count("*").alias("current_readings"),
        F.count_if(~known).alias("added"),
        F.count_if(changed).alias("corrected"),
        *(F.sum(valid(f"{state}.precipitation_hours")).alias(f"{name}_hours") for state, name in (("first", "first"), ("now", "current"))),
        *(F.avg(valid(f"{state}.temperature_mean")).alias(f"{name}_mean_temp") for state, name in (("first", "first"), ("now", "current"))),
    )
    return months.select(
        "district", "year", "month", "first_readings", "current_readings", "added", "corrected", "first_hours", "current_hours",
        (F.col("current_hours") - F.col("first_hours")).alias("hours_change"), "first_mean_temp", "current_mean_temp",
    )


def drought_index(readings: DataFrame) -> DataFrame:
    """The water balance of each district-month and of three months, and how dry these were for the season.

    The balance is precipitation less evapotranspiration in mm.  The index tells how many
    standard deviations the three months lie from the same ones of all years;
    -1 or less is a drought.
    """
    daily = F.avg(valid("precipitation_sum")) - F.avg(valid("evapotranspiration"))
    monthly = readings.groupBy("district", "year", "month").agg(daily.alias("daily"))
    first = F.make_date("year", "month", F.lit(1))
    monthly = monthly.select("district", "year", "month", (F.dayofmonth(F.last_day(first)) * F.col("daily")).alias("balance_mm"))
    # windows over a district's months, of which there are few
    season = Window.partitionBy("district").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    three = F.when(F.count("balance_mm").over(season) == 3, F.sum("balance_mm").over(season))
    monthly = monthly.withColumn("balance_3m_mm", three)
    same = Window.partitionBy("district", "month")
    differ = F.max("balance_3m_mm").over(same) > F.min("balance_3m_mm").over(same)
    index = F.when(differ, (F.col("balance_3m_mm") - F.avg("balance_3m_mm").over(same)) / F.stddev_samp("balance_3m_mm").over(same))
    return monthly.withColumn("drought_index", index).withColumn("drought", F.col("drought_index") <= -1)


def temperature_trend(readings: DataFrame, least: float = 0.0001) -> DataFrame:
    """The median slope between all pairs of years, taken within calendar months, so that neither seasons nor spikes disturb it.

    Pairs form among the years of one district and calendar month.  ``rising`` and
    ``falling`` count those that differ by more than ``least`` degrees.
    """
    monthly = readings.groupBy("district", "year", "month").agg(F.avg(valid("temperature_mean")).alias("mean")).where("mean is not null")
    later = monthly.select("district", "month", F.col("year").alias("later"), F.col("mean").alias("later_mean"))
    change = F.col("later_mean") - F.col("mean")
    pairs = monthly.join(later, ["district", "month"]).where("later > year").select("district", change.alias("change"), (change / (F.col("later") - F.col("year"))).alias("slope"))
    slopes = pairs.groupBy("district").agg(
        F.count("*").alias("pairs"), (10 * F.median("slope")).alias("trend_per_decade"),
        F.count_if(F.col("change") > least).alias("rising"), F.count_if(F.col("change") < -least).alias("falling"),
    )
    months = monthly.groupBy("district").agg(F.count("*").alias("months"))
    return months.join(slopes, "district").select("district", "months", "pairs", "trend_per_decade", "rising", "falling")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """A mergeable quantile sketch of the daily maximum temperatures per district and day."""
    value = valid(F.col("temperature_max").cast("double"))
    return readings.where(value.isNotNull()).groupBy("district", "date").agg(F.count("*").alias("readings"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def years_and_record(summaries: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Every calendar year with a summary, and the whole record."""
    first, last, years = summaries.agg(F.min("date"), F.max("date"), F.collect_set(F.year("date"))).first()
    return [(dt.date(year, 1, 1), dt.date(year, 12, 31)) for year in sorted(years)] + ([(first, last)] if years else [])


def period_quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The 10th, 50th and 90th percentile per district and period, from :func:`daily_summaries` alone.

    Periods are pairs of a first and a last day, both included; they may overlap.  One given twice counts once.
    """
    spans = [F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in sorted(set(periods))]
    wanted = F.array(*spans) if spans else F.array().cast("array<struct<first_day:date,last_day:date>>")
    held = summaries.withColumn("period", F.explode(F.filter(wanted, lambda p: F.col("date").between(p["first_day"], p["last_day"]))))
    merged = held.groupBy("district", "period").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90)]
    return merged.select("district", "period.first_day", "period.last_day", "readings", *quantiles)
