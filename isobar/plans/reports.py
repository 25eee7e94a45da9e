"""Report jobs over the landed readings: deduplicated station-days, their
district and station summaries, time series, quality audits and
approximate statistics.  Each takes ``(spark, source_dir)`` and returns the
report as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import daily, quality, series
from isobar.operators.clustering import climate_zones, station_profiles
from isobar.operators.dedup import observation_dedup, with_parsed_date
from isobar.operators.locations import district_lookup as lookup_districts
from isobar.operators.locations import location_name_history as name_history
from isobar.operators.locations import location_reference_check as reference_check
from isobar.operators.outliers import iterative_outlier_screen as screen_outliers
from isobar.schemas import WEATHER_COLUMNS
from isobar.sinks import write_parquet
from isobar.sources.tables import read_locations, read_observations

# Reference SQL (DuckDB) for the latest-arrival deduplication, over
# ``observations``.
OBSERVATION_DEDUP_SQL = """
with dated as (
  select * replace (case when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                         then try_strptime(date, '%m/%d/%Y')::date end as date)
  from observations
), ranked as (
  select *, row_number() over (partition by location_id, date
                               order by received_at desc, source_file desc, line_no desc) as rn
  from dated where date is not null
)
select * exclude (rn) from ranked where rn = 1
"""

# Reference SQL (DuckDB) for the district lookup, over ``locations``.
DISTRICT_LOOKUP_SQL = """
with names as (
  select location_id, listed_at,
         regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as district
  from locations
)
select location_id, arg_max(district, listed_at) as district
from names where district <> '' group by location_id
"""

# Reference SQL (DuckDB) for rain-day counts, over ``observations``.
RAIN_DAY_COUNTS_SQL = OBSERVATION_DEDUP_SQL.replace("select * exclude (rn) from ranked where rn = 1", """
, days as (select * exclude (rn) from ranked where rn = 1)
select location_id, year(date)::integer as year, month(date)::integer as month,
       count(*) as readings,
       count(*) filter (where not isnan(precipitation_hours) and precipitation_hours > 0) as rainy_days,
       count(*) filter (where not isnan(precipitation_hours) and precipitation_hours >= 10) as heavy_days,
       sum(precipitation_sum) filter (where not isnan(precipitation_sum)) as total_mm
from days group by all
""")

# Reference SQL (DuckDB) for the date-text audit, over ``observations``.
DATE_TEXT_AUDIT_SQL = """
with c as (
  select date,
    case
      when date is null then 'null'
      when regexp_replace(date, '^[ \\t]+|[ \\t]+$', '', 'g') <> date then 'spaced'
      when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') and try_strptime(date, '%m/%d/%Y') is not null
           and regexp_matches(date, '^[1-9][0-9]?/[1-9][0-9]?/[0-9]{4}$') then 'plain'
      when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') and try_strptime(date, '%m/%d/%Y') is not null then 'padded'
      when regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') and try_strptime(date, '%Y-%m-%d') is not null then 'iso'
      when regexp_matches(date, '^[0-9]+/[0-9]+/[0-9]+$')
           and try_cast(split_part(date, '/', 1) as integer) between 1 and 12
           and try_cast(split_part(date, '/', 2) as integer) between 1 and 31
           and try_strptime(date, '%m/%d/%Y') is null then 'impossible'
      when regexp_matches(date, '^[0-9]+/[0-9]+/[0-9]+$')
           and (try_cast(split_part(date, '/', 1) as integer) = 0 or try_cast(split_part(date, '/', 1) as integer) > 12)
           then 'month_out_of_range'
      else 'other'
    end as date_class
  from observations
)
select date_class, count(*) as rows, count(distinct date) as distinct_texts from c group by all
"""


# Measures each report carries through the deduplication.
HOURS_AND_MEAN = ["precipitation_hours", "temperature_mean"]


def _days(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return observation_dedup(read_observations(spark, source_dir), columns)


def _district_days(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return daily.district_days(_days(spark, source_dir, columns), read_locations(spark, source_dir))


def district_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station id to its latest non-empty district name."""
    return lookup_districts(read_locations(spark, source_dir))


def observation_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current reading per station and day, the latest arrival winning."""
    return _days(spark, source_dir)


def location_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station list audited against the readings."""
    return reference_check(read_locations(spark, source_dir), read_observations(spark, source_dir))


def location_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name history per station with validity periods."""
    return name_history(read_locations(spark, source_dir))


def unknown_location_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of unlisted stations, per station id."""
    return quality.unknown_location_readings(read_observations(spark, source_dir), read_locations(spark, source_dir))


def observation_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, NaNs, distinct values and extremes per column of the readings."""
    return quality.quality_profile(read_observations(spark, source_dir))


def date_text_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings counted by the shape of their date text."""
    return quality.date_text_audit(read_observations(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and late arrivals per arrival month."""
    return quality.late_arrival_report(read_observations(spark, source_dir))


def conflicting_daily_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days with more than one different reading."""
    return quality.conflicting_daily_readings(read_observations(spark, source_dir))


def station_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days reported and completeness per station and year."""
    return quality.station_coverage(read_observations(spark, source_dir))


def iterative_outlier_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily maxima removed round by round as far from their station-month
    mean."""
    return screen_outliers(_days(spark, source_dir, ["temperature_max"]))


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing days inside each station's reporting period."""
    dated = with_parsed_date(read_observations(spark, source_dir)).where(F.col("date").isNotNull())
    return series.reporting_gaps(dated)


def gap_filled_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete daily mean-temperature series, gaps interpolated."""
    return series.gap_filled_series(_days(spark, source_dir, ["temperature_mean"]))


def rolling_7day_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day precipitation hours per station-day."""
    return series.rolling_precipitation(_days(spark, source_dir, ["precipitation_hours"]), 7)


def dry_spell_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of at least seven consecutive dry days per station."""
    return series.dry_spells(_days(spark, source_dir, ["precipitation_hours"]), 7)


def heatwave_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of three or more consecutive days at or above 34 °C."""
    return series.heatwaves(_days(spark, source_dir, ["temperature_max"]), 3, 34.0)


def day_over_day_temperature_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of daily mean temperature from the previous calendar day."""
    return series.day_over_day_change(_days(spark, source_dir, ["temperature_mean"]))


def cumulative_growing_degree_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growing degree days above 10 °C and their running yearly total."""
    return series.growing_degree_days(_days(spark, source_dir, ["temperature_mean"]), 10.0)


def peak_month_per_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district's wettest year-month."""
    return daily.peak_month_per_district(_district_days(spark, source_dir, HOURS_AND_MEAN))


def top_wettest_district_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten wettest district-months of the record."""
    return daily.top_wettest_district_months(_district_days(spark, source_dir, HOURS_AND_MEAN), 10)


def yearly_district_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly climate summary per district."""
    return daily.yearly_district_summary(
        _district_days(spark, source_dir, HOURS_AND_MEAN + ["precipitation_sum", "temperature_max", "temperature_min"])
    )


def district_climate_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """District-month figures rolled up to district-year, district and all."""
    return daily.district_climate_rollup(_district_days(spark, source_dir, HOURS_AND_MEAN))


def monthly_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal hours and temperature per district and calendar month."""
    return daily.monthly_climatology(_district_days(spark, source_dir, HOURS_AND_MEAN))


def temperature_anomaly_by_district_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district-month against the district's normal for the month."""
    return daily.temperature_anomaly(_district_days(spark, source_dir, HOURS_AND_MEAN))


def radiation_share_by_district_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-radiation share of days per district and calendar month."""
    return daily.radiation_share_by_district_month(_district_days(spark, source_dir, ["shortwave_radiation"]))


def radiation_share_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-radiation share of days per year and month, all stations."""
    return daily.radiation_share_by_year_month(_days(spark, source_dir, ["shortwave_radiation"]))


def weekly_max_temperature_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly maximum temperature per district."""
    return daily.weekly_max_by_district(_district_days(spark, source_dir, ["temperature_max"]))


def rain_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainy and heavy-rain days and rainfall per station and month."""
    return daily.rain_day_counts(_days(spark, source_dir, ["precipitation_hours", "precipitation_sum"]))


def monthly_temperature_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hottest and coldest reading per district-month with their days."""
    return daily.monthly_temperature_extremes(_district_days(spark, source_dir, ["temperature_max", "temperature_min"]))


def elevation_band_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature and rain hours by elevation band and calendar month."""
    return daily.elevation_band_climate(_days(spark, source_dir, HOURS_AND_MEAN), read_locations(spark, source_dir))


def daily_network_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per day for the whole network."""
    return daily.daily_network_summary(_days(spark, source_dir, HOURS_AND_MEAN + ["temperature_max"]))


def wind_rose_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days by wind sector and speed band per station."""
    return daily.wind_rose_counts(_days(spark, source_dir, ["wind_direction", "wind_speed_max"]))


def monthly_wetness_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district-month ranked against the same month of other years."""
    return daily.monthly_wetness_rank(_district_days(spark, source_dir, HOURS_AND_MEAN))


def year_over_year_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly hours against the same month a year earlier."""
    return daily.year_over_year_change(_district_days(spark, source_dir, HOURS_AND_MEAN))


def precipitation_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-months where rain hours and amounts contradict each other."""
    return daily.precipitation_consistency(_days(spark, source_dir, ["precipitation_hours", "precipitation_sum", "rain_sum"]))


def approx_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima."""
    return daily.approx_temperature_quantiles(_district_days(spark, source_dir, ["temperature_max"]))


def approx_distinct_stations_per_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stations reporting per month
    (HyperLogLog++ sketches merged across tasks)."""
    dated = with_parsed_date(read_observations(spark, source_dir)).where(F.col("date").isNotNull())
    return dated.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("location_id", rsd).cast("double").alias("stations_estimate"),
    )


def climate_zone_clustering(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped into climate zones by k-means over their mean
    temperature, yearly rain hours and radiation."""
    days = _days(spark, source_dir, HOURS_AND_MEAN + ["shortwave_radiation"])
    zones = climate_zones(station_profiles(days), k)
    names = lookup_districts(read_locations(spark, source_dir))
    return zones.join(names, "location_id", "left").select(
        "location_id", "district", "zone", "mean_temp", "yearly_precip_hours", "mean_radiation", "years", "days"
    )




def wettest_week_per_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per district and ISO year, the wettest ISO week by precipitation hours."""
    return daily.wettest_week_per_district(_district_days(spark, source_dir, ["precipitation_hours"]))


def station_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, how recent its last reading is, as of the day of the
    latest arrival in the feed; flags stations silent for over a week."""
    observations = read_observations(spark, source_dir)
    as_of = observations.select(F.max(F.to_date("received_at"))).first()[0]
    return quality.station_freshness(observations, as_of)


def write_daily_table(observations: DataFrame, out: str) -> None:
    """Write the deduplicated station-day table once, partitioned by year
    and month of the reading date, for the reports to share.

    The operators of :mod:`isobar.operators.daily` and
    :mod:`isobar.operators.series` take station-days as a DataFrame, so a
    scheduled pipeline deduplicates once and points them at
    ``spark.read.parquet(out)``; a filter on year and month then prunes
    partitions instead of re-reading every landed reading.
    """
    days = observation_dedup(observations).withColumns({"year": F.year("date"), "month": F.month("date")})
    write_parquet(days, out, ["year", "month"])


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Station-days written by :func:`write_daily_table`, in the column
    order of the deduplication."""
    return spark.read.parquet(path).select(*WEATHER_COLUMNS, "source_file", "line_no", "received_at")
