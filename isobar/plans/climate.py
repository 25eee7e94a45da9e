"""Radiation and weekly-maximum jobs over the clean rows."""

from pyspark.sql import DataFrame, SparkSession

from isobar.operators.climate import high_radiation_share, hottest_week, sort_by_calendar, weekly_max_temperature
from isobar.plans.clean import clean_rows
from isobar.session import run_dir
from isobar.sinks import write_csv, write_parquet
from isobar.sources.tables import read_locations, read_observations

# Reference SQL (DuckDB) for the radiation share, over ``observations`` and
# ``locations``.
RADIATION_SHARE_BY_MONTH_SQL = """
with clean as (
  select month(case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                    then try_strptime(o.date, '%m/%d/%Y') end)::integer as month,
         o.shortwave_radiation as r
  from observations o left join locations l using (location_id)
)
select month,
       (count(*) filter (where r > 15 or isnan(r)))::double / nullif(count(r), 0) * 100 as percentage_above_15
from clean group by month
"""

# Reference SQL (DuckDB) for the weekly maximum, over ``observations`` and
# ``locations``.
WEEKLY_MAX_TEMPERATURE_SQL = """
with clean as (
  select case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              then try_strptime(o.date, '%m/%d/%Y') end as d,
         o.temperature_max
  from observations o left join locations l using (location_id)
)
select year(d)::integer as year, month(d)::integer as month, weekofyear(d)::integer as week,
       max(temperature_max) as weekly_max_temp
from clean group by all
"""


def run_radiation(clean: DataFrame, out: str) -> DataFrame:
    """Share of high-radiation readings per calendar month, written as
    Parquet and as CSV with a header."""
    share = high_radiation_share(clean, ["month"])
    write_parquet(share, f"{out}/parquet")
    written = clean.sparkSession.read.parquet(f"{out}/parquet")
    write_csv(written, f"{out}/csv")
    return written


def run_weekly_max(clean: DataFrame, out: str) -> DataFrame:
    """Weekly maximum temperature sorted by calendar, written as Parquet and
    as CSV with a header."""
    weekly = sort_by_calendar(weekly_max_temperature(clean))
    write_parquet(weekly, f"{out}/parquet")
    written = clean.sparkSession.read.parquet(f"{out}/parquet")
    write_csv(sort_by_calendar(written).coalesce(1), f"{out}/csv")
    return sort_by_calendar(written)


def radiation_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: percentage of readings above 15 MJ/m² per calendar month."""
    clean = clean_rows(read_observations(spark, source_dir), read_locations(spark, source_dir))
    return run_radiation(clean, run_dir(spark, "radiation_share_by_month"))


def weekly_max_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: highest daily maximum per year, month and ISO week."""
    clean = clean_rows(read_observations(spark, source_dir), read_locations(spark, source_dir))
    return run_weekly_max(clean, run_dir(spark, "weekly_max_temperature"))


def hottest_week_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the week with the highest weekly maximum of each year."""
    clean = clean_rows(read_observations(spark, source_dir), read_locations(spark, source_dir))
    return hottest_week(weekly_max_temperature(clean))
