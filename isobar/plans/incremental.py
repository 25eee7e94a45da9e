"""Tables kept current as readings land.

Each run takes the readings that landed since the last one, starting again
with the newest arrival day it had seen, since more may have landed on that
day.  How far a table has come is read from the table itself, so progress
and rows cannot disagree, and a run that stopped anywhere is simply repeated.

* The daily station table holds the winning reading of each ``(location_id,
  date)``.  The winner rule (latest ``received_at``, then ``source_file``,
  then ``line_no``) is a maximum, so merging a reading twice changes nothing.
* The monthly district table is recomputed from partial sums per arrival day,
  station and month.  When a day is read again, its newer sums replace the
  older ones.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.dates import date_tokens
from isobar.functions.numbers import decimal_value, merge_sum_parts
from isobar.operators.dedup import latest_per_key, observation_dedup
from isobar.operators.locations import attach_district, district_lookup
from isobar.operators.monthly import MONTHLY_COLUMNS, monthly_from_parts, monthly_sum_parts, sort_by_report_key
from isobar.session import run_dir
from isobar.sinks.ledger import BatchLedger
from isobar.sources.tables import read_locations, read_observations

DAY = "arrival_day"
MONTH_KEYS = ["district", "year", "month"]


def landed(observations: DataFrame, since: dt.date = None, until: dt.date = None) -> DataFrame:
    """Readings that landed from day ``since`` to day ``until``, both
    included; those without an arrival time are always taken."""
    at = F.col("received_at")
    if since is not None:
        observations = observations.where(at.isNull() | (at >= F.lit(since).cast("timestamp_ntz")))
    if until is not None:
        observations = observations.where(at.isNull() | (at < F.lit(until + dt.timedelta(1)).cast("timestamp_ntz")))
    return observations


def upsert_days(ledger: BatchLedger, observations: DataFrame, until: dt.date = None) -> None:
    """Merge the readings that landed since the last run into the daily
    station table; rows without a parseable date are not merged."""
    batch, stored = ledger.next_batch(), ledger.newest("daily")
    if stored is None:
        merged = observation_dedup(landed(observations, until=until))
    else:
        since = stored.agg(F.to_date(F.max("received_at"))).first()[0]
        news = observation_dedup(landed(observations, since, until))
        merged = latest_per_key(stored.unionByName(news), ["location_id", "date"]).select(stored.columns)
    ledger.write("daily", merged, batch)
    ledger.commit(batch)


def clean_table_upsert(spark: SparkSession, source_dir: str, state: str = None) -> DataFrame:
    """Job: bring the daily station table kept in the folder ``state`` up to
    date and return it; without a folder, a new table is built."""
    ledger = BatchLedger(spark, state or run_dir(spark, "clean_table_upsert"))
    upsert_days(ledger, read_observations(spark, source_dir))
    return ledger.newest("daily")


def arrival_day_sums(observations: DataFrame, since_year: int = 2014) -> DataFrame:
    """Partial monthly sums per arrival day, station and month, by the
    line-path reading rules; readings without an arrival time share one day."""
    month, year = date_tokens("date")
    rows = observations.select(
        F.coalesce(F.to_date("received_at"), F.lit(dt.date(1970, 1, 1))).alias(DAY),
        "location_id",
        year.alias("year"),
        month.alias("month"),
        decimal_value("temperature_mean").alias("temperature_mean"),
        decimal_value("precipitation_hours").alias("precipitation_hours"),
    ).where(
        F.col("month").isNotNull()
        & F.col("temperature_mean").isNotNull()
        & F.col("precipitation_hours").isNotNull()
        & (F.col("year") >= since_year)
    )
    return monthly_sum_parts(rows, [DAY, "location_id", "year", "month"])


def current_sums(ledger: BatchLedger, batch: int) -> DataFrame:
    """The newest sums of each arrival day, up to ``batch``."""
    sums = ledger.read("sums", through=batch)
    newest = sums.groupBy(DAY).agg(F.max("batch").alias("batch"))
    return sums.join(newest, [DAY, "batch"], "left_semi")


def refresh_monthly_table(
    ledger: BatchLedger, observations: DataFrame, locations: DataFrame, until: dt.date = None
) -> None:
    """Recompute the district-months that new readings or changed station
    names touch, and merge them into the stored monthly table.

    A renamed station touches all its months under the old and the new name;
    district-months left without readings go.
    """
    batch, stored = ledger.next_batch(), ledger.read("sums")
    since = None if stored is None else stored.agg(F.max(DAY)).first()[0]
    touched = ledger.write("sums", arrival_day_sums(landed(observations, since, until)), batch)
    touched = touched.select("location_id", "year", "month")
    stations = ledger.write("stations", district_lookup(locations), batch)
    sums, names = current_sums(ledger, batch), stations
    earlier = ledger.newest("stations", before=batch)
    if earlier is not None:
        both = earlier.unionByName(stations)
        renamed = both.groupBy("location_id", "district").count().where("count = 1").select("location_id").distinct()
        moved = sums.join(renamed, "location_id", "left_semi").select("location_id", "year", "month")
        touched, names = touched.unionByName(moved), both.distinct()
    changed = touched.distinct().join(names, "location_id").select(*MONTH_KEYS).distinct()
    parts = attach_district(sums, stations).join(changed, MONTH_KEYS, "left_semi")
    merged = parts.groupBy(*MONTH_KEYS).agg(*merge_sum_parts("h"), *merge_sum_parts("t"))
    ledger.upsert("monthly", monthly_from_parts(merged), MONTH_KEYS, batch, replaced=changed)
    ledger.commit(batch)


def stored_monthly_table(ledger: BatchLedger) -> DataFrame:
    """The stored monthly district table, ordered by the report key."""
    return sort_by_report_key(ledger.newest("monthly")).select(*MONTHLY_COLUMNS)


def incremental_monthly_refresh(spark: SparkSession, source_dir: str, state: str = None) -> DataFrame:
    """Job: bring the monthly district table kept in the folder ``state`` up
    to date and return it; without a folder, a new table is built."""
    ledger = BatchLedger(spark, state or run_dir(spark, "incremental_monthly_refresh"))
    refresh_monthly_table(ledger, read_observations(spark, source_dir), read_locations(spark, source_dir))
    return stored_monthly_table(ledger)
