"""Tables kept between runs: however the arrivals are split, and wherever a
run stops, the next runs end at the table that one full run gives."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from isobar.operators.dedup import observation_dedup
from isobar.plans.incremental import refresh_monthly_table, stored_monthly_table, upsert_days
from isobar.plans.ingest import first_deliveries, ingest_batch, ingested_weather
from isobar.plans.monthly import monthly_table
from isobar.sinks.ledger import BatchLedger
from isobar.sources.feed import read_weather_lines
from tests.conftest import assert_same_rows


def _tables(spark, root):
    folder = f"{root}/odd"
    return spark.read.parquet(f"{folder}/observations.parquet"), spark.read.parquet(f"{folder}/locations.parquet")


class Stopped(Exception):
    pass


class StoppingLedger(BatchLedger):
    """A ledger whose job stops right before its n-th write."""

    def __init__(self, spark, path, writes):
        super().__init__(spark, path)
        self.left = writes

    def _step(self):
        if self.left == 0:
            raise Stopped
        self.left -= 1

    def write(self, table, rows, batch):
        self._step()
        return super().write(table, rows, batch)

    def commit(self, batch):
        self._step()
        super().commit(batch)


def test_daily_table_after_partial_and_stopped_runs(spark, data_root, scratch):
    obs, _ = _tables(spark, data_root)
    expected = observation_dedup(obs).collect()
    ledger = BatchLedger(spark, scratch)
    upsert_days(ledger, obs, until=dt.date(2016, 6, 30))
    for writes in (0, 1):
        with pytest.raises(Stopped):
            upsert_days(StoppingLedger(spark, scratch, writes), obs)
    for _ in range(2):
        upsert_days(ledger, obs)
        assert_same_rows(ledger.newest("daily").collect(), expected)


def test_rows_landing_later_on_a_merged_day_are_merged(spark, data_root, scratch):
    obs, _ = _tables(spark, data_root)
    day = obs.select(F.expr("percentile_approx(to_date(received_at), 0.5)")).first()[0]
    landed = F.to_date("received_at")
    half_day = obs.where((landed < day) | ((landed == day) & (F.col("line_no") % 2 == 0)))
    ledger = BatchLedger(spark, scratch)
    upsert_days(ledger, half_day)
    upsert_days(ledger, obs)
    assert_same_rows(ledger.newest("daily").collect(), observation_dedup(obs).collect())


@pytest.mark.parametrize("writes", range(5))
def test_monthly_table_after_a_stop_between_writes(spark, data_root, scratch, writes):
    obs, loc = _tables(spark, data_root)
    refresh_monthly_table(BatchLedger(spark, scratch), obs, loc, until=dt.date(2018, 8, 15))
    if writes < 4:
        with pytest.raises(Stopped):
            refresh_monthly_table(StoppingLedger(spark, scratch, writes), obs, loc)
    ledger = BatchLedger(spark, scratch)
    refresh_monthly_table(ledger, obs, loc)
    assert_same_rows(stored_monthly_table(ledger).collect(), monthly_table(obs, loc).collect())


def test_monthly_table_follows_renamed_stations_and_half_days(spark, data_root, scratch):
    obs, loc = _tables(spark, data_root)
    day = obs.select(F.expr("percentile_approx(to_date(received_at), 0.7)")).first()[0]
    landed = F.to_date("received_at")
    half_day = obs.where((landed < day) | ((landed == day) & (F.col("line_no") % 2 == 0)))
    # Made-up earlier names for every third station.
    earlier = F.when(F.col("location_id") % 3 == 0, F.concat(F.lit("Old "), "city_name")).otherwise(F.col("city_name"))
    ledger = BatchLedger(spark, scratch)
    refresh_monthly_table(ledger, half_day, loc.withColumn("city_name", earlier))
    refresh_monthly_table(ledger, obs, loc)
    assert_same_rows(stored_monthly_table(ledger).collect(), monthly_table(obs, loc).collect())


def test_delivery_split_over_batches_loads_once_in_full(spark, scratch):
    # Made-up deliveries: one file in two parts that overlap, then a re-delivery.
    line = "1,1/{},3" + "," * 18
    first, again = dt.datetime(2020, 1, 9, 8), dt.datetime(2020, 1, 10, 8)
    rows = [("a.csv", n, line.format(f"{n}/2020"), first) for n in range(2, 10)]
    schema = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
    ledger = BatchLedger(spark, scratch)
    redelivered = [(*row[:3], again) for row in rows] + [("a.csv", 10, line.format("10/2020"), again)]
    for part in (rows[:5], rows[3:] + redelivered, redelivered):
        ingest_batch(spark.createDataFrame(part, schema), ledger, ledger.next_batch())
    loaded = [(r.line_no, r.received_at) for r in ingested_weather(ledger).collect()]
    assert sorted(loaded) == [(n, first) for n in range(2, 10)]


def test_first_deliveries_shuffle_each_line_once(spark):
    # made-up lines; the second delivery of "a" goes on further than the first
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    usable = "1,5/1/2015,0,31,22,25.5,,,,,,,,3"
    rows = [("a", n, usable, early) for n in (1, 1, 2, 9_999, 10_000, 35_000)] + [("a", n, "again", late) for n in (1, 10_001, 70_000)]
    rows += [("b", 20_000, "", late), ("b", None, usable, late), ("b", None, usable, late), ("b", 1, usable, None), ("c", 1, usable, None), (None, 1, usable, early)]
    feed = spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp_ntz")
    kept = {("a", n, usable) for n in (1, 2, 9_999, 10_000, 35_000)} | {("b", 20_000, ""), ("b", None, usable)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = first_deliveries(feed)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, found.select("file_name", "line_no", "line").collect())) == sorted(str(r) for r in spark.createDataFrame(list(kept), "file_name string, line_no int, line string").collect())
        assert not re.search(r"hashpartitioning\([^)]*line_no", plan)  # copies already meet where the files are joined
        assert_same_rows(first_deliveries(feed, read=read_weather_lines).collect(), read_weather_lines(found).select("file_name", "received_at", "line_no", "location_id", "date", "year", "month", "temperature_mean", "precipitation_hours").collect())
        assert first_deliveries(feed.where("false")).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ledger_hides_uncommitted_and_rewrites_replays(spark, scratch):
    ledger = BatchLedger(spark, f"{scratch}/ledger")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    ledger.write("t", rows, 0)
    assert ledger.read("t") is None and ledger.newest("t") is None
    ledger.write("t", rows, 0)
    ledger.commit(0)
    assert sorted(tuple(r) for r in ledger.read("t").drop("batch").collect()) == [(1, "a"), (2, "b")]
    ledger.write("t", rows.where("k = 1"), 1)
    assert ledger.read("t").count() == 2
    assert ledger.next_batch() == 1


def test_ledger_upsert_replaces_keys_null_included(spark, scratch):
    ledger = BatchLedger(spark, f"{scratch}/versions")
    ledger.upsert("t", spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "k int, v int"), ["k"], 0)
    ledger.commit(0)
    for _ in range(2):
        ledger.upsert("t", spark.createDataFrame([(2, 21), (3, 30), (None, 6)], "k int, v int"), ["k"], 1)
    ledger.commit(1)
    assert sorted(tuple(r) for r in ledger.newest("t").na.fill(0).collect()) == [(0, 6), (1, 10), (2, 21), (3, 30)]


def test_ledger_upsert_computes_updates_once(spark, scratch):
    ledger, schema = BatchLedger(spark, scratch), "k int, v int"
    ledger.upsert("t", spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 5), (None, 6), (4, 40)], schema), ["k"], 0)
    ledger.commit(0)
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    updates = spark.sparkContext.parallelize([(1, None), (3, 30), (3, 31), (None, 7)], 2).map(count)
    ledger.upsert("t", spark.createDataFrame(updates, schema), ["k"], 1)
    ledger.commit(1)
    assert_same_rows(ledger.newest("t").collect(), [(1, None), (2, 20), (3, 30), (3, 31), (None, 7), (4, 40)])
    assert computed.value == 4
    ledger.upsert("t", spark.createDataFrame([], schema), ["k"], 2)
    ledger.commit(2)
    assert ledger.newest("t").count() == 6


def test_written_daily_table_feeds_the_reports(spark, data_root, scratch):
    from isobar.operators import daily
    from isobar.plans.reports import read_daily_table, write_daily_table

    obs, loc = _tables(spark, data_root)
    write_daily_table(obs, f"{scratch}/daily")
    stored = read_daily_table(spark, f"{scratch}/daily")
    assert_same_rows(stored.collect(), observation_dedup(obs).collect())
    direct = daily.peak_month_per_district(daily.district_days(observation_dedup(obs), loc)).collect()
    assert_same_rows(daily.peak_month_per_district(daily.district_days(stored, loc)).collect(), direct)
    plan = stored.where("year = 2015 and month = 5")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
