"""Streaming windows fall on wall-clock days and Monday weeks in any
session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar.streaming.jobs import instant_day, wall_clock_instant, weekly_max_with_watermark
from isobar.streaming.sources import landing_stream


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_windows_follow_wall_clock(spark, tz):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        times = spark.createDataFrame([("2024-01-08 23:59:59",), ("2024-01-08 00:00:00",)], "s string")
        times = times.select(F.col("s").cast("timestamp_ntz").alias("t"))
        days = times.select(instant_day(F.window(wall_clock_instant("t"), "1 day").start)).collect()
        assert [r[0] for r in days] == [dt.date(2024, 1, 8)] * 2
        dates = spark.createDataFrame([("2024-01-07",), ("2024-01-08",), ("2024-01-14",), ("2024-01-15",)], "s string")
        weeks = dates.select(instant_day(F.window(wall_clock_instant(F.to_date("s")), "7 days", "7 days", "4 days").start))
        assert [r[0] for r in weeks.collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reading_dated_ahead_closes_no_week(spark, scratch):
    # Made-up readings of two weeks; the second is dated months after it landed.
    schema = "date string, temperature_max float, received_at timestamp_ntz"
    landings = [
        [("1/8/2024", 30.0, dt.datetime(2024, 1, 9)), ("9/1/2024", 50.0, dt.datetime(2024, 1, 9))],
        [("1/10/2024", 33.0, dt.datetime(2024, 1, 11))],
        [("2/20/2024", 31.0, dt.datetime(2024, 2, 21))],
    ]
    for rows in landings:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        readings = landing_stream(spark, f"{scratch}/landing", spark.createDataFrame([], schema).schema)
        weekly_max_with_watermark(readings, f"{scratch}/weeks", f"{scratch}/checkpoint")
    closed = spark.read.parquet(f"{scratch}/weeks").collect()
    assert [tuple(r) for r in closed] == [(dt.date(2024, 1, 8), dt.date(2024, 1, 14), 33.0, 2)]
