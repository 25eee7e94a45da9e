"""Forecasts of a station's maximum temperature from what had arrived by the start of the day.

Readings arrive late and are corrected later, so what was known on a day is not what
the table says today.  All steps start from versions: the value that a station and date
had from some day on.
"""

import heapq
import math

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.dedup import ARRIVAL_ORDER, latest_per_key, with_parsed_date
from isobar.operators.regression import fit_regression, predict, save_model
from isobar.sinks import write_parquet

VALUE = "temperature_max"
FEATURES = ["usual", "departure"]
LARGEST_DEPARTURE = 10.0


def known_from() -> Column:
    """The first day at whose start a reading had arrived."""
    return F.date_add(F.to_date("received_at"), 1)


def valid(name: str = VALUE) -> Column:
    return F.when(~F.isnan(name), F.col(name).cast("double"))


def temperature_versions(observations: DataFrame) -> DataFrame:
    """What each station's maximum temperature of a date was taken to be from ``known_from`` on; null if it was unknown again.

    A station that reports many times a day gives one row for each date and day of arrival.
    """
    rows = with_parsed_date(observations.select("location_id", "date", VALUE, *ARRIVAL_ORDER)).where("date is not null")
    latest = latest_per_key(rows.withColumn("known_from", known_from()), ["location_id", "date", "known_from"])
    return latest.select("location_id", "date", "known_from", valid().alias(VALUE))


def latest_known(station: pa.Table) -> pa.Table:
    """For each date of a station the temperature of the latest earlier date, as known at the start of the day."""
    rows = zip(*(station.column(c).to_pylist() for c in ("date", "known_from", VALUE)), strict=True)
    rows = [(date.toordinal(), known.toordinal(), value) for date, known, value in rows]
    # a version counts once it has arrived and its date is over
    versions = sorted((max(known, date + 1), known, date, value) for date, known, value in rows)
    dates = sorted({date for date, _, _ in rows})
    current: dict[int, float | None] = {}
    newest: list[int] = []
    found, at = [], 0
    for day in dates:
        while at < len(versions) and versions[at][0] <= day:
            _, _, date, current[date] = versions[at]
            if current[date] is not None:
                heapq.heappush(newest, -date)
            at += 1
        while newest and current[-newest[0]] is None:
            heapq.heappop(newest)
        found.append(current[-newest[0]] if newest else None)
    epoch = 719_163
    days = pa.array([date - epoch for date in dates], pa.int32()).cast(pa.date32())
    return pa.table({"location_id": pa.repeat(station.column("location_id")[0], len(dates)), "date": days, "latest_known": pa.array(found, pa.float64())})


def known_averages(observations: DataFrame, dates: DataFrame) -> DataFrame:
    """For each of ``dates`` the mean of all temperatures that had arrived before it."""
    arrived = observations.groupBy(known_from().alias("date")).agg(F.sum(valid()).alias("total"), F.count(valid()).alias("number"))
    asked = dates.select("date", F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("number"))
    daily = arrived.unionByName(asked).groupBy("date").agg(F.sum("total").alias("total"), F.sum("number").alias("number"))
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    number = F.sum("number").over(until)
    return daily.select("date", F.when(number > 0, F.sum("total").over(until) / number).alias("known_average"))


def forecast_temperatures(observations: DataFrame, locations: DataFrame, out: str) -> DataFrame:
    """Forecast every reading of the latest calendar year and write forecasts, model and errors under ``out``.

    The model learns only from what had arrived when that year began: each station's
    usual temperature in a calendar month, and how much of the latest known departure
    from it lasts.  Stations without a history take the network's usual temperature,
    and if there is none, the mean of all temperatures known by then.  ``errors`` holds
    the root mean square errors of the forecast and of ``latest_known``.
    """
    spark = observations.sparkSession
    write_parquet(temperature_versions(observations), f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    versions = versions.join(locations.select("location_id").distinct(), "location_id", "left_semi")
    key = ["location_id", "date"]

    def state(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*key).agg(F.max(F.struct("known_from", VALUE))[VALUE].alias("observed"))
        return latest.where("observed is not null")

    today = state(versions)
    start = F.lit(today.agg(F.trunc(F.max("date"), "year")).first()[0]).cast("date")
    history = state(versions.where((F.col("date") < start) & (F.col("known_from") <= start))).withColumn("month", F.month("date"))
    stations = history.groupBy("location_id", "month").agg(F.avg("observed").alias("station_usual"))
    network = history.groupBy("month").agg(F.avg("observed").alias("network_usual"))
    wanted = history.unionByName(today.where((F.col("date") >= start)).withColumn("month", F.month("date")))
    known = versions.groupBy("location_id").applyInArrow(latest_known, "location_id long, date date, latest_known double")
    averages = known_averages(observations, today.where(F.col("date") >= start).select("date").distinct())

    rows = wanted.join(known, key).join(stations, ["location_id", "month"], "left").join(network, "month", "left").join(averages, "date", "left")
    rows = rows.withColumn("usual", F.coalesce("station_usual", "network_usual", "known_average"))
    # a sensor's spike says little about the next day
    departure = F.greatest(F.least(F.col("latest_known") - F.col("usual"), F.lit(LARGEST_DEPARTURE)), F.lit(-LARGEST_DEPARTURE))
    rows = rows.withColumn("departure", F.when(F.col("latest_known").isNull(), 0.0).otherwise(departure))
    write_parquet(rows.select(*key, "observed", "latest_known", *FEATURES), f"{out}/model_input")
    rows = spark.read.parquet(f"{out}/model_input")

    train, test = rows.where(F.col("date") < start), rows.where(F.col("date") >= start)
    features = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    if train.isEmpty():
        forecasts = test.withColumn("prediction", F.col("usual") + F.col("departure"))
    else:
        model = fit_regression(features.transform(train), label="observed")
        save_model(model, f"{out}/model")
        forecasts = predict(model, features.transform(test.where("usual is not null"))).drop("features")
        forecasts = forecasts.unionByName(test.where("usual is null").withColumn("prediction", F.lit(None).cast("double")))
    write_parquet(forecasts.select(*key, "observed", "latest_known", F.col("prediction").alias("forecast")), f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")

    def error(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("observed"), 2))).alias(f"{name}_error")

    write_parquet(forecasts.where("latest_known is not null").agg(F.count("*").alias("readings"), error("forecast"), error("latest_known")), f"{out}/errors")
    return forecasts
