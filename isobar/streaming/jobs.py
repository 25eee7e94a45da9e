"""Streaming jobs over landed readings and delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.dates import parse_date
from isobar.operators.climate import valid
from isobar.operators.locations import attach_district, district_lookup
from isobar.operators.quality import arrival_lag_days
from isobar.plans.ingest import ingest_batch, ingested_weather
from isobar.sinks.ledger import BatchLedger
from isobar.streaming.sources import run_until_caught_up

_DAY_SECONDS = 86400
# The table that a query rewrites on every trigger.
RESULT = "result"


def wall_clock_instant(col):
    """The instant whose UTC wall clock equals a ``timestamp_ntz`` (or date)
    wall clock.  Watermarks need instants, and windows over these instants
    fall on wall-clock day boundaries whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    day_seconds = F.unix_date(F.to_date(c)).cast("bigint") * _DAY_SECONDS
    clock = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.timestamp_seconds(day_seconds + clock)


def instant_day(col):
    """The UTC calendar day of an instant made by :func:`wall_clock_instant`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / _DAY_SECONDS).cast("int"))


def feed_ingest(feed_stream: DataFrame, ledger_path: str, checkpoint: str):
    """Ingest delivered files as they land.

    Each micro-batch is loaded as ledger batch ``epoch_id``: the earliest
    delivery of each new file name goes to the typed table, bad lines to the
    quarantine, and the names to the registry, so later deliveries of a seen
    name add nothing.  An epoch replayed after its commit is passed over.
    """
    spark = feed_stream.sparkSession
    ledger = BatchLedger(spark, ledger_path)

    def load(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id != ledger.last():
            ingest_batch(batch, ledger, epoch_id)

    return run_until_caught_up(feed_stream.writeStream.foreachBatch(load), checkpoint)


def ingested_feed(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The typed table written by :func:`feed_ingest`."""
    return ingested_weather(BatchLedger(spark, ledger_path))


def monthly_district_totals(readings: DataFrame, locations: DataFrame, result_path: str, checkpoint: str):
    """Keep monthly district totals current as readings land, late ones
    included (no lateness cut-off, so state holds one row per
    district-month).  The complete result is rewritten as a new version on
    every trigger."""
    spark = readings.sparkSession
    dated = readings.withColumn("date", parse_date("date")).where(F.col("date").isNotNull())
    named = attach_district(dated, district_lookup(locations), "inner")
    totals = named.groupBy("district", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(valid("precipitation_hours").cast("double")).alias("total_precip_hours"),
        F.avg(valid("temperature_mean").cast("double")).alias("mean_temp"),
    )
    ledger = BatchLedger(spark, result_path)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id != ledger.last():
            ledger.write(RESULT, batch, epoch_id)
            ledger.commit(epoch_id)

    return run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


LATEST_ORDER = ["date", "received_at", "source_file", "line_no"]


def latest_reading_per_location(readings: DataFrame, result_path: str, checkpoint: str):
    """Maintain each station's most recent daily reading (latest date, then
    latest arrival) and upsert the changed stations after every trigger."""
    spark = readings.sparkSession
    dated = readings.withColumn("date", parse_date("date")).where(F.col("date").isNotNull())
    latest = dated.groupBy("location_id").agg(
        F.max(F.struct(*LATEST_ORDER, "temperature_mean", "precipitation_hours")).alias("r")
    ).select("location_id", "r.date", "r.temperature_mean", "r.precipitation_hours", "r.received_at")
    ledger = BatchLedger(spark, result_path)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id != ledger.last():
            ledger.upsert(RESULT, batch, ["location_id"], epoch_id)
            ledger.commit(epoch_id)

    return run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def latest_table(spark: SparkSession, result_path: str) -> DataFrame:
    """The result of the last committed trigger."""
    return BatchLedger(spark, result_path).newest(RESULT)


def late_arrival_counts(readings: DataFrame, sink_path: str, checkpoint: str, late_after_days: int = 7, delay: str = "1 day"):
    """Per arrival day: rows, undated rows, rows landing more than
    ``late_after_days`` after their date and the largest lag.  A day is
    appended once, when the watermark on arrival time passes its end.

    Arrival times are wall-clock (``timestamp_ntz``); the watermark runs on
    :func:`wall_clock_instant`, so the day windows are the wall-clock days
    in any session time zone."""
    counted = readings.select(
        parse_date("date").alias("date"), "received_at", wall_clock_instant("received_at").alias("arrival_time")
    ).withWatermark("arrival_time", delay)
    lag = arrival_lag_days()
    daily = counted.groupBy(F.window("arrival_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.count_if(F.coalesce(lag > late_after_days, F.lit(False))).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    out = daily.select(instant_day("w.start").alias("arrival_date"), "rows", "undated", "late", "max_lag_days")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    return run_until_caught_up(writer, checkpoint)


def close_open_days(landed: DataFrame, sink_path: str, closing_path: str, late_after_days: int = 7) -> DataFrame:
    """At the end of a finite feed, count the arrival days still open (not
    yet passed by the watermark) from the landed rows and write them once;
    returns all days, closed and closed-at-end."""
    spark = landed.sparkSession
    closed = spark.read.parquet(sink_path)
    dated = landed.select(parse_date("date").alias("date"), "received_at", F.to_date("received_at").alias("arrival_date"))
    open_rows = dated.join(closed.select("arrival_date"), "arrival_date", "left_anti")
    lag = arrival_lag_days()
    rest = open_rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.count_if(F.coalesce(lag > late_after_days, F.lit(False))).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    rest.write.mode("overwrite").parquet(closing_path)
    return closed.unionByName(spark.read.parquet(closing_path))


def weekly_max_with_watermark(readings: DataFrame, sink_path: str, checkpoint: str, allowed_lateness: str = "14 days"):
    """Weekly maximum temperature per ISO week (Monday to Sunday) of the
    reading date.  A week is closed and appended once the watermark, the
    latest reading date seen minus ``allowed_lateness``, passes its end;
    rows for closed weeks that land later are dropped.  Readings dated after
    the day they landed are mistaken and left out, lest one of them close
    every open week."""
    date = parse_date("date")
    dated = readings.where(date <= F.to_date("received_at")).select(
        wall_clock_instant(date).alias("day"), "temperature_max"
    )
    weekly = (
        dated.withWatermark("day", allowed_lateness)
        .groupBy(F.window("day", "7 days", "7 days", "4 days").alias("w"))
        .agg(F.max(valid("temperature_max")).alias("weekly_max_temp"), F.count(F.lit(1)).alias("readings"))
        .select(
            instant_day("w.start").alias("week_start"),
            F.date_add(instant_day("w.start"), 6).alias("week_end"),
            "weekly_max_temp",
            "readings",
        )
    )
    writer = weekly.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    return run_until_caught_up(writer, checkpoint)


def extreme_reading_alerts(readings: DataFrame, sink_path: str, checkpoint: str, delay: str = "1 day"):
    """One alert per landed line with extreme heat (>= 40 °C), rain all day
    (>= 24 h) or gusts (>= 100 km/h), the first that applies.  A line loaded
    twice alerts once: duplicates are dropped with state that the watermark
    on arrival time bounds."""
    t, h, g = F.col("temperature_max"), F.col("precipitation_hours"), F.col("wind_gusts_max")
    heat = ~F.isnan(t) & (t >= 40)
    rain = ~F.isnan(h) & (h >= 24)
    gust = ~F.isnan(g) & (g >= 100)
    kind = F.when(heat, F.lit("heat")).when(rain, F.lit("rain")).when(gust, F.lit("gust"))
    value = F.when(heat, t).when(rain, h).when(gust, g)
    hot = F.coalesce(heat, F.lit(False)) | F.coalesce(rain, F.lit(False)) | F.coalesce(gust, F.lit(False))
    alerts = (
        readings.where(hot)
        .withColumn("arrival_time", wall_clock_instant("received_at"))
        .withWatermark("arrival_time", delay)
        .dropDuplicates(["source_file", "line_no", "arrival_time"])
        .select("source_file", "line_no", "location_id", "date", kind.alias("kind"), value.alias("value"), "received_at")
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    return run_until_caught_up(writer, checkpoint)
