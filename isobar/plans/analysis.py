"""Jobs that judge the record: stations against their neighbours, restated months, droughts, trends, quantiles of any period, similar days, and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import least_squares as ls
from isobar.operators import trends
from isobar.operators.breaks import break_points
from isobar.operators.daily import district_days
from isobar.operators.dedup import observation_dedup
from isobar.operators.forecast import forecast_temperatures
from isobar.operators.monthly import filter_month
from isobar.operators.neighbours import climate_grid, neighbour_differences, suspicious_readings
from isobar.operators.similar_days import MEASURES, similar_days
from isobar.operators.storms import storm_events
from isobar.plans.clean import clean_rows
from isobar.schemas import MODEL_FEATURES, MODEL_LABEL
from isobar.session import run_dir
from isobar.sinks import write_parquet
from isobar.sources.tables import read_locations, read_observations

LOW_EVAPOTRANSPIRATION = 1.5


def _days(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    return observation_dedup(read_observations(spark, source_dir), columns)


def _district_days(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    return district_days(_days(spark, source_dir, columns), read_locations(spark, source_dir))


def station_neighbour_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: daily maximum temperatures that disagree with the nearest stations, a sign of a faulty sensor."""
    return suspicious_readings(neighbour_differences(_days(spark, source_dir, ["temperature_max"]), read_locations(spark, source_dir)).checkpoint())


def station_break_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: months in which a station's temperatures shifted against its neighbours', a sign of a moved or replaced sensor."""
    return break_points(neighbour_differences(_days(spark, source_dir, ["temperature_max"]), read_locations(spark, source_dir)))


def monthly_climate_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: temperature and rain month by month on a regular grid."""
    return climate_grid(_days(spark, source_dir, ["temperature_mean", "precipitation_sum"]), read_locations(spark, source_dir))


def regional_storm_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: storms over nearby stations, with their duration, extent and peak."""
    return storm_events(_days(spark, source_dir, ["precipitation_sum"]), read_locations(spark, source_dir))


def similar_weather_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: for each day the five days of other years with the most similar weather across the network."""
    return similar_days(_days(spark, source_dir, MEASURES), read_locations(spark, source_dir))


def daily_temperature_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: forecast each station's maximum temperature at the start of the day, tested on the latest year."""
    return forecast_temperatures(read_observations(spark, source_dir), read_locations(spark, source_dir), run_dir(spark, "temperature_forecast"))


def monthly_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: how each district-month's figures changed after they were first reported."""
    return trends.restated_months(read_observations(spark, source_dir), read_locations(spark, source_dir))


def district_drought_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: each district's droughts, by the three-month water balance against the same season of other years."""
    return trends.drought_index(_district_days(spark, source_dir, ["precipitation_sum", "evapotranspiration"]))


def district_temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: by how much each district has warmed or cooled per decade."""
    return trends.temperature_trend(_district_days(spark, source_dir, ["temperature_mean"]))


def temperature_quantiles_for_any_period(spark: SparkSession, source_dir: str, periods=None) -> DataFrame:
    """Job: store a summary per district and day, and answer the temperature quantiles of ``periods`` from these alone.

    Without ``periods``, those are every calendar year and the whole record.
    """
    out = run_dir(spark, "daily_temperature_summaries")
    write_parquet(trends.daily_summaries(_district_days(spark, source_dir, ["temperature_max"])), out)
    summaries = spark.read.parquet(out)
    return trends.period_quantiles(summaries, trends.years_and_record(summaries) if periods is None else periods)


def low_evapotranspiration_conditions(clean: DataFrame, readings: DataFrame, target: float = LOW_EVAPOTRANSPIRATION) -> DataFrame:
    """Per district, what would bring May evapotranspiration down to ``target`` by the least-squares May model.

    The model is solved for precipitation hours and for sunshine, the other means
    kept, even where the answer is impossible.  Without a model its columns are null.
    """
    columns = [*MODEL_FEATURES, MODEL_LABEL]
    fitted = ls.fitted_scalars(ls.fit(ls.complete_rows(filter_month(clean, 5), columns)))
    intercept, *slopes = (F.lit(fitted.get(name)).cast("double") for name in ("intercept", *(f"coef_{f}" for f in MODEL_FEATURES)))
    means = ls.complete_rows(filter_month(readings, 5), MODEL_FEATURES).groupBy("district")
    means = means.agg(F.count("*").alias("readings"), *(F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in MODEL_FEATURES))
    terms = [slope * F.col(f"mean_{f}") for slope, f in zip(slopes, MODEL_FEATURES)]
    prediction = intercept + terms[0] + terms[1] + terms[2]
    hours, sunshine = (F.when(slope != 0, (F.lit(target) - (prediction - term)) / slope) for slope, term in list(zip(slopes, terms))[:2])
    return means.select(
        "district", "readings", *(f"mean_{f}" for f in MODEL_FEATURES), prediction.alias("prediction"),
        hours.alias("hours_needed"), sunshine.alias("sunshine_needed"), (prediction - terms[0] + 24 * slopes[0] < target).alias("rain_suffices"),
    )


def may_low_evapotranspiration_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: how much more rain or less sunshine would make May evapotranspiration low, per district."""
    clean = clean_rows(read_observations(spark, source_dir), read_locations(spark, source_dir))
    return low_evapotranspiration_conditions(clean, _district_days(spark, source_dir, MODEL_FEATURES))
