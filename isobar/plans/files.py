"""The whole chain from delivered weather files to the stored clean table and every report, under one output path.

Each report reads the stored result of the step before it:

* ``clean_weather``: the clean table, Parquet;
* ``radiation_percentage`` and ``weekly_max_temp``: from the clean table, Parquet and CSV;
* ``monthly_weather`` and ``monthly_report``: district figures as key/value text and as sentences;
* ``max_precip``: the wettest district-month, from the key/value text;
* ``may_model``: the evapotranspiration model with its input, predictions and metrics.

Parquet and CSV outputs replace earlier ones; text outputs must not exist yet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.monthly import MONTHLY_COLUMNS, district_monthly, peak_precipitation, sort_by_report_key
from isobar.plans.clean import run_clean
from isobar.plans.climate import run_radiation, run_weekly_max
from isobar.plans.ingest import first_deliveries
from isobar.plans.models import may_rows, run_regression
from isobar.plans.monthly import line_path_from_files, monthly_report, monthly_table_from_feed, run_peak_report, stored_monthly
from isobar.session import path_exists, run_dir
from isobar.sinks import write_monthly_text, write_report_text
from isobar.sources.feed import read_weather_files
from isobar.sources.files import read_clean_parquet, read_locations_csv, read_weather_csv
from isobar.sources.tables import read_feed_lines, read_locations

TEXT_OUTPUTS = ["monthly_weather", "monthly_report", "max_precip"]
RESULT = {
    "district": "string", "year": "int", "month": "int", "week": "int", "percentage_above_15": "double",
    "weekly_max_temp": "double", "total_precipitation_hours": "double", "mean_temperature": "double",
}


def run_reports(weather: DataFrame, locations: DataFrame, monthly: DataFrame, out: str) -> DataFrame:
    """Write all outputs under ``out``; returns the rows of the four reports.

    ``weather`` has the typed fields of the files and ``monthly`` the district figures
    by the line path.  The model is left out when no complete May reading exists.
    """
    spark = weather.sparkSession
    existing = [name for name in TEXT_OUTPUTS if path_exists(spark, f"{out}/{name}")]
    if existing:
        raise FileExistsError(f"{out} already holds {', '.join(existing)}")
    run_clean(weather, locations, f"{out}/clean_weather")
    clean = read_clean_parquet(spark, f"{out}/clean_weather")
    reports = {"radiation_percentage": run_radiation(clean, f"{out}/radiation_percentage"), "weekly_max_temp": run_weekly_max(clean, f"{out}/weekly_max_temp")}
    monthly = stored_monthly(monthly, f"{out}/monthly_rows")
    write_monthly_text(monthly, f"{out}/monthly_weather")
    write_report_text(monthly_report(monthly), f"{out}/monthly_report")
    run_peak_report(spark, f"{out}/monthly_weather", f"{out}/max_precip")
    if not may_rows(clean).isEmpty():
        run_regression(clean, f"{out}/may_model")
    reports |= {"monthly_weather": monthly, "max_precip": peak_precipitation(monthly).drop("mean_temperature")}
    result = None
    for name, report in reports.items():
        columns = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in RESULT.items()]
        rows = report.select(F.lit(name).alias("output"), *columns)
        result = rows if result is None else result.unionAll(rows)
    return result


def run_reports_from_csv(spark: SparkSession, weather_path: str, locations_path: str, out: str) -> DataFrame:
    """All reports from weather CSV files and the station list CSV."""
    monthly = sort_by_report_key(district_monthly(line_path_from_files(spark, weather_path, locations_path))).select(*MONTHLY_COLUMNS)
    return run_reports(read_weather_csv(spark, weather_path), read_locations_csv(spark, locations_path), monthly, out)


def weather_reports_from_files(spark: SparkSession, source_dir: str, out: str = None) -> DataFrame:
    """Job: all reports from the delivered files, each by its earliest delivery, written under ``out``."""
    feed, locations = read_feed_lines(spark, source_dir), read_locations(spark, source_dir)
    weather = read_weather_files(first_deliveries(feed))
    return run_reports(weather, locations, monthly_table_from_feed(feed, locations), out or run_dir(spark, "weather_reports_from_files"))
