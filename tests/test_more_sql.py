"""Sentences, feed reads, ingest, audits and model errors compared with
their DuckDB SQL."""

import os

import duckdb
import pytest

from isobar.plans import clean, ingest, model_sql, models, monthly, report_sql, reports
from tests.conftest import assert_same_rows

CASES = [
    (monthly.monthly_district_report, monthly.MONTHLY_DISTRICT_REPORT_SQL),
    (monthly.peak_precipitation_report, monthly.PEAK_PRECIPITATION_REPORT_SQL),
    (monthly.monthly_path_reconciliation, monthly.MONTHLY_PATH_RECONCILIATION_SQL),
    (monthly.monthly_district_table_from_feed, monthly.MONTHLY_DISTRICT_TABLE_FROM_FEED_SQL),
    (reports.gap_filled_daily_series, report_sql.GAP_FILLED_DAILY_SERIES_SQL),
    (reports.observation_quality_profile, report_sql.OBSERVATION_QUALITY_PROFILE_SQL),
    (ingest.delivery_file_audit, ingest.DELIVERY_FILE_AUDIT_SQL),
    (clean.clean_weather_by_month_partitions, report_sql.CLEAN_WEATHER_BY_MONTH_PARTITIONS_SQL),
    (ingest.read_weather_files, ingest.READ_WEATHER_FILES_SQL),
    (ingest.read_weather_lines, ingest.READ_WEATHER_LINES_SQL),
    (ingest.weather_file_ingest, ingest.WEATHER_FILE_INGEST_SQL),
    (reports.conflicting_daily_readings, report_sql.CONFLICTING_DAILY_READINGS_SQL),
    (models.may_model_holdout_metrics_by_district, model_sql.MAY_MODEL_HOLDOUT_METRICS_BY_DISTRICT_SQL),
    (models.evapotranspiration_residual_outliers, model_sql.EVAPOTRANSPIRATION_RESIDUAL_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, sf):
    folder = f"{data_root}/{sf}"
    if not os.path.isdir(folder):
        pytest.skip(folder)
    con = duckdb.connect()
    for t in ("observations", "locations", "feed_lines"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall())
