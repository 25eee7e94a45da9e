"""Reports over deduplicated station-days compared with their DuckDB SQL."""

import os

import duckdb
import pytest

from isobar.plans import report_sql, reports
from tests.conftest import assert_same_rows

CASES = [
    (reports.peak_month_per_district, report_sql.PEAK_MONTH_PER_DISTRICT_SQL),
    (reports.top_wettest_district_months, report_sql.TOP_WETTEST_DISTRICT_MONTHS_SQL),
    (reports.yearly_district_summary, report_sql.YEARLY_DISTRICT_SUMMARY_SQL),
    (reports.district_climate_rollup, report_sql.DISTRICT_CLIMATE_ROLLUP_SQL),
    (reports.monthly_climatology, report_sql.MONTHLY_CLIMATOLOGY_SQL),
    (reports.temperature_anomaly_by_district_month, report_sql.TEMPERATURE_ANOMALY_BY_DISTRICT_MONTH_SQL),
    (reports.radiation_share_by_district_month, report_sql.RADIATION_SHARE_BY_DISTRICT_MONTH_SQL),
    (reports.radiation_share_by_year_month, report_sql.RADIATION_SHARE_BY_YEAR_MONTH_SQL),
    (reports.weekly_max_temperature_by_district, report_sql.WEEKLY_MAX_TEMPERATURE_BY_DISTRICT_SQL),
    (reports.monthly_temperature_extremes, report_sql.MONTHLY_TEMPERATURE_EXTREMES_SQL),
    (reports.elevation_band_climate, report_sql.ELEVATION_BAND_CLIMATE_SQL),
    (reports.daily_network_summary, report_sql.DAILY_NETWORK_SUMMARY_SQL),
    (reports.wind_rose_counts, report_sql.WIND_ROSE_COUNTS_SQL),
    (reports.monthly_wetness_rank, report_sql.MONTHLY_WETNESS_RANK_SQL),
    (reports.year_over_year_monthly_change, report_sql.YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL),
    (reports.precipitation_consistency_check, report_sql.PRECIPITATION_CONSISTENCY_CHECK_SQL),
    (reports.wettest_week_per_district, report_sql.WETTEST_WEEK_PER_DISTRICT_SQL),
    (reports.station_freshness, report_sql.STATION_FRESHNESS_SQL),
    (reports.reporting_gaps, report_sql.REPORTING_GAPS_SQL),
    (reports.rolling_7day_precipitation, report_sql.ROLLING_7DAY_PRECIPITATION_SQL),
    (reports.dry_spell_runs, report_sql.DRY_SPELL_RUNS_SQL),
    (reports.heatwave_events, report_sql.HEATWAVE_EVENTS_SQL),
    (reports.day_over_day_temperature_change, report_sql.DAY_OVER_DAY_TEMPERATURE_CHANGE_SQL),
    (reports.cumulative_growing_degree_days, report_sql.CUMULATIVE_GROWING_DEGREE_DAYS_SQL),
    (reports.location_name_history, report_sql.LOCATION_NAME_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def folders(data_root):
    out = [f"{data_root}/sf0.01"]
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folders, query, sql):
    for folder in folders:
        con = duckdb.connect()
        for t in ("observations", "locations"):
            con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
        assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall())


def test_hottest_week_matches_sql(spark, folders):
    from isobar.plans import climate

    for folder in folders:
        con = duckdb.connect()
        for t in ("observations", "locations"):
            con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
        assert_same_rows(climate.hottest_week_per_year(spark, folder).collect(), con.execute(report_sql.HOTTEST_WEEK_PER_YEAR_SQL).fetchall())


AUDITS = [
    (reports.late_arrival_report, report_sql.LATE_ARRIVAL_REPORT_SQL),
    (reports.station_coverage_report, report_sql.STATION_COVERAGE_REPORT_SQL),
    (reports.unknown_location_readings, report_sql.UNKNOWN_LOCATION_READINGS_SQL),
    (reports.location_reference_check, report_sql.LOCATION_REFERENCE_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", AUDITS, ids=[c[0].__name__ for c in AUDITS])
def test_audit_matches_sql(spark, folders, query, sql):
    for folder in folders:
        con = duckdb.connect()
        for t in ("observations", "locations"):
            con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
        assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall())


def test_clean_table_matches_sql(spark, folders):
    from isobar.plans import clean

    for folder in folders:
        con = duckdb.connect()
        for t in ("observations", "locations"):
            con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
        assert_same_rows(clean.clean_weather_table(spark, folder).collect(), con.execute(report_sql.CLEAN_WEATHER_TABLE_SQL).fetchall())
