"""Queries compared with their DuckDB reference SQL over the same tables."""

import os

import duckdb
import pytest

from isobar.plans import climate, incremental, ingest, models, monthly, reports
from tests.conftest import assert_same_rows

TABLES = ["observations", "locations", "feed_lines", "scenarios"]

CASES = [
    (monthly.monthly_district_table, monthly.MONTHLY_DISTRICT_TABLE_SQL),
    (climate.radiation_share_by_month, climate.RADIATION_SHARE_BY_MONTH_SQL),
    (climate.weekly_max_temperature_job, climate.WEEKLY_MAX_TEMPERATURE_SQL),
    (models.model_stage_counts, models.MODEL_STAGE_COUNTS_SQL),
    (reports.observation_dedup_job, reports.OBSERVATION_DEDUP_SQL),
    (reports.district_lookup, reports.DISTRICT_LOOKUP_SQL),
    (reports.rain_day_counts, reports.RAIN_DAY_COUNTS_SQL),
    (reports.date_text_audit, reports.DATE_TEXT_AUDIT_SQL),
    (ingest.weather_line_validation, ingest.WEATHER_LINE_VALIDATION_SQL),
    (incremental.clean_table_upsert, reports.OBSERVATION_DEDUP_SQL),
    (incremental.incremental_monthly_refresh, monthly.MONTHLY_DISTRICT_TABLE_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _folders(root):
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        expected = _duck(folder).execute(sql).fetchall()
        actual = query(spark, folder).collect()
        assert_same_rows(actual, expected)
