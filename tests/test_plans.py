"""Physical plans: the station list is broadcast, the peak is a top-k,
filters and projections reach the scan, no Python UDF runs, and what
several steps read is computed once."""

import pytest

from isobar.operators.clustering import climate_zones
from isobar.operators.dedup import observation_dedup
from isobar.operators.locations import attach_locations
from isobar.operators.monthly import peak_precipitation
from isobar.plans import monthly, reports
from isobar.sources.tables import read_locations, read_observations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return read_observations(spark, folder), read_locations(spark, folder)


def test_district_join_broadcasts_and_pushes_down(tables):
    obs, loc = tables
    table = monthly.monthly_table(obs, loc)
    plan = _plan(table)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "IsNotNull(temperature_mean)" in scan and "IsNotNull(precipitation_hours)" in scan
    assert "ReadSchema: struct<location_id:bigint,date:string,temperature_mean:float,precipitation_hours:float>" in scan


def test_clean_join_broadcasts(tables):
    obs, loc = tables
    assert "BroadcastHashJoin" in _plan(attach_locations(obs, loc))


def test_peak_is_top_k(tables):
    obs, loc = tables
    plan = _plan(peak_precipitation(monthly.monthly_table(obs, loc)))
    assert "TakeOrderedAndProject" in plan


def test_dedup_aggregates_map_side(tables):
    obs, _ = tables
    plan = _plan(observation_dedup(obs))
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [reports.peak_month_per_district, reports.gap_filled_daily_series, reports.observation_quality_profile, reports.wind_rose_counts],
)
def test_no_python_udf(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_climate_zones_compute_profiles_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # made-up stations: odd ids are cool and wet, even ids warm and dry
    rows = [(i, 12.0 + i / 100, 900.0 + i, 11.0) if i % 2 else (i, 28.0 + i / 100, 200.0 + i, 21.0) for i in range(20)]
    profiles = spark.createDataFrame(rows, "location_id long, mean_temp double, yearly_precip_hours double, mean_radiation double")
    zones = climate_zones(profiles.mapInArrow(counted, profiles.schema), k=2).collect()
    assert sorted((r.location_id, r.zone) for r in zones) == [(i, 1 if i % 2 else 2) for i in range(20)]
    assert computed.value == len(rows)
