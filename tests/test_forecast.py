"""Temperature forecasts and similar days, on the stored tables and on made-up readings."""

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from isobar.operators.forecast import forecast_temperatures
from isobar.operators.similar_days import similar_days
from isobar.plans import analysis, analysis_sql
from tests.conftest import assert_same_rows

ROWS = "location_id long, date string, temperature_max float, received_at timestamp_ntz, source_file string, line_no long"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latest_known_temperature_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    if not os.path.isdir(folder):
        pytest.skip(folder)
    con = duckdb.connect()
    for t in ("observations", "locations"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    found = analysis.daily_temperature_forecast(spark, folder).toPandas()
    assert_same_rows(found[["location_id", "date", "observed", "latest_known"]].astype(object).where(lambda d: d.notna(), None).values.tolist(), con.execute(analysis_sql.LATEST_KNOWN_TEMPERATURE_SQL).fetchall())
    assert found.forecast.notna().all()
    known = found[found.latest_known.notna()]
    assert ((known.forecast - known.observed) ** 2).mean() < ((known.latest_known - known.observed) ** 2).mean()


def made_up_readings():
    """Three stations over three years; the third reports only in the last, some readings are late or taken back."""
    rng, rows = np.random.default_rng(5), []
    for station, first in ((1, 2020), (2, 2020), (3, 2022)):
        day = dt.date(first, 1, 1)
        while day.year < 2023:
            value = 28 + 4 * np.sin(day.timetuple().tm_yday / 58) + rng.normal()
            landed = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=int(rng.choice([1, 1, 1, 40])))
            rows.append((station, f"{day.month}/{day.day}/{day.year}", float(value), landed, "a.csv", len(rows)))
            if rng.random() < 0.1:
                rows.append((station, rows[-1][1], float("nan") if rng.random() < 0.5 else None, landed + dt.timedelta(days=5), "b.csv", len(rows)))
            day += dt.timedelta(days=3)
    return rows


def test_what_arrives_later_changes_no_earlier_forecast(spark, scratch):
    rows = made_up_readings()
    stations = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")

    def forecasts(readings, run):
        found = forecast_temperatures(spark.createDataFrame(readings, ROWS), stations, f"{scratch}/{run}").collect()
        return {(r.location_id, r.date): tuple(None if v is None else round(v, 6) for v in (r.latest_known, r.forecast)) for r in found}

    before = forecasts(rows, "before")
    day = dt.date(2022, 6, 1)
    start = dt.datetime.combine(day, dt.time())
    changed = [(*r[:2], r[2] * 2 if r[2] and r[3] >= start else r[2], *r[3:]) for r in rows]
    after = forecasts(changed, "after")
    assert before.keys() == after.keys()
    assert all(after[k] == v for k, v in before.items() if k[1] <= day)
    assert before != after
    assert all(forecast is not None for _, forecast in before.values())
    assert before[3, dt.date(2022, 1, 1)][0] is None
    assert os.path.isdir(f"{scratch}/before/model")
    errors = spark.read.parquet(f"{scratch}/before/errors").first()
    assert errors.forecast_error < errors.latest_known_error


def test_forecasts_without_any_history(spark, scratch):
    stations = spark.createDataFrame([(1,), (2,)], "location_id long")
    landed = dt.datetime(2022, 1, 2, 6)
    rows = [(1, "1/1/2022", 30.0, landed, "a", 1), (2, "1/2/2022", 31.0, landed, "a", 2), (2, "1/3/2022", 32.0, landed + dt.timedelta(days=1), "a", 3)]
    found = forecast_temperatures(spark.createDataFrame(rows, ROWS), stations, f"{scratch}/few")
    assert {(r.location_id, r.date.day): (r.latest_known, r.forecast) for r in found.collect()} == {(1, 1): (None, None), (2, 2): (None, None), (2, 3): (31.0, 31.0)}
    assert forecast_temperatures(spark.createDataFrame([], ROWS), stations, f"{scratch}/none").count() == 0


def test_similar_days_of_no_readings(spark):
    stations = spark.createDataFrame([(1,)], "location_id long")
    days = "location_id long, date date, temperature_mean float, precipitation_hours float"
    assert similar_days(spark.createDataFrame([], days), stations).count() == 0
    same = [(1, dt.date(year, 1, 1), 20.0, None) for year in (2020, 2021)]
    assert similar_days(spark.createDataFrame(same, days), stations).count() == 0


def test_similar_days_over_several_blocks_of_stations(spark, monkeypatch):
    """Blocks add up to what one block gives."""
    monkeypatch.setattr("isobar.operators.similar_days.BLOCK_STATIONS", 3)
    rng = np.random.default_rng(6)
    dates = [dt.date(year, 1, day) for year in (2020, 2021, 2022) for day in (1, 2, 3, 4)]
    values = rng.normal(size=(2, len(dates), 10)).astype("float32").astype(float)
    rows = [(s, d, float(values[0, i, s]), float(values[1, i, s])) for i, d in enumerate(dates) for s in range(10)]
    days = spark.createDataFrame(rows, "location_id long, date date, temperature_mean float, precipitation_hours float")
    found = similar_days(days, spark.createDataFrame([(s,) for s in range(10)], "location_id long"))
    apart = values - values.mean(axis=1, keepdims=True)
    apart /= np.sqrt((apart**2).mean(axis=(1, 2), keepdims=True))
    patterns = np.hstack(apart)
    patterns /= np.linalg.norm(patterns, axis=1, keepdims=True)
    expected = []
    for i, date in enumerate(dates):
        others = sorted((-float(patterns[i] @ patterns[j]), other) for j, other in enumerate(dates) if other.year != date.year)
        expected += [(date, rank, other, -s) for rank, (s, other) in enumerate(others[:5], 1)]
    assert_same_rows(found.collect(), expected)
