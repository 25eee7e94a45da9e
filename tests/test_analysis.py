"""Jobs that judge the record, against their DuckDB SQL or plain Python."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from isobar import cli
from isobar.operators import trends
from isobar.operators.breaks import shifts
from isobar.operators.neighbours import nearest_stations, neighbour_differences
from isobar.plans import analysis, analysis_sql, clean, climate, files, monthly, reports
from isobar.schemas import WEATHER_COLUMNS
from tests.conftest import assert_same_rows

CASES = [
    (clean.clean_weather_table_as_listed, analysis_sql.CLEAN_WEATHER_TABLE_AS_LISTED_SQL),
    (analysis.station_neighbour_check, analysis_sql.STATION_NEIGHBOUR_CHECK_SQL),
    (analysis.monthly_climate_grid, analysis_sql.MONTHLY_CLIMATE_GRID_SQL),
    (analysis.monthly_restatement_report, analysis_sql.MONTHLY_RESTATEMENT_REPORT_SQL),
    (analysis.district_drought_index, analysis_sql.DISTRICT_DROUGHT_INDEX_SQL),
    (analysis.district_temperature_trend, analysis_sql.DISTRICT_TEMPERATURE_TREND_SQL),
    (analysis.regional_storm_events, analysis_sql.REGIONAL_STORM_EVENTS_SQL),
    (analysis.similar_weather_days, analysis_sql.SIMILAR_WEATHER_DAYS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(path)
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    con = duckdb.connect()
    for t in ("observations", "locations"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall())


def test_nearest_stations_across_the_date_line_and_far_away(spark):
    rng = np.random.default_rng(2)
    places = [(i, float(rng.uniform(-5, 5)), float(rng.uniform(177, 183) % 360 - 360 * (i % 2))) for i in range(60)]
    places = [(i, lat, (lon + 180) % 360 - 180) for i, lat, lon in places] + [(90, 89.9, 10.0), (91, 0.0, 0.0), (92, 0.0, 0.0)]
    found = nearest_stations(spark.createDataFrame(places, "location_id long, latitude double, longitude double")).toPandas()
    points = {i: (np.cos(np.radians(la)) * np.cos(np.radians(lo)), np.cos(np.radians(la)) * np.sin(np.radians(lo)), np.sin(np.radians(la))) for i, la, lo in places}
    for i in points:
        order = sorted((o for o in points if o != i), key=lambda o: (round(float(np.linalg.norm(np.subtract(points[i], points[o]))), 9), o))
        assert set(found.neighbour_id[found.location_id == i]) == set(order[:5])


def plain_shifts(values, first=0):
    n, m, s = len(values), np.mean(values), np.std(values)
    scored = [((k * (np.mean(values[:k]) - m) ** 2 + (n - k) * (np.mean(values[k:]) - m) ** 2) / s**2, -k) for k in range(12, n - 11)] if s else []
    if not scored or max(scored)[0] <= 9:
        return []
    score, k = max(scored)[0], -max(scored)[1]
    found = (first + k, score, np.mean(values[k:]) - np.mean(values[:k]))
    return [found, *plain_shifts(values[:k], first), *plain_shifts(values[k:], first + k)]


def test_breaks_equal_plain_python():
    rng = np.random.default_rng(3)
    found = 0
    for steps in ([0], [0, 2], [0, 1.5, -1], [1, 1]):
        for size in (11, 24, 40, 90):
            values = np.concatenate([rng.normal(step, 0.5, size) for step in steps])
            breaks = list(shifts(values))
            assert [b[0] for b in breaks] == [b[0] for b in plain_shifts(values)]
            assert np.allclose([b[1:] for b in breaks], [b[1:] for b in plain_shifts(values)])
            found += len(breaks)
    assert found > 5 and list(shifts(np.ones(50))) == []


def test_a_moved_sensor_is_found(spark):
    days = pd.date_range("2018-01-01", "2021-12-31")
    rng = np.random.default_rng(1)
    weather = 28 + rng.normal(0, 2, len(days))
    rows = pd.concat([pd.DataFrame({"location_id": i, "date": days.date, "temperature_max": weather + rng.normal(0, 0.3, len(days)) + (days >= "2020-03-01") * (3 if i == 4 else 0)}) for i in range(6)])
    stations = pd.DataFrame({"location_id": range(6), "latitude": 7 + np.arange(6) / 10, "longitude": 80.0, "listed_at": pd.Timestamp("2017-01-01")})
    differences = analysis.neighbour_differences(spark.createDataFrame(rows), spark.createDataFrame(stations))
    found = analysis.break_points(differences).collect()
    largest = max(found, key=lambda r: abs(r.shift))
    assert (largest.location_id, largest.break_month) == (4, dt.date(2020, 3, 1)) and largest.shift == pytest.approx(3, abs=0.3)


def test_neighbour_medians_with_gaps(spark):
    stations = pd.DataFrame({"location_id": range(8), "latitude": 7 + 2.0 ** np.arange(8) / 100, "longitude": 80.0, "listed_at": pd.Timestamp("2017-01-01")})
    rng = np.random.default_rng(4)
    readings = {(i, dt.date(2020, 1, day)): float(rng.normal(30, 3)) for i in range(8) for day in range(1, 29) if rng.random() < 0.5}
    readings[7, dt.date(2020, 1, 31)] = 31.0  # nobody else reported
    odd = [(0, dt.date(2020, 1, 30), None), (1, dt.date(2020, 1, 30), float("nan")), (2, dt.date(2020, 1, 30), 30.0), (99, dt.date(2020, 1, 30), 30.0), (None, dt.date(2020, 1, 30), 30.0)]
    days = spark.createDataFrame([(*key, value) for key, value in readings.items()] + odd, "location_id long, date date, temperature_max double")
    differences = neighbour_differences(days, spark.createDataFrame(stations))
    readings[2, dt.date(2020, 1, 30)] = 30.0
    departure = {(i, day): value - np.mean([v for (other, _), v in readings.items() if other == i]) for (i, day), value in readings.items()}
    expected = {}
    for i, day in readings:
        nearest = sorted((o for o in range(8) if o != i), key=lambda o: abs(2**o - 2**i))[:5]
        if around := [departure[o, day] for o in nearest if (o, day) in departure]:
            expected[i, day] = (readings[i, day], len(around), departure[i, day], np.median(around), departure[i, day] - np.median(around))
    found = {(r.location_id, r.date): tuple(r)[2:] for r in differences.collect()}
    assert found.keys() == expected.keys() and {v[1] for v in expected.values()} == {1, 2, 3, 4, 5}
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
    # readings of a day meet by a shuffle, with no aggregate before it that would hold them all
    plan = differences._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "ObjectHashAggregate" not in plan
    assert neighbour_differences(days.where("false"), spark.createDataFrame(stations)).count() == 0


def test_quantiles_of_any_period_are_close(spark, folder):
    periods = [(dt.date(2012, 3, 5), dt.date(2012, 3, 5)), (dt.date(2011, 1, 1), dt.date(2019, 6, 30)), (dt.date(2011, 1, 1), dt.date(2019, 6, 30)), (dt.date(1990, 1, 1), dt.date(1990, 2, 1))]
    readings = reports._district_days(spark, folder, ["temperature_max"]).toPandas().dropna(subset=["temperature_max"])
    for wanted in (periods, None):
        found = analysis.temperature_quantiles_for_any_period(spark, folder, wanted).collect()
        assert len({(r.district, r.first_day, r.last_day) for r in found}) == len(found) > 0
        for r in found:
            values = np.sort(readings.temperature_max[(readings.district == r.district) & (readings.date >= r.first_day) & (readings.date <= r.last_day)].to_numpy(float))
            assert r.readings == len(values)
            for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                low, high = np.searchsorted(values, value) + 1, np.searchsorted(values, value, side="right")
                assert low <= high and low - q * len(values) <= max(1, 0.01 * len(values)) and q * len(values) - high <= max(1, 0.01 * len(values))
    assert trends.period_quantiles(trends.daily_summaries(spark.createDataFrame([], "district string, date date, temperature_max float")), []).count() == 0


def test_may_conditions_solve_the_model(spark, folder):
    from isobar.plans import models

    model = models.monthly_evapotranspiration_models(spark, folder).where("month = 5").first()
    found = analysis.may_low_evapotranspiration_conditions(spark, folder).collect()
    assert found
    for r in found:
        def at(hours, sunshine):
            return model.intercept + model.coef_precipitation_hours * hours + model.coef_sunshine_duration * sunshine + model.coef_wind_speed_max * r.mean_wind_speed_max

        assert at(r.mean_precipitation_hours, r.mean_sunshine_duration) == pytest.approx(r.prediction)
        assert at(r.hours_needed, r.mean_sunshine_duration) == pytest.approx(1.5) and at(r.mean_precipitation_hours, r.sunshine_needed) == pytest.approx(1.5)
        assert r.rain_suffices == (at(24, r.mean_sunshine_duration) < 1.5)
    empty = spark.read.parquet(f"{folder}/observations.parquet").where("false")
    days = reports._district_days(spark, folder, analysis.MODEL_FEATURES)
    alone = analysis.low_evapotranspiration_conditions(clean.clean_rows(empty, spark.read.parquet(f"{folder}/locations.parquet")), days).first()
    assert alone.readings > 0 and alone.prediction is None and alone.hours_needed is None and alone.rain_suffices is None


def test_reports_from_files_equal_the_single_jobs(spark, folder, scratch):
    out = f"{scratch}/reports"
    result = files.weather_reports_from_files(spark, folder, out)
    found = {name: result.where(result.output == name) for name in ("radiation_percentage", "weekly_max_temp", "monthly_weather", "max_precip")}
    stored = spark.read.parquet(f"{out}/clean_weather")
    assert_same_rows(found["radiation_percentage"].select("month", "percentage_above_15").collect(), climate.high_radiation_share(stored).collect())
    assert_same_rows(found["monthly_weather"].select(*monthly.MONTHLY_COLUMNS).collect(), monthly.monthly_district_table_from_feed(spark, folder).collect())
    peak = found["max_precip"].first()
    assert peak.total_precipitation_hours == found["monthly_weather"].where("not isnan(total_precipitation_hours)").agg({"total_precipitation_hours": "max"}).first()[0]
    assert str(peak.total_precipitation_hours) in spark.read.text(f"{out}/max_precip").first().value
    assert spark.read.text(f"{out}/monthly_report").count() == found["monthly_weather"].count() and os.path.isdir(f"{out}/may_model/model")
    with pytest.raises(FileExistsError):
        files.weather_reports_from_files(spark, folder, out)


def test_reports_from_csv_files(spark, scratch):
    # made-up readings; one district has a tab in its name, which the key/value text cannot hold
    line = {"location_id": "1", "temperature_mean": "25.5", "precipitation_hours": "3", "temperature_max": "31", "shortwave_radiation": "16", "evapotranspiration": "2"}
    os.makedirs(f"{scratch}/weather")
    with open(f"{scratch}/weather/a.csv", "w") as file:
        file.write(",".join("temperature_2m_mean" if c == "temperature_mean" else c for c in WEATHER_COLUMNS) + "\n")
        for station, day in (("1", "5/1/2015"), ("1", "5/2/2015"), ("2", "6/1/2016")):
            file.write(",".join({**line, "location_id": station, "date": day}.get(c, "") for c in WEATHER_COLUMNS) + "\n")
    with open(f"{scratch}/stations.csv", "w") as file:
        file.write("location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\n1,7,80,5,19800,Z,530,One\n2,7,81,5,19800,Z,530,T\two\n")
    cli.main(["weather_reports_from_files", f"{scratch}/weather", f"{scratch}/result", "--stations", f"{scratch}/stations.csv", "--outputs", f"{scratch}/all"])
    found = spark.read.parquet(f"{scratch}/result").where("output = 'monthly_weather'").select(*monthly.MONTHLY_COLUMNS).collect()
    assert sorted(map(tuple, found)) == [("One", 2015, 5, 6.0, 25.5), ("T\two", 2016, 6, 3.0, 25.5)]
