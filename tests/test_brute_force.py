"""Queries without reference SQL, checked against plain pandas/numpy
versions of their rules on the small tables (the odd copy has NULLs,
repeated rows and repeated keys)."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from isobar.plans import clean, ingest, models, reports

FEATURES = ["precipitation_hours", "sunshine_duration", "wind_speed_max"]
LABEL = "evapotranspiration"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def _strict_date(s: pd.Series) -> pd.Series:
    ok = s.fillna("").str.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
    parsed = pd.to_datetime(s.where(ok), format="%m/%d/%Y", errors="coerce")
    return parsed.dt.date


def _dedup(folder) -> pd.DataFrame:
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    obs["date"] = _strict_date(obs["date"])
    obs = obs[obs["date"].notna()]
    obs = obs.sort_values(["received_at", "source_file", "line_no"])
    return obs.groupby(["location_id", "date"], as_index=False).tail(1)


def _days(df):
    return df.sort_values(["location_id", "date"])


def test_iterative_outlier_screen(spark, folder):
    got = {(r.location_id, r.date): r["round"] for r in reports.iterative_outlier_screen(spark, folder).collect()}
    days = _dedup(folder)
    days = days[days["temperature_max"].notna() & ~np.isnan(days["temperature_max"])].copy()
    days["month"] = [d.month for d in days["date"]]
    days["t"] = days["temperature_max"].astype("float64")
    removed = {}
    rnd = 0
    while True:
        rnd += 1
        live = days[~days.index.isin(list(removed))]
        stats = live.groupby(["location_id", "month"])["t"].agg(["mean", lambda x: x.std(ddof=0)])
        stats.columns = ["mu", "sigma"]
        j = live.join(stats, on=["location_id", "month"])
        far = j[(j["t"] - j["mu"]).abs() > 4 * j["sigma"]]
        if far.empty:
            break
        for i in far.index:
            removed[i] = rnd
    expected = {(days.loc[i, "location_id"], days.loc[i, "date"]): r for i, r in removed.items()}
    assert got == expected


def test_gap_filled_series(spark, folder):
    got = {(r.location_id, r.date): (r.temperature_mean, r.filled) for r in reports.gap_filled_daily_series(spark, folder).collect()}
    expected = {}
    for sid, g in _days(_dedup(folder)).groupby("location_id"):
        v = g.set_index(pd.to_datetime(g["date"]))["temperature_mean"].astype("float64")
        v = v.where(~np.isnan(v))
        full = v.reindex(pd.date_range(v.index.min(), v.index.max(), freq="D"))
        filled = full.interpolate(method="time", limit_area="inside")
        for day, value in filled.items():
            reported = not math.isnan(full[day]) if full[day] == full[day] else False
            ok = value == value
            expected[(sid, day.date())] = (value if ok else None, (not reported) if ok else None)
    assert got.keys() == expected.keys()
    for k, (value, filled) in expected.items():
        gv, gf = got[k]
        assert gf == filled, k
        if value is None:
            assert gv is None, k
        else:
            assert gv == pytest.approx(value, rel=1e-9, abs=1e-9), k


def _runs(days, flag, min_days):
    out = set()
    for sid, g in _days(days).groupby("location_id"):
        run = []
        for d, f in zip(g["date"], flag(g)):
            if f and run and (d - run[-1]).days == 1:
                run.append(d)
            else:
                if len(run) >= min_days:
                    out.add((sid, run[0], run[-1], len(run)))
                run = [d] if f else []
        if len(run) >= min_days:
            out.add((sid, run[0], run[-1], len(run)))
    return out


def test_dry_spells_and_heatwaves(spark, folder):
    days = _dedup(folder)
    dry = {(r.location_id, r.start_date, r.end_date, r.days) for r in reports.dry_spell_runs(spark, folder).collect()}
    assert dry == _runs(days, lambda g: (g["precipitation_hours"] == 0).tolist(), 7)
    hot = {(r.location_id, r.start_date, r.end_date, r.days) for r in reports.heatwave_events(spark, folder).collect()}
    assert hot == _runs(days, lambda g: (g["temperature_max"] >= 34.0).tolist(), 3)


def test_reporting_gaps(spark, folder):
    got = {(r.location_id, r.gap_start, r.gap_end, r.gap_days) for r in reports.reporting_gaps(spark, folder).collect()}
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    obs["date"] = _strict_date(obs["date"])
    expected = set()
    for sid, g in obs[obs["date"].notna()].groupby("location_id"):
        ds = sorted(set(g["date"]))
        for a, b in zip(ds, ds[1:]):
            if (b - a).days > 1:
                expected.add((sid, a + pd.Timedelta(days=1).to_pytimedelta(), b - pd.Timedelta(days=1).to_pytimedelta(), (b - a).days - 1))
    assert got == expected


def test_rolling_precipitation(spark, folder):
    got = {(r.location_id, r.date): (r.precip_hours_7d, r.days_with_value) for r in reports.rolling_7day_precipitation(spark, folder).collect()}
    for sid, g in _days(_dedup(folder)).groupby("location_id"):
        s = g.set_index(pd.to_datetime(g["date"]))["precipitation_hours"].astype("float64")
        s = s.where(~np.isnan(s))
        total = s.rolling("7D").sum()
        count = s.rolling("7D").count()
        for day in s.index:
            gv, gc = got[(sid, day.date())]
            assert gc == int(count[day])
            assert gv == pytest.approx(0.0 if math.isnan(total[day]) else total[day])


def _clean_pandas(folder):
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    loc = pd.read_parquet(f"{folder}/locations.parquet")
    obs["date"] = _strict_date(obs["date"])
    return obs.merge(loc[["location_id", "city_name"]], on="location_id", how="left")


def _complete_may(clean_df):
    may = clean_df[[d is not None and d == d and d.month == 5 for d in clean_df["date"]]].copy()
    for c in FEATURES + [LABEL]:
        may = may[may[c].notna() & ~np.isnan(may[c])]
    return may


def _ols(df):
    x = np.column_stack([np.ones(len(df))] + [df[c].astype("float64") for c in FEATURES])
    y = df[LABEL].astype("float64").to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, x, y


def test_key_split_model(spark, folder):
    got = models.key_split_may_model(spark, folder).first()
    may = _complete_may(_clean_pandas(folder))
    held = ((may["location_id"] * 7 + [d.year * 3 + d.day + 42 for d in may["date"]]) % 5) == 0
    train, test = may[~held], may[held]
    assert (got.train, got.test) == (len(train), len(test))
    beta, _, _ = _ols(train)
    assert got.intercept == pytest.approx(beta[0], rel=1e-6)
    assert [got.coef_precipitation_hours, got.coef_sunshine_duration, got.coef_wind_speed_max] == pytest.approx(list(beta[1:]), rel=1e-6)
    _, xt, yt = _ols(test)
    err = yt - xt @ beta
    assert got.rmse == pytest.approx(math.sqrt(np.mean(err**2)), rel=1e-6)
    assert got.r2 == pytest.approx(1 - np.sum(err**2) / np.sum((yt - yt.mean()) ** 2), rel=1e-6)
    assert got.what_if == pytest.approx(beta @ np.array([1, 10, 8, 15]), rel=1e-6)


def test_monthly_models(spark, folder):
    got = {r.month: r for r in models.monthly_evapotranspiration_models(spark, folder).collect()}
    clean_df = _clean_pandas(folder)
    clean_df = clean_df[clean_df["date"].notna()]
    clean_df["month"] = [d.month for d in clean_df["date"]]
    for c in FEATURES + [LABEL]:
        clean_df = clean_df[clean_df[c].notna() & ~np.isnan(clean_df[c])]
    for month, g in clean_df.groupby("month"):
        beta, x, y = _ols(g)
        r = got[month]
        assert r.rows == len(g)
        assert r.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
        fitted = x @ beta
        assert r.r2 == pytest.approx(1 - np.sum((y - fitted) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)


def test_may_model_close_to_full_fit(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = models.may_evapotranspiration_model(spark, folder).first()
    beta, _, _ = _ols(_complete_may(_clean_pandas(folder)))
    assert got.train + got.test == got.complete
    assert got.what_if == pytest.approx(beta @ np.array([1, 10, 8, 15]), abs=0.05)
    assert got.what_if_lower == (got.what_if < 1.5)


def test_approx_quantiles_within_rank_error(spark, folder):
    got = reports.approx_temperature_quantiles(spark, folder).collect()
    days = _dedup(folder)
    loc = pd.read_parquet(f"{folder}/locations.parquet")
    loc["name"] = loc["city_name"].str.replace(r"^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$", "", regex=True)
    names = loc[loc["name"].fillna("") != ""].sort_values("listed_at").groupby("location_id").tail(1)
    days = days.merge(names[["location_id", "name"]], on="location_id")
    days = days[days["temperature_max"].notna() & ~np.isnan(days["temperature_max"])]
    days["month"] = [d.month for d in days["date"]]
    groups = {k: np.sort(g["temperature_max"].astype("float64").to_numpy()) for k, g in days.groupby(["name", "month"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.district, r.month)]
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, "not a value of the group"
            assert min(abs(k - q * n) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= q * n <= hi


def test_approx_distinct_stations(spark, folder):
    got = {(r.year, r.month): r for r in reports.approx_distinct_stations_per_month(spark, folder).collect()}
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    obs["date"] = _strict_date(obs["date"])
    obs = obs[obs["date"].notna()]
    obs["ym"] = [(d.year, d.month) for d in obs["date"]]
    for ym, g in obs.groupby("ym"):
        assert got[ym].rows == len(g)
        assert abs(got[ym].stations_estimate - g["location_id"].nunique()) <= 0.05 * g["location_id"].nunique()


def test_location_name_history(spark, folder):
    got = sorted(tuple(r) for r in reports.location_name_history(spark, folder).collect())
    loc = pd.read_parquet(f"{folder}/locations.parquet").drop_duplicates(["location_id", "listed_at"])
    expected = []
    for sid, g in loc.sort_values("listed_at").groupby("location_id"):
        rows = g.to_dict("records")
        prev = None
        for i, r in enumerate(rows):
            key = (r["city_name"] or "").strip(" \t\r\n\x0b\x0c")
            nxt = rows[i + 1]["listed_at"].to_pydatetime() if i + 1 < len(rows) else None
            expected.append(
                (sid, r["listed_at"].to_pydatetime(), nxt, nxt is None, r["city_name"], False if prev is None else key != prev,
                 r["latitude"], r["longitude"], r["elevation"])
            )
            prev = key
    assert got == sorted(expected)


def test_file_ingest_loads_each_file_once(spark, folder, scratch):
    feed = spark.read.parquet(f"{folder}/feed_lines.parquet")
    first = ingest.run_file_ingest(feed, f"{scratch}/ledger")
    n = first.count()
    again = ingest.run_file_ingest(feed, f"{scratch}/ledger")
    assert again.count() == n
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    earliest = lines.groupby("file_name")["received_at"].transform("min")
    ok = {(r.file_name, r.line_no) for r in ingest.weather_line_validation(spark, folder).where("status = 'ok'").collect()}
    keys = set(zip(lines[lines["received_at"] == earliest]["file_name"], lines[lines["received_at"] == earliest]["line_no"]))
    assert {(r.file_name, r.line_no) for r in first.collect()} == keys & ok
    assert first.select("file_name", "line_no").distinct().count() == n


def test_partitioned_clean_table(spark, folder):
    sizes = clean.clean_weather_by_month_partitions(spark, folder).collect()
    total = clean.clean_weather_table(spark, folder).count()
    assert sum(r.rows for r in sizes) == total


def test_conflicting_readings(spark, folder):
    got = {(r.location_id, r.date): (r.rows, r.distinct_readings) for r in reports.conflicting_daily_readings(spark, folder).collect()}
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    obs["date"] = _strict_date(obs["date"])
    obs = obs[obs["date"].notna()]
    fields = list(obs.columns[2:19])
    expected = {}
    for key, g in obs.groupby(["location_id", "date"]):
        readings = {tuple("nan" if isinstance(v, float) and v != v else v for v in row) for row in g[fields].itertuples(index=False)}
        if len(readings) >= 2:
            expected[key] = (len(g), len(readings))
    assert got == expected


def test_climate_zones(spark, data_root):
    folder = f"{data_root}/sf0.01"
    zones = reports.climate_zone_clustering(spark, folder, k=4).collect()
    ids = [r.location_id for r in zones]
    assert len(ids) == len(set(ids))
    days = _dedup(folder)
    assert set(ids) <= set(days["location_id"])
    assert {r.zone for r in zones} == set(range(1, 5))
    means = {}
    for r in zones:
        means.setdefault(r.zone, []).append(r.mean_temp)
    zone_means = [np.mean(means[z]) for z in sorted(means)]
    assert zone_means == sorted(zone_means)
