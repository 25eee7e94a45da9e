"""Model steps on small synthetic rows made up for the test: a noise-free
plane, so the planted coefficients must come back exactly."""

import pytest

from isobar.operators import least_squares as ls
from isobar.operators.regression import (
    assemble_features,
    classify_prediction,
    fit_regression,
    key_holdout,
    model_coefficients,
    predict,
    regression_metrics,
    save_model,
    score_scenarios,
    select_complete_cases,
    split_train_test,
)
from isobar.sinks import write_ml_csv

PLANTED = {"intercept": 0.5, "coef_precipitation_hours": -0.03, "coef_sunshine_duration": 0.0001, "coef_wind_speed_max": 0.012}


def _plane(spark, n=400):
    rows = []
    for i in range(n):
        p, s, w = float(i % 24), float((i * 7919) % 40000), float((i * 31) % 60)
        y = PLANTED["intercept"] + PLANTED["coef_precipitation_hours"] * p + PLANTED["coef_sunshine_duration"] * s + PLANTED["coef_wind_speed_max"] * w
        rows.append((i % 27, 2015 + i % 5, 1 + i % 28, p, s, w, y))
    # Odd rows: NULL and NaN in features or label are not complete cases.
    rows += [(1, 2016, 3, None, 1.0, 2.0, 1.0), (2, 2016, 4, 1.0, float("nan"), 2.0, 1.0), (3, 2016, 5, 1.0, 1.0, 2.0, None)]
    return spark.createDataFrame(
        rows,
        "location_id bigint, year int, day int, precipitation_hours double, sunshine_duration double, wind_speed_max double, evapotranspiration double",
    )


def test_closed_form_recovers_plane(spark):
    rows = ls.complete_rows(_plane(spark), ["precipitation_hours", "sunshine_duration", "wind_speed_max", "evapotranspiration"])
    fitted = ls.fitted_scalars(ls.fit(rows))
    assert fitted["rows"] == 400
    for k, v in PLANTED.items():
        assert fitted[k] == pytest.approx(v, rel=1e-7, abs=1e-10)
    assert fitted["r2"] == pytest.approx(1.0)


def test_closed_form_rank_deficient_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0, 1.0), (2.0, 4.0, 5.0, 2.0), (3.0, 6.0, 5.0, 3.0), (4.0, 8.0, 5.0, 4.0)],
                               "precipitation_hours double, sunshine_duration double, wind_speed_max double, evapotranspiration double")
    fitted = ls.fitted_scalars(ls.fit(df))
    assert fitted["intercept"] is None and fitted["coef_wind_speed_max"] is None


def test_mllib_fit_metrics_and_scoring(spark, scratch):
    rows = assemble_features(select_complete_cases(_plane(spark)))
    assert rows.count() == 400
    model = fit_regression(rows)
    coefs = model_coefficients(model)
    for k, v in PLANTED.items():
        assert coefs[k] == pytest.approx(v, rel=1e-6, abs=1e-9)
    metrics = regression_metrics(predict(model, rows)).first()
    assert metrics.RMSE == pytest.approx(0.0, abs=1e-9) and metrics.R2 == pytest.approx(1.0)
    scenarios = spark.createDataFrame(
        [(1, 10.0, 8.0, 15.0), (2, None, 8.0, 15.0), (3, 0.0, 0.0, 0.0)],
        "scenario_id bigint, precipitation_hours double, sunshine_duration double, wind_speed_max double",
    )
    scored = {r.scenario_id: r for r in score_scenarios(coefs, scenarios).collect()}
    assert scored[1].prediction == pytest.approx(0.5 - 0.3 + 0.0008 + 0.18)
    assert scored[2].prediction is None and scored[2].lower is None and scored[2].advice is None
    assert scored[3].lower is True and scored[3].advice is None
    # Saving twice keeps the first model.
    assert save_model(model, f"{scratch}/model") is True
    assert save_model(model, f"{scratch}/model") is False
    write_ml_csv(predict(model, rows).limit(5), f"{scratch}/pred_csv")
    header = spark.read.option("header", True).csv(f"{scratch}/pred_csv")
    assert header.first()["features"].startswith("[")


def test_exactly_threshold_is_not_lower(spark):
    df = spark.createDataFrame([(1.5,), (1.4999,), (2.0,)], "prediction double")
    got = [(r.lower, r.advice is not None) for r in classify_prediction(df).collect()]
    assert got == [(False, True), (True, False), (False, True)]


def test_splits_are_disjoint_and_complete(spark):
    rows = select_complete_cases(_plane(spark), keep=("location_id", "year", "day"))
    train, test = split_train_test(rows, key=key_holdout())
    assert train.count() + test.count() == rows.count()
    assert train.intersect(test).count() == 0
    r_train, r_test = split_train_test(rows, 0.2, 42)
    assert r_train.count() + r_test.count() == rows.count()
    assert r_train.intersect(r_test).count() == 0


def test_key_holdout_survives_repartitioning(spark):
    rows = select_complete_cases(_plane(spark), keep=("location_id", "year", "day"))
    a = {tuple(r) for r in rows.where(key_holdout()).collect()}
    b = {tuple(r) for r in rows.repartition(7).where(key_holdout()).collect()}
    assert a == b and len(a) > 0
