"""Least-squares queries compared with the closed form in DuckDB SQL."""

import duckdb
import numpy as np
import pytest

from isobar.plans import model_sql, models
from tests.conftest import assert_same_rows

CASES = [
    (models.key_split_may_model, model_sql.KEY_SPLIT_MAY_MODEL_SQL),
    (models.may_feature_correlations, model_sql.MAY_FEATURE_CORRELATIONS_SQL),
    (models.monthly_evapotranspiration_models, model_sql.MONTHLY_EVAPOTRANSPIRATION_MODELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_model_matches_closed_form(spark, data_root, query, sql, sf):
    folder = f"{data_root}/{sf}"
    con = duckdb.connect()
    for t in ("observations", "locations"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall(), digits=9)


def test_every_scenario_is_scored_by_one_linear_model(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = models.scenario_scoring(spark, folder).toPandas()
    assert sorted(found.scenario_id) == sorted(r.scenario_id for r in spark.read.parquet(f"{folder}/scenarios.parquet").collect())
    inputs = found[["precipitation_hours", "sunshine_duration", "wind_speed_max"]]
    complete = inputs.notna().all(axis=1)
    assert (found.prediction.notna() == complete).all()
    scored = found[complete]
    design = np.column_stack([np.ones(len(scored)), inputs[complete].to_numpy()])
    coefficients = np.linalg.lstsq(design / np.abs(design).max(axis=0), scored.prediction.to_numpy(), rcond=None)[0]
    assert np.allclose(design / np.abs(design).max(axis=0) @ coefficients, scored.prediction)
    assert (scored.lower.astype(bool) == (scored.prediction < 1.5)).all()
    assert (scored.advice.isna() == scored.lower.astype(bool)).all()
