"""Evapotranspiration model jobs: the May model with its outputs, scenario
scoring, a reproducible key-split variant and its audits, monthly models,
residual outliers and feature correlations."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.dates import parse_date
from isobar.operators import least_squares as ls
from isobar.operators.monthly import filter_month
from isobar.operators.regression import (
    assemble_features,
    features_as_list,
    fit_regression,
    key_holdout,
    model_coefficients,
    predict,
    save_model,
    score_scenarios,
    select_complete_cases,
    split_train_test,
    stage_count_columns,
    stage_row_counts,
)
from isobar.plans.clean import clean_rows
from isobar.schemas import MODEL_FEATURES, MODEL_LABEL
from isobar.session import run_dir
from isobar.sinks import write_csv, write_ml_csv, write_parquet
from isobar.sources.tables import read_locations, read_observations, read_scenarios

WHAT_IF = (10.0, 8.0, 15.0)
COEF_COLUMNS = [f"coef_{f}" for f in MODEL_FEATURES]
_MODEL_COLUMNS = list(MODEL_FEATURES) + [MODEL_LABEL]

MAY_MODEL_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("loaded", "in_month", "complete", "train", "test")]
    + [T.StructField(n, T.DoubleType()) for n in ["intercept"] + COEF_COLUMNS + ["rmse", "r2", "what_if"]]
    + [T.StructField("what_if_lower", T.BooleanType())]
)

KEY_SPLIT_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("train", "test")]
    + [T.StructField(n, T.DoubleType()) for n in ["intercept"] + COEF_COLUMNS + ["rmse", "r2", "what_if"]]
)

# Reference SQL (DuckDB) for the preparation audit of the key-split May
# model, over ``observations`` and ``locations``.
MODEL_STAGE_COUNTS_SQL = """
with clean as (
  select o.*, case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                   then try_strptime(o.date, '%m/%d/%Y') end as d
  from observations o left join locations l using (location_id)
), flagged as (
  select month(d) = 5 as in_may,
         month(d) = 5 and precipitation_hours is not null and not isnan(precipitation_hours)
           and sunshine_duration is not null and not isnan(sunshine_duration)
           and wind_speed_max is not null and not isnan(wind_speed_max)
           and evapotranspiration is not null and not isnan(evapotranspiration) as complete,
         ((location_id * 7 + year(d) * 3 + day(d) + 42) % 5 + 5) % 5 = 0 as held_out
  from clean
)
select count(*) as loaded,
       count(*) filter (where in_may) as in_month,
       count(*) filter (where complete) as complete,
       count(*) filter (where complete and not held_out) as train,
       count(*) filter (where complete and held_out) as test
from flagged
"""


def may_rows(clean: DataFrame, keep=()) -> DataFrame:
    """Complete May rows of the clean table: the three features and the
    label, plus ``keep``."""
    return select_complete_cases(filter_month(clean, 5), keep=keep)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_rows(read_observations(spark, source_dir), read_locations(spark, source_dir))


def fit_may_model(clean: DataFrame, seed: int = 42):
    """Fit the May model on a seeded random 80 % of the complete May rows;
    returns ``(model, train, test)`` with assembled features."""
    rows = assemble_features(may_rows(clean))
    train, test = split_train_test(rows, 0.2, seed)
    return fit_regression(train), train, test


def run_regression(clean: DataFrame, out: str, seed: int = 42) -> DataFrame:
    """Prepare, fit, evaluate and save the May model, writing its input,
    test predictions, metrics and what-if prediction.

    The complete May rows are written once and read back, so the split, the
    fit and the evaluation all scan that materialised input instead of
    recomputing the join; the stage counts ride along on that write.  Returns one row of counts, coefficients, metrics
    and the what-if prediction.
    """
    spark = clean.sparkSession
    # The stage counts are observed on the clean rows while the same pass
    # writes the complete May rows, so the input is scanned once.
    stages = Observation("may_model_stages")
    observed = clean.observe(stages, *stage_count_columns())
    write_parquet(may_rows(observed), f"{out}/model_input/parquet")
    counts = stages.get
    model_input = spark.read.parquet(f"{out}/model_input/parquet")
    write_csv(model_input, f"{out}/model_input/csv")

    train, test = split_train_test(assemble_features(model_input), 0.2, seed)
    model = fit_regression(train)

    write_parquet(features_as_list(predict(model, test)), f"{out}/predictions/parquet")
    predictions = spark.read.parquet(f"{out}/predictions/parquet")
    write_ml_csv(predictions, f"{out}/predictions/csv")

    err = F.col(MODEL_LABEL).cast("double") - F.col("prediction")
    metrics = predictions.agg(
        F.count(F.lit(1)).alias("test"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.when(F.var_pop(F.col(MODEL_LABEL).cast("double")) > 0,
               1 - F.avg(err * err) / F.var_pop(F.col(MODEL_LABEL).cast("double"))).alias("R2"),
    )
    write_parquet(metrics, f"{out}/metrics")
    m = spark.read.parquet(f"{out}/metrics").first()

    scenario = spark.createDataFrame([WHAT_IF], ", ".join(f"{f} double" for f in MODEL_FEATURES))
    what_if = predict(model, assemble_features(scenario))
    write_parquet(features_as_list(what_if), f"{out}/what_if/parquet")
    write_ml_csv(spark.read.parquet(f"{out}/what_if/parquet"), f"{out}/what_if/csv")
    what_if_value = spark.read.parquet(f"{out}/what_if/parquet").first()["prediction"]

    save_model(model, f"{out}/model")

    coefs = model_coefficients(model)
    row = (
        int(counts["loaded"]),
        int(counts["in_month"]),
        int(counts["complete"]),
        int(counts["complete"]) - int(m["test"]),
        int(m["test"]),
        coefs["intercept"],
        *[coefs[c] for c in COEF_COLUMNS],
        m["RMSE"],
        m["R2"],
        what_if_value,
        bool(what_if_value < 1.5),
    )
    return spark.createDataFrame([row], MAY_MODEL_SCHEMA)


def may_evapotranspiration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the May model with all its outputs; one summary row."""
    return run_regression(_clean(spark, source_dir), run_dir(spark, "may_evapotranspiration_model"))


def scenario_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: score every what-if scenario with the May model."""
    model, _, _ = fit_may_model(_clean(spark, source_dir))
    scored = score_scenarios(model_coefficients(model), read_scenarios(spark, source_dir))
    return scored.select(
        "scenario_id", "label", *MODEL_FEATURES, "prediction", "lower", "advice"
    )


def _key_split_rows(clean: DataFrame) -> DataFrame:
    rows = may_rows(clean, keep=("location_id", "year", "day", "city_name"))
    return rows.withColumn("held_out", key_holdout())


def key_split_fit(clean: DataFrame):
    """Fit on the rows not held out by :func:`key_holdout`; returns the fit
    as a dict of scalars and the flagged complete May rows."""
    rows = _key_split_rows(clean)
    fitted = ls.fitted_scalars(ls.fit(rows.where(~F.col("held_out"))))
    return fitted, rows


def key_split_may_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the May model on a reproducible key-based hold-out, with test
    metrics.  Fit columns are NULL when the training design lacks full
    rank."""
    clean = _clean(spark, source_dir)
    fitted, rows = key_split_fit(clean)
    test = rows.where(F.col("held_out"))
    if fitted.get("intercept") is None:
        counts = rows.agg(F.count_if(~F.col("held_out")).alias("train"), F.count_if("held_out").alias("test")).first()
        return spark.createDataFrame([(counts["train"], counts["test"]) + (None,) * 7], KEY_SPLIT_SCHEMA)
    pred = ls.prediction(fitted)
    err = F.col(MODEL_LABEL).cast("double") - pred
    y = F.col(MODEL_LABEL).cast("double")
    m = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("var"),
    ).first()
    what_if = fitted["intercept"] + sum(fitted[c] * v for c, v in zip(COEF_COLUMNS, WHAT_IF))
    rmse = m["mse"] ** 0.5 if m["mse"] is not None else None
    r2 = 1 - m["mse"] / m["var"] if m["var"] else None
    row = (int(fitted["rows"]), int(m["n"]), fitted["intercept"], *[fitted[c] for c in COEF_COLUMNS], rmse, r2, what_if)
    return spark.createDataFrame([row], KEY_SPLIT_SCHEMA)


def model_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: rows surviving each step of preparing the key-split May model."""
    clean = _clean(spark, source_dir)
    return stage_row_counts(clean, 5, key_holdout())


def may_model_holdout_metrics_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: error of the key-split May model on held-out rows per district
    (``city_name`` as written; NULL is one group)."""
    clean = _clean(spark, source_dir)
    fitted, rows = key_split_fit(clean)
    test = rows.where(F.col("held_out"))
    if fitted.get("intercept") is None:
        pred = F.lit(None).cast("double")
    else:
        pred = ls.prediction(fitted)
    diff = pred - F.col(MODEL_LABEL).cast("double")
    return test.groupBy(F.col("city_name").alias("district")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"),
    )


def monthly_evapotranspiration_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: one least-squares model per calendar month on all its complete
    rows, solved per group inside one aggregation plan."""
    clean = _clean(spark, source_dir)
    rows = ls.complete_rows(clean.where(F.col("month").isNotNull()), _MODEL_COLUMNS)
    fits = ls.fit(rows, group_cols=["month"])
    return fits.select("month", "rows", "intercept", *COEF_COLUMNS, "r2")


def evapotranspiration_residual_outliers(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    """Job: landed May readings whose evapotranspiration is more than ``k``
    root-mean-squared residuals from the May least-squares fit over the
    same readings (repeats included)."""
    obs = read_observations(spark, source_dir).withColumn("date", parse_date("date"))
    rows = ls.complete_rows(obs.where(F.month("date") == 5), _MODEL_COLUMNS).select(
        "location_id", "date", "source_file", "line_no", *_MODEL_COLUMNS
    )
    fitted = ls.fitted_scalars(ls.fit(rows))
    if fitted.get("intercept") is None:
        return rows.select(
            "location_id", "date", "source_file", "line_no",
            F.col(MODEL_LABEL).cast("double").alias("evapotranspiration"),
            F.lit(None).cast("double").alias("prediction"),
            F.lit(None).cast("double").alias("residual"),
        ).where(F.lit(False))
    s = max(fitted["_residual_variance"], 0.0) ** 0.5
    y = F.col(MODEL_LABEL).cast("double")
    pred = ls.prediction(fitted)
    scored = rows.select(
        "location_id", "date", "source_file", "line_no", y.alias("evapotranspiration"), pred.alias("prediction")
    ).withColumn("residual", F.col("evapotranspiration") - F.col("prediction"))
    return scored.where(F.abs("residual") > F.lit(k * s))


def may_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: pairwise Pearson correlations of the May features and label."""
    rows = may_rows(_clean(spark, source_dir))
    return ls.correlations(rows, _MODEL_COLUMNS)
