"""The May evapotranspiration model with MLlib: feature assembly, split,
fit, prediction, metrics, scenario scoring and model persistence."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.least_squares import complete_rows
from isobar.schemas import MODEL_FEATURES, MODEL_LABEL

LOWER_THRESHOLD = 1.5
ADVICE = "Try increasing precipitation_hours or decreasing sunshine_duration."


def select_complete_cases(df: DataFrame, features=MODEL_FEATURES, label=MODEL_LABEL, keep=()) -> DataFrame:
    """Project the features, the label and ``keep``; drop rows where any
    feature or the label is NULL or NaN."""
    cols = list(keep) + list(features) + [label]
    return complete_rows(df.select(*cols), list(features) + [label])


def assemble_features(df: DataFrame, features=MODEL_FEATURES, output: str = "features") -> DataFrame:
    """Pack the features, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)


def key_holdout(location_id="location_id", year="year", day="day"):
    """Deterministic hold-out flag: ``(location_id*7 + year*3 + day + 42) mod
    5 = 0``.  Unlike a seeded random split it does not depend on how the
    rows are partitioned."""
    return F.pmod(F.col(location_id) * 7 + F.col(year) * 3 + F.col(day) + 42, F.lit(5)) == 0


def split_train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key=None):
    """Split into ``(train, test)``: a seeded random split of about
    ``1 - test_fraction`` / ``test_fraction``, or, when ``key`` is a hold-out
    Column such as :func:`key_holdout`, a split on that flag."""
    if key is not None:
        return df.where(~key), df.where(key)
    train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    return train, test


def fit_regression(train: DataFrame, label: str = MODEL_LABEL, features_col: str = "features") -> LinearRegressionModel:
    """Ordinary least squares with intercept and no regularisation (MLlib's
    normal-equation solver: one aggregation pass, solved on the driver)."""
    lr = LinearRegression(featuresCol=features_col, labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    return lr.fit(train)


def predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``."""
    return model.transform(df)


def regression_metrics(predictions: DataFrame, label: str = MODEL_LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: ``RMSE`` = sqrt(SSE / n) and ``R2`` = 1 - SSE / SST with SST
    about the mean of the evaluated rows, in one aggregation pass."""
    err = F.col(label).cast("double") - F.col(prediction)
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    return stats.select(
        F.sqrt("mse").alias("RMSE"),
        F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("R2"),
    )


def classify_prediction(df: DataFrame, prediction: str = "prediction", threshold: float = LOWER_THRESHOLD) -> DataFrame:
    """``lower`` when the prediction is strictly under the threshold (exactly
    the threshold is not lower); ``advice`` for the others."""
    p = F.col(prediction)
    lower = p < F.lit(threshold)
    return df.withColumns({"lower": lower, "advice": F.when(~lower, F.lit(ADVICE))})


def score_scenarios(coefficients: dict, scenarios: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Predict for hypothetical inputs as given (no unit repair); NULL when
    any input is NULL, then classify against the threshold."""
    p = F.lit(float(coefficients["intercept"]))
    for f in features:
        p = p + F.lit(float(coefficients[f"coef_{f}"])) * F.col(f).cast("double")
    scored = scenarios.withColumn("prediction", p)
    return classify_prediction(scored)


def model_coefficients(model: LinearRegressionModel, features=MODEL_FEATURES) -> dict:
    """Intercept and ``coef_<feature>`` of a fitted model as plain floats."""
    out = {"intercept": float(model.intercept)}
    for f, c in zip(features, model.coefficients.toArray().tolist()):
        out[f"coef_{f}"] = float(c)
    return out


def save_model(model: LinearRegressionModel, path: str, overwrite: bool = False) -> bool:
    """Save the model; returns False when a saved model already exists at
    ``path`` and is kept.  Any other save failure is raised."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    try:
        writer.save(path)
        return True
    except Exception as exc:
        if "already exists" not in str(exc):
            raise
        LinearRegressionModel.load(path)
        return False


def stage_count_columns(month: int = 5, key=None) -> list:
    """Aggregates counting the rows left after each preparation step:
    loaded, in_month, complete and, with a hold-out ``key``, train and
    test."""
    in_month = F.col("month") == month
    complete = None
    for c in list(MODEL_FEATURES) + [MODEL_LABEL]:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = ok if complete is None else complete & ok
    complete = in_month & complete
    aggs = [
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.coalesce(in_month, F.lit(False))).alias("in_month"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("complete"),
    ]
    if key is not None:
        aggs += [
            F.count_if(F.coalesce(complete & ~key, F.lit(False))).alias("train"),
            F.count_if(F.coalesce(complete & key, F.lit(False))).alias("test"),
        ]
    return aggs


def stage_row_counts(clean: DataFrame, month: int = 5, key=None) -> DataFrame:
    """Rows left after each preparation step, in one aggregation pass."""
    return clean.agg(*stage_count_columns(month, key))


def features_as_list(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Replace a vector column by an array of doubles for export."""
    return df.withColumn(features_col, vector_to_array(F.col(features_col)))
