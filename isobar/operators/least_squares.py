"""Ordinary least squares with intercept, solved from aggregates.

The fit needs only the means and population covariances of the features
and the label, which Spark computes in one distributed pass with partial
aggregation (and per group, with ``group_cols``).  The small normal system
is then solved by Cramer's rule as Column expressions, so a fit per group
runs inside the same plan, with no data and no loop on the driver.
Centred covariances keep the system well conditioned at any row count.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.schemas import MODEL_FEATURES, MODEL_LABEL

# Relative size of the determinant below which the design is taken to lack
# full rank.
RANK_TOLERANCE = 1e-12


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL and not NaN."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def _cov_name(a: str, b: str) -> str:
    return f"_cov_{a}__{b}"


def moments(df: DataFrame, features=MODEL_FEATURES, label=MODEL_LABEL, group_cols=()) -> DataFrame:
    """Row count, means, and population covariances of features and label,
    per ``group_cols``; values widened to double."""
    cols = list(features) + [label]
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(x[c]).alias(f"_mean_{c}") for c in cols]
    aggs += [F.covar_pop(x[a], x[b]).alias(_cov_name(a, b)) for a, b in combinations_with_replacement(cols, 2)]
    return df.groupBy(*group_cols).agg(*aggs)


def _cov(a: str, b: str, cols) -> Column:
    i, j = sorted((cols.index(a), cols.index(b)))
    return F.col(_cov_name(cols[i], cols[j]))


def _det(m):
    """Determinant of a small square matrix of Columns (Laplace expansion)."""
    if len(m) == 1:
        return m[0][0]
    if len(m) == 2:
        return m[0][0] * m[1][1] - m[0][1] * m[1][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1 :] for row in m[1:]]
        term = m[0][j] * _det(minor)
        total = term if total is None else (total - term if j % 2 else total + term)
    return total


def solve(moment_rows: DataFrame, features=MODEL_FEATURES, label=MODEL_LABEL, keep=()) -> DataFrame:
    """Intercept, coefficients (``coef_<feature>``) and in-sample ``r2`` from
    :func:`moments`.  Fit columns are NULL when the design lacks full rank
    (too few rows, a constant feature or collinear features)."""
    cols = list(features) + [label]
    k = len(features)
    a = [[_cov(features[i], features[j], cols) for j in range(k)] for i in range(k)]
    b = [_cov(f, label, cols) for f in features]
    det = _det(a)
    scale = None
    for i in range(k):
        scale = a[i][i] if scale is None else scale * a[i][i]
    full_rank = (F.col("rows") > k) & (scale > 0) & (F.abs(det) > F.lit(RANK_TOLERANCE) * scale)
    coefs = []
    for j in range(k):
        replaced = [[b[i] if jj == j else a[i][jj] for jj in range(k)] for i in range(k)]
        coefs.append(F.when(full_rank, _det(replaced) / det))
    intercept = F.col(f"_mean_{label}")
    for j, f in enumerate(features):
        intercept = intercept - coefs[j] * F.col(f"_mean_{f}")
    explained = None
    for j in range(k):
        term = coefs[j] * b[j]
        explained = term if explained is None else explained + term
    var_y = _cov(label, label, cols)
    r2 = F.when(full_rank & (var_y > 0), explained / var_y)
    return moment_rows.select(
        *keep,
        "rows",
        intercept.alias("intercept"),
        *[c.alias(f"coef_{f}") for c, f in zip(coefs, features)],
        r2.alias("r2"),
        (var_y - F.coalesce(explained, F.lit(0.0))).alias("_residual_variance"),
    )


def fit(df: DataFrame, features=MODEL_FEATURES, label=MODEL_LABEL, group_cols=()) -> DataFrame:
    """Least-squares fit of ``label`` on ``features`` per ``group_cols``; one
    row per group with ``rows``, ``intercept``, ``coef_*`` and ``r2``."""
    return solve(moments(df, features, label, group_cols), features, label, keep=group_cols)


def prediction(coefficients: dict, features=MODEL_FEATURES) -> Column:
    """``intercept + sum(coef * feature)`` as a Column, from fitted scalars;
    NULL when any input is NULL."""
    expr = F.lit(coefficients["intercept"])
    for f in features:
        expr = expr + F.lit(coefficients[f"coef_{f}"]) * F.col(f).cast("double")
    return expr


def fitted_scalars(fit_row: DataFrame) -> dict:
    """The one-row fit as a dict of plain numbers (a handful of scalars)."""
    row = fit_row.first()
    return row.asDict() if row is not None else {}


def correlations(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every unordered pair of ``columns`` (x before y
    in the given order), with the row count; NULL for a constant column or
    fewer than two rows."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    x = {c: F.col(c).cast("double") for c in columns}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.var_pop(x[c]).alias(f"_var_{c}"))
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.corr(x[a], x[b]).alias(f"_corr_{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("x"),
            F.lit(b).alias("y"),
            F.when(
                (F.col("rows") >= 2) & (F.col(f"_var_{a}") > 0) & (F.col(f"_var_{b}") > 0), F.col(f"_corr_{i}")
            ).alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return stats.select("rows", F.explode(F.array(*rows)).alias("p")).select("p.x", "p.y", "rows", "p.correlation")
