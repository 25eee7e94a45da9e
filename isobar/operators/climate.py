"""Climate aggregations: radiation shares, weekly maxima and the district,
station and network summaries over deduplicated daily readings.

Aggregates that ignore NaN do so by nulling NaN before aggregating, since
Spark would otherwise propagate it through sums and rank it above every
number in maxima.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.numbers import flag_above


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(c) -> Column:
    """The value, or NULL when it is NaN."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def high_radiation_share(df: DataFrame, keys=("month",), threshold: float = 15.0, value: str = "shortwave_radiation") -> Column:
    """Percentage of rows above ``threshold`` among rows with a value, per
    ``keys``: the ratio first, then times 100.  Exactly the threshold is not
    above, NaN is above, and a group with no value gives NULL."""
    share = F.try_divide(F.sum(flag_above(value, threshold)), F.count(value)) * F.lit(100.0)
    return df.groupBy(*keys).agg(share.alias(f"percentage_above_{int(threshold)}"))


def radiation_share_with_counts(df: DataFrame, keys, threshold: float = 15.0) -> DataFrame:
    """Like :func:`high_radiation_share`, with the group's reading count."""
    share = F.try_divide(F.sum(flag_above("shortwave_radiation", threshold)), F.count("shortwave_radiation"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        (share * F.lit(100.0)).alias(f"percentage_above_{int(threshold)}"),
    )


def weekly_max_temperature(df: DataFrame, keys=()) -> DataFrame:
    """Highest ``temperature_max`` per calendar year, month and ISO week (and
    ``keys``).  NULLs are ignored; NaN ranks above every number, as in
    Spark's ordering."""
    return df.groupBy(*keys, "year", "month", "week").agg(F.max("temperature_max").alias("weekly_max_temp"))


def sort_by_calendar(df: DataFrame) -> DataFrame:
    """Ascending numeric sort on year, month and week, NULLs first."""
    return df.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("week").asc_nulls_first())


def hottest_week(weekly: DataFrame) -> DataFrame:
    """Per year, the (month, week) with the largest weekly maximum; ties to
    the smallest month, then week."""
    t = F.col("weekly_max_temp")
    candidates = weekly.where(F.col("year").isNotNull() & t.isNotNull() & ~F.isnan(t))
    best = F.max(F.struct(t.alias("t"), (-F.col("month")).alias("m"), (-F.col("week")).alias("w"))).alias("b")
    return candidates.groupBy("year").agg(best).select(
        "year",
        (-F.col("b.m")).alias("month"),
        (-F.col("b.w")).alias("week"),
        F.col("b.t").alias("weekly_max_temp"),
    )
