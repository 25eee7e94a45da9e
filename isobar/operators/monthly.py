"""Monthly district figures by the line-path rules.

A reading counts when its station has a district, its mean temperature and
precipitation hours are present (NaN is a number) and its date text yields
integer month and year tokens; the day is never checked.  Measures count at
their written decimal value.  Districts are names, so stations sharing a
name merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.dates import date_tokens
from isobar.functions.numbers import decimal_value, exact_mean_hundredths, exact_sum, exact_sum_parts
from isobar.operators.locations import attach_district

MONTHLY_COLUMNS = ["district", "year", "month", "total_precipitation_hours", "mean_temperature"]


def add_date_tokens(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``month`` and ``year`` from the tokens of the date text, with no
    calendar check (see :func:`isobar.functions.dates.date_tokens`)."""
    month, year = date_tokens(date_col)
    return df.withColumns({"year": year, "month": month})


def drop_bad_records(df: DataFrame) -> DataFrame:
    """Drop the whole reading when its mean temperature, precipitation hours,
    year or month is missing or did not parse (NaN counts as a number)."""
    return df.where(
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("temperature_mean").isNotNull()
        & F.col("precipitation_hours").isNotNull()
    )


def line_path_readings(observations: DataFrame) -> DataFrame:
    """Readings kept by the line-path rules: ``location_id``, ``year``,
    ``month`` from the date tokens, and the two measures as doubles at their
    written decimal value."""
    tokens = add_date_tokens(observations.select("location_id", "date", "temperature_mean", "precipitation_hours"))
    typed = tokens.select(
        "location_id",
        "year",
        "month",
        decimal_value("temperature_mean").alias("temperature_mean"),
        decimal_value("precipitation_hours").alias("precipitation_hours"),
    )
    return drop_bad_records(typed)


def filter_since_year(df: DataFrame, year: int = 2014) -> DataFrame:
    """Keep ``year >= year``; there is no upper bound."""
    return df.where(F.col("year") >= year)


def filter_month(df: DataFrame, month: int = 5, col: str = "month") -> DataFrame:
    """Keep one calendar month across all years."""
    return df.where(F.col(col) == month)


def monthly_sum_parts(readings: DataFrame, keys=("district", "year", "month")) -> DataFrame:
    """Per key, the additive parts of the hour total and the temperature
    mean (see :func:`isobar.functions.numbers.exact_sum_parts`)."""
    return readings.groupBy(*keys).agg(
        *exact_sum_parts("precipitation_hours", "h"), *exact_sum_parts("temperature_mean", "t")
    )


def monthly_from_parts(parts: DataFrame) -> DataFrame:
    """The monthly district table from additive parts."""
    return parts.select(
        "district",
        "year",
        "month",
        exact_sum("h").alias("total_precipitation_hours"),
        exact_mean_hundredths("t").alias("mean_temperature"),
    )


def district_monthly(readings: DataFrame) -> DataFrame:
    """The monthly district table: sum of hours and the mean temperature
    rounded to hundredths with halves up (NaN gives 0.0).

    Sums are taken exactly over the written decimal values, so neither the
    total nor a rounding at an exact half depends on the order in which
    partial sums meet.
    """
    return monthly_from_parts(monthly_sum_parts(readings))


def report_key(district="district", year="year", month="month"):
    """The text ``district,year,month`` that orders the monthly outputs, so
    months run 1, 10, 11, 12, 2..."""
    return F.concat_ws(",", F.col(district), F.col(year).cast("string"), F.col(month).cast("string"))


def sort_by_report_key(df: DataFrame) -> DataFrame:
    """Order by the report key text."""
    return df.orderBy(report_key())


def monthly_from_observations(observations: DataFrame, lookup: DataFrame, since_year: int = 2014) -> DataFrame:
    """Line-path readings since ``since_year`` with their district."""
    readings = filter_since_year(line_path_readings(observations), since_year)
    return attach_district(readings, lookup, "inner")


def peak_precipitation(monthly: DataFrame) -> DataFrame:
    """The single district-month with the most precipitation hours.

    NaN totals and totals at or below -1 never win; ties go to the first
    report key.  Empty input gives no row.  Planned as a top-1
    (TakeOrderedAndProject), so no task ever sees all candidates.
    """
    total = F.col("total_precipitation_hours")
    candidates = monthly.where(~F.isnan(total) & (total > -1))
    return candidates.orderBy(total.desc(), report_key()).limit(1)
