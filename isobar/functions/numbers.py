"""Number expressions: strict parsing of text fields, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number with an optional sign; a fraction is not an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Not-a-number, in any letter case.
NAN_PATTERN = r"^(?i)nan$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c, allow_nan: bool = False) -> Column:
    """True when the text is a finite decimal number (or NaN if allowed)."""
    text = _col(c)
    ok = text.rlike(DECIMAL_PATTERN)
    return (ok | text.rlike(NAN_PATTERN)) if allow_nan else ok


def parse_float(c, kind: str = "float", allow_nan: bool = True) -> Column:
    """Text to a float (or double); anything but a decimal number is NULL."""
    text = _col(c)
    return F.when(is_number(text, allow_nan), text.try_cast(kind))


def parse_integer(c, kind: str = "int") -> Column:
    """Text to an integer; fractions, words and overflow are NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def decimal_value(c) -> Column:
    """A float column at its written decimal value as a double.

    Widening float 27.3 directly gives 27.299999237...; going through its
    shortest text gives 27.3, the value that was written.
    """
    return _col(c).cast("string").cast("double")


def round_hundredths(c) -> Column:
    """Round to two decimals with halves toward +infinity; NaN gives 0.0.

    This is floor(x * 100 + 0.5) / 100, which differs from both ``round``
    (halves away from zero) and ``bround`` (halves to even).
    """
    return F.floor(_col(c) * 100 + 0.5).cast("double") / F.lit(100.0)


def number_text(c) -> Column:
    """Shortest round-trip decimal text of a double: ``702.0``, ``25.13``,
    ``1.0E7``."""
    return _col(c).cast("double").cast("string")


def flag_above(c, threshold: float = 15.0) -> Column:
    """1 when strictly above the threshold, 0 when not, NULL for NULL.

    Spark orders NaN above every number, so NaN counts as above.
    """
    return (_col(c) > F.lit(threshold)).cast("int")


# Decimal type for exact sums of written values: ten decimals, up to 1e20.
EXACT_DECIMAL = "decimal(30,10)"


def exact_decimal(c) -> Column:
    """A double at its shortest written decimal, as an exact decimal; NULL
    for NaN, infinities and values with more digits than :data:`EXACT_DECIMAL`
    holds on either side."""
    written = _col(c).cast("string")
    exact = written.try_cast(EXACT_DECIMAL)
    return F.when(exact.cast("double") == written.try_cast("double"), exact)


def exact_sum_parts(c, prefix: str) -> list:
    """Aggregates from which :func:`exact_sum` and :func:`exact_mean` are
    rebuilt: the exact decimal sum of finite values, the count of values,
    the count of values that are not finite decimals, and the plain double
    sum.  All of them add up across partial results, so the totals do not
    depend on how rows are split or ordered."""
    x = _col(c)
    d = exact_decimal(x)
    return [
        F.sum(d).alias(f"{prefix}_exact"),
        F.count(x).alias(f"{prefix}_n"),
        F.count_if(x.isNotNull() & d.isNull()).alias(f"{prefix}_inexact"),
        F.sum(x).alias(f"{prefix}_double"),
    ]


def merge_sum_parts(prefix: str) -> list:
    """Aggregates that merge :func:`exact_sum_parts` columns."""
    return [
        F.sum(f"{prefix}_exact").alias(f"{prefix}_exact"),
        F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
        F.sum(f"{prefix}_inexact").alias(f"{prefix}_inexact"),
        F.sum(f"{prefix}_double").alias(f"{prefix}_double"),
    ]


def exact_sum(prefix: str) -> Column:
    """Sum of written decimal values, exact unless a NaN, an infinity or an
    oversized value forces the plain double sum."""
    return F.when(F.col(f"{prefix}_inexact") > 0, F.col(f"{prefix}_double")).otherwise(
        F.col(f"{prefix}_exact").cast("double")
    )


def exact_mean_hundredths(prefix: str) -> Column:
    """Mean of written decimal values rounded to hundredths with halves
    toward +infinity, computed exactly; falls back to the double mean (NaN
    giving 0.0) when a value is not a finite decimal."""
    n = F.col(f"{prefix}_n")
    double_mean = F.col(f"{prefix}_double") / n
    exact_mean = F.col(f"{prefix}_exact") / n
    exact_rounded = F.floor(exact_mean * 100 + F.lit(0.5)).cast("double") / F.lit(100.0)
    return F.when(n == 0, F.lit(None).cast("double")).when(
        F.col(f"{prefix}_inexact") > 0, round_hundredths(double_mean)
    ).otherwise(exact_rounded)
