"""Date expressions for the landed ``M/d/yyyy`` date text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.text import trim_spaces_tabs

# Month and day of one or two digits, a four-digit year, nothing else.
STRICT_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
UNPADDED_DATE_PATTERN = r"^[1-9][0-9]?/[1-9][0-9]?/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASHED_INTEGERS_PATTERN = r"^[0-9]+/[0-9]+/[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = "M/d/yyyy") -> Column:
    """Read date text strictly as ``M/d/yyyy``; anything else is NULL.

    Surrounding blanks, two-digit years, ISO text and impossible days such
    as 2/30/2015 all give NULL rather than an error, whatever the session's
    ANSI setting.
    """
    text = _col(c)
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.try_to_date(text, fmt))


def add_calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add calendar ``year``, ``month``, ISO-8601 ``week`` and ``day``.

    Years and months are calendar ones while weeks are ISO ones, so early
    January may fall in week 52 or 53 and late December in week 1.
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "week": F.weekofyear(d),
            "day": F.dayofmonth(d),
        }
    )


# Date text for the line path: after trimming spaces and control
# characters, at least three '/'-separated tokens whose first (month) and
# third (year) are integers; the day token and any further ones are free.
_EDGE = r"[\p{Cntrl}\x80-\x9f ]"
DATE_TOKENS_PATTERN = rf"^{_EDGE}*([+-]?[0-9]+)/[^/]*/([+-]?[0-9]+)(?:/.*|{_EDGE}*)$"


def date_tokens(c):
    """Month and year from the '/'-separated tokens 0 and 2 of the trimmed
    date text, with no calendar check: 2/30/2015 is February 2015 and month
    13 stays.  Returns ``(month, year)`` columns, NULL unless both tokens are
    integers and there are at least three tokens.  One anchored regular
    expression does the trimming, splitting and checking."""
    text = _col(c)
    month = F.regexp_extract(text, DATE_TOKENS_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(text, DATE_TOKENS_PATTERN, 2).try_cast("int")
    return month, year


def date_text_class(c) -> Column:
    """Shape of a date text, the first that applies: null, spaced, plain,
    padded, iso, impossible, month_out_of_range, other."""
    text = _col(c)
    strict = parse_date(text)
    iso_day = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    parts = F.split(text, "/", -1)
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    slashed = text.rlike(SLASHED_INTEGERS_PATTERN)
    real_day = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(trim_spaces_tabs(text) != text, F.lit("spaced"))
        .when(strict.isNotNull() & text.rlike(UNPADDED_DATE_PATTERN), F.lit("plain"))
        .when(strict.isNotNull(), F.lit("padded"))
        .when(iso_day.isNotNull(), F.lit("iso"))
        .when(slashed & month.between(1, 12) & day.between(1, 31) & real_day.isNull(), F.lit("impossible"))
        .when(slashed & ((month == 0) | (month > 12)), F.lit("month_out_of_range"))
        .otherwise(F.lit("other"))
    )
