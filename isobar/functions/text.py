"""Text expressions: trimming rules and the report sentences."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.numbers import number_text

# Leading and trailing spaces or control characters (what Java's
# String.trim removes, plus DEL and the C1 controls).
_CONTROL_EDGES = r"^[\p{Cntrl}\x80-\x9f ]+|[\p{Cntrl}\x80-\x9f ]+$"
_SPACE_TAB_EDGES = r"^[ \t]+|[ \t]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Remove spaces and control characters at both ends.

    Spark's ``trim`` removes only spaces, so tabs and carriage returns would
    survive it.
    """
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def trim_spaces_tabs(c) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(_col(c), _SPACE_TAB_EDGES, "")


def strip_carriage_return(c) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(_col(c), "\r$", "")


def month_ordinal(c) -> Column:
    """``1st``, ``2nd``, ``3rd``; every other number takes ``th`` (11th, 12th)."""
    m = _col(c)
    suffix = F.when(m == 1, F.lit("st")).when(m == 2, F.lit("nd")).when(m == 3, F.lit("rd")).otherwise(F.lit("th"))
    return F.concat(m.cast("string"), suffix)


def monthly_sentence(district, hours, mean, month) -> Column:
    """``{district} had a total precipitation of {hours} hours with a mean
    temperature of {mean} for {ordinal} month``; the year is not named."""
    return F.concat(
        _col(district),
        F.lit(" had a total precipitation of "),
        number_text(hours),
        F.lit(" hours with a mean temperature of "),
        number_text(mean),
        F.lit(" for "),
        month_ordinal(month),
        F.lit(" month"),
    )


def peak_sentence(month, year, hours) -> Column:
    """``{ordinal} month in {year} had the highest total precipitation of
    {hours} hr``; the district is not named."""
    return F.concat(
        month_ordinal(month),
        F.lit(" month in "),
        _col(year).cast("string"),
        F.lit(" had the highest total precipitation of "),
        number_text(hours),
        F.lit(" hr"),
    )
