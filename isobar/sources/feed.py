"""Parsing of delivered weather files held as one row per text line.

Three readings of the same lines exist, each with its own bad-data policy:

* :func:`line_status` classifies every line (header, blank, field_count,
  bad_date, bad_number or ok) for validation and quarantine;
* :func:`read_weather_files` binds fields by position like a permissive CSV
  reader, keeping bad fields as NULL;
* :func:`read_weather_lines` is the lenient "line path" of the monthly
  reports, which keeps only the four fields it needs.

All of it is column expressions over ``split``; nothing leaves the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.dates import date_tokens, parse_date
from isobar.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_float, parse_integer
from isobar.functions.text import strip_carriage_return, trim_control, trim_spaces_tabs

__all__ = [
    "BAD_STATUSES",
    "LINE_STATUSES",
    "line_status",
    "read_weather_files",
    "read_weather_lines",
    "strip_carriage_return",
    "typed_weather_fields",
]
from isobar.schemas import FLOAT_FIELDS, INTEGER_FIELDS, WEATHER_FIELDS

HEADER_MARK = "temperature_2m_mean"
FIELD_COUNT = len(WEATHER_FIELDS)
LINE_STATUSES = ["header", "blank", "field_count", "bad_date", "bad_number", "ok"]
BAD_STATUSES = ["blank", "field_count", "bad_date", "bad_number"]

# Numeric fields checked by validation: all but date, sunrise and sunset.
_CHECKED_POSITIONS = [0] + list(range(2, 19))
_INTEGER_POSITIONS = [i for i, (name, _) in enumerate(WEATHER_FIELDS) if name in INTEGER_FIELDS]


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def line_status(line_col: str = "line", line_no_col: str = "line_no") -> Column:
    """Status of a delivered line, the first that applies:

    ``header`` (line 1 or a line naming ``temperature_2m_mean``), ``blank``
    (empty after trimming spaces and tabs), ``field_count`` (not exactly 21
    comma-separated fields), ``bad_date`` (field 1 is no real day written
    ``M/d/yyyy``), ``bad_number`` (a numeric field that is neither empty nor
    a finite decimal, or a fraction in an integer field; NaN is bad), else
    ``ok``.
    """
    line = strip_carriage_return(F.col(line_col))
    fields = _fields(line)
    trimmed = [trim_spaces_tabs(F.get(fields, i)) for i in range(FIELD_COUNT)]
    bad_numbers = [
        (trimmed[i] != "") & ~trimmed[i].rlike(INTEGER_PATTERN if i in _INTEGER_POSITIONS else DECIMAL_PATTERN)
        for i in _CHECKED_POSITIONS
    ]
    any_bad_number = bad_numbers[0]
    for flag in bad_numbers[1:]:
        any_bad_number = any_bad_number | flag
    return (
        F.when((F.col(line_no_col) == 1) | line.contains(HEADER_MARK), F.lit("header"))
        .when(trim_spaces_tabs(line) == "", F.lit("blank"))
        .when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(parse_date(trimmed[1]).isNull(), F.lit("bad_date"))
        .when(any_bad_number, F.lit("bad_number"))
        .otherwise(F.lit("ok"))
    )


def typed_weather_fields(line: Column, trim_text: bool = False, parse_dates: bool = False) -> list:
    """The 21 weather columns bound by position from a comma-separated line.

    Numeric fields are read after trimming spaces and tabs; a field that is
    not a decimal number (NaN accepted) is NULL, as is a fraction in an
    integer field.  Missing fields are NULL and fields past the 21st are
    ignored.  Text fields stay as written unless ``trim_text``; with
    ``parse_dates`` the date is read strictly as ``M/d/yyyy``.
    """
    fields = _fields(line)
    columns = []
    for i, (name, kind) in enumerate(WEATHER_FIELDS):
        raw = F.get(fields, i)
        value = trim_spaces_tabs(raw)
        if name in INTEGER_FIELDS:
            parsed = parse_integer(value, kind)
        elif name in FLOAT_FIELDS:
            parsed = parse_float(value, "float", allow_nan=True)
        elif name == "date" and parse_dates:
            parsed = parse_date(value)
        else:
            parsed = value if trim_text else raw
        columns.append(parsed.alias(name))
    return columns


def read_weather_files(feed: DataFrame) -> DataFrame:
    """Delivered files read by position into the 21 typed weather columns.

    Each delivery ``(file_name, received_at)`` is one file whose line 1 is
    its header.  Every other non-blank line gives one row after dropping one
    trailing carriage return; bad fields are NULL and the row stays, so a
    header or junk line inside a file gives a row of NULLs apart from its
    text fields.  Identical lines loaded twice stay twice.
    """
    line = strip_carriage_return(F.col("line"))
    return feed.where((F.col("line_no") != 1) & (trim_spaces_tabs(line) != "")).select(
        "file_name", "line_no", "received_at", *typed_weather_fields(line)
    )


def read_weather_lines(feed: DataFrame) -> DataFrame:
    """Line-path read: station id, date text, month, year, mean temperature
    and precipitation hours of usable lines.

    Lines naming ``temperature_2m_mean`` or holding fewer than 14 fields
    (trailing empty fields not counted) are skipped.  Fields are trimmed of
    spaces and control characters.  A line is kept only when fields 5 and 13
    are decimal numbers (NaN allowed) and the date's month and year tokens
    are integers; the day is not checked.  The station id stays text, so
    ``01`` and ``1`` differ.
    """
    line = strip_carriage_return(F.col("line"))
    counted = F.split(F.regexp_replace(line, ",+$", ""), ",", -1)
    fields = _fields(line)
    date_text = trim_control(F.get(fields, 1))
    month, year = date_tokens(date_text)
    mean = trim_control(F.get(fields, 5))
    hours = trim_control(F.get(fields, 13))
    return (
        feed.where(~line.contains(HEADER_MARK) & (F.size(counted) >= 14))
        .select(
            "file_name",
            "line_no",
            "received_at",
            trim_control(F.get(fields, 0)).alias("location_id"),
            date_text.alias("date"),
            year.alias("year"),
            month.alias("month"),
            parse_float(mean, "double", allow_nan=True).alias("temperature_mean"),
            parse_float(hours, "double", allow_nan=True).alias("precipitation_hours"),
        )
        .where(
            F.col("year").isNotNull()
            & F.col("month").isNotNull()
            & F.col("temperature_mean").isNotNull()
            & F.col("precipitation_hours").isNotNull()
        )
    )
