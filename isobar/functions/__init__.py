"""Column expressions: date parsing, number parsing and rounding, report text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from isobar.functions.dates import (
    add_calendar_parts,
    date_text_class,
    date_tokens,
    parse_date,
)
from isobar.functions.numbers import (
    decimal_value,
    flag_above,
    is_number,
    number_text,
    parse_float,
    parse_integer,
    round_hundredths,
)
from isobar.functions.text import (
    month_ordinal,
    monthly_sentence,
    peak_sentence,
    strip_carriage_return,
    trim_control,
    trim_spaces_tabs,
)

__all__ = [
    "add_calendar_parts",
    "date_text_class",
    "date_tokens",
    "decimal_value",
    "flag_above",
    "is_number",
    "month_ordinal",
    "monthly_sentence",
    "number_text",
    "parse_date",
    "parse_float",
    "parse_integer",
    "peak_sentence",
    "round_hundredths",
    "strip_carriage_return",
    "trim_control",
    "trim_spaces_tabs",
]
