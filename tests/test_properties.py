"""Properties of the scalar rules on generated values, each batch checked
in one Spark job against a plain Python statement of the rule."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isobar.functions import date_tokens, parse_date, round_hundredths

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.floats(min_value=-1e6, max_value=1e6), st.just(float("nan"))), min_size=1, max_size=300))
def test_round_hundredths_is_floor_of_scaled_plus_half(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_hundredths("x")).collect()]
    for x, g in zip(xs, got):
        expected = 0.0 if math.isnan(x) else math.floor(x * 100 + 0.5) / 100.0
        assert g == expected, (x, g, expected)


_texts = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 14), st.integers(0, 33), st.integers(1, 12000)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 31), st.integers(1900, 2100)),
    st.text(alphabet="0123456789/- \t", max_size=12),
)


def _strict(text):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(_texts, min_size=1, max_size=300))
def test_parse_date_matches_strict_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [_strict(t) for t in texts]


def _tokens(text):
    trimmed = text.strip("".join(chr(c) for c in range(33)) + "\x7f")
    parts = trimmed.split("/")
    if len(parts) < 3:
        return (None, None)
    ok = [re.fullmatch(r"[+-]?[0-9]+", p) for p in (parts[0], parts[2])]
    if not all(ok):
        return (None, None)
    m, y = int(parts[0]), int(parts[2])
    if abs(m) >= 2**31 or abs(y) >= 2**31:
        return (None, None)
    return (m, y)


@SETTINGS
@given(st.lists(st.one_of(_texts, st.text(alphabet="0123456789/+- \tab", max_size=14)), min_size=1, max_size=300))
def test_date_tokens_match_split_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    month, year = date_tokens("t")
    got = [tuple(r) for r in df.select(month, year).collect()]
    assert got == [_tokens(t) for t in texts]


_INTEGER_POSITIONS = {0, 2, 16}
_field = st.sampled_from(["12", "-3", "+4", "7.5", "0.0", ".5", "", " 8 ", "\t9", "NaN", "nan", "n/a", "--", "abc", "1.2.3", "1e5"])
_day = st.sampled_from(["1/5/2010", "03/07/2015", "2/30/2015", "2015-03-07", " 4/5/2016\t", "13/1/2015", "1/5/10", ""])


def _status(line_no, line):
    line = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or "temperature_2m_mean" in line:
        return "header"
    if line.strip(" \t") == "":
        return "blank"
    fields = line.split(",")
    if len(fields) != 21:
        return "field_count"
    if _strict(fields[1].strip(" \t")) is None:
        return "bad_date"
    for i in [0] + list(range(2, 19)):
        v = fields[i].strip(" \t")
        if v == "":
            continue
        pattern = r"[+-]?[0-9]+" if i in _INTEGER_POSITIONS else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
        if not re.fullmatch(pattern, v):
            return "bad_number"
    return "ok"


_lines = st.builds(
    lambda n, fields, day, cr, line_no: (line_no, ",".join([fields[0], day] + fields[1:n]) + ("\r" if cr else "")),
    st.integers(12, 22),
    st.lists(_field, min_size=21, max_size=21),
    _day,
    st.booleans(),
    st.integers(1, 4),
)


@SETTINGS
@given(st.lists(_lines, min_size=1, max_size=300))
def test_line_status_matches_rules(spark, lines):
    from isobar.sources.feed import line_status

    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = [r[0] for r in df.select(line_status()).collect()]
    assert got == [_status(n, text) for n, text in lines]
