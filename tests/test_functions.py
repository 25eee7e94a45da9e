"""Scalar expressions on small made-up values, odd ones included."""

import math

import pytest
from pyspark.sql import functions as F

from isobar.functions import (
    date_text_class,
    date_tokens,
    month_ordinal,
    number_text,
    parse_date,
    parse_float,
    parse_integer,
    round_hundredths,
    trim_control,
)
from isobar.sources.feed import line_status, read_weather_files, read_weather_lines


def _one(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_is_strict(spark):
    texts = ["1/5/2010", "03/07/2015", "2/30/2015", "2015-03-07", " 1/5/2010", "1/5/10", "13/1/2015", None, "1/5/2010\t"]
    got = _one(spark, texts, "string", parse_date)
    assert [d.isoformat() if d else None for d in got] == [
        "2010-01-05", "2015-03-07", None, None, None, None, None, None, None
    ]


def test_round_hundredths_halves_up(spark):
    got = _one(spark, [1.005, 0.125, -0.125, float("nan"), 25.125, -0.25 / 2], "double", round_hundredths)
    assert got == [1.0, 0.13, -0.12, 0.0, 25.13, -0.12]


def test_number_text_matches_report_format(spark):
    got = _one(spark, [702.0, 25.13, -0.12, 1e7, 1e-4], "double", number_text)
    assert got == ["702.0", "25.13", "-0.12", "1.0E7", "1.0E-4"]


def test_month_ordinal(spark):
    got = _one(spark, [1, 2, 3, 4, 11, 12, 13, 21], "int", month_ordinal)
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21th"]


def test_date_tokens_skip_calendar_check(spark):
    df = spark.createDataFrame([("2/30/2015",), ("03/7/2015",), ("13/1/2015",), (" 1/5/2016\t",), ("2015-03-07",), ("x/1/2015",)], "d string")
    month, year = date_tokens("d")
    got = [tuple(r) for r in df.select(month, year).collect()]
    assert got == [(2, 2015), (3, 2015), (13, 2015), (1, 2016), (None, None), (None, None)]


def test_date_text_class(spark):
    texts = [None, " 1/5/2010", "1/5/2010", "01/5/2010", "2015-03-07", "2/30/2015", "13/1/2015", "0/1/2015", "abc", "1/5/10"]
    got = _one(spark, texts, "string", date_text_class)
    assert got == ["null", "spaced", "plain", "padded", "iso", "impossible", "month_out_of_range", "month_out_of_range", "other", "other"]


def test_number_parsers(spark):
    assert _one(spark, ["12", "+3", "-4", "1.5", "12.0", "abc", "", "NaN"], "string", parse_integer) == [12, 3, -4, None, None, None, None, None]
    got = _one(spark, ["1.5", ".5", "5.", "-2", "NaN", "nan", "n/a", "--", "1.2.3", "1e5"], "string", lambda c: parse_float(c, "double"))
    assert got[:4] == [1.5, 0.5, 5.0, -2.0]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:] == [None, None, None, None]


def test_trim_control_removes_tabs_and_returns(spark):
    assert _one(spark, ["\t Alder \r", "Birch Hill", "  "], "string", trim_control) == ["Alder", "Birch Hill", ""]


# Feed lines made up for the test; the numbers mean nothing.
GOOD = "1,1/5/2010,2,30.1,20.0,25.3,31.0,21.0,27.0,41800.0,30000.0,0.0,0.0,0.0,12.0,30.0,200,17.5,3.5,2010-01-05T06:20,2010-01-05T18:00"


@pytest.mark.parametrize(
    "line_no,line,status",
    [
        (1, GOOD, "header"),
        (5, "location_id,date,weather_code,temperature_2m_max,x,temperature_2m_mean", "header"),
        (5, " \t ", "blank"),
        (5, GOOD + ",extra", "field_count"),
        (5, ",".join(GOOD.split(",")[:14]), "field_count"),
        (5, GOOD.replace("1/5/2010", "2/30/2015"), "bad_date"),
        (5, GOOD.replace("1/5/2010", "2015-03-07"), "bad_date"),
        (5, GOOD.replace(",30.1,", ",NaN,"), "bad_number"),
        (5, GOOD.replace(",30.1,", ",n/a,"), "bad_number"),
        (5, GOOD.replace(",200,", ",200.0,"), "bad_number"),
        (5, GOOD.replace(",30.1,", ",,"), "ok"),
        (5, GOOD.replace(",30.1,", ",\t30.1,") + "\r", "ok"),
        (5, GOOD, "ok"),
    ],
)
def test_line_status(spark, line_no, line, status):
    df = spark.createDataFrame([(line_no, line)], "line_no bigint, line string")
    assert df.select(line_status()).first()[0] == status


def test_typed_and_line_path_reads(spark):
    rows = [
        ("f.csv", 1, "header,row", None),
        ("f.csv", 2, GOOD + "\r", None),
        ("f.csv", 3, GOOD.replace(",25.3,", ",abc,"), None),
        ("f.csv", 4, ",".join(GOOD.split(",")[:13]), None),
        ("f.csv", 5, "", None),
        ("f.csv", 6, GOOD.replace("1,1/5/2010", "01,2/30/2015"), None),
    ]
    feed = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp_ntz")
    typed = {r.line_no: r for r in read_weather_files(feed).collect()}
    assert sorted(typed) == [2, 3, 4, 6]
    assert typed[2].sunset == "2010-01-05T18:00"
    assert typed[3].temperature_mean is None and typed[3].temperature_max == pytest.approx(30.1)
    assert typed[4].precipitation_hours is None and typed[4].rain_sum == 0.0
    lines = {r.line_no: r for r in read_weather_lines(feed).collect()}
    assert sorted(lines) == [2, 6]
    assert lines[6].location_id == "01" and (lines[6].year, lines[6].month) == (2015, 2)


def test_sums_keep_values_outside_the_decimal_range(spark):
    from isobar.functions.numbers import exact_sum, exact_sum_parts

    rows = spark.createDataFrame([("small", 1e-12), ("small", 2e-12), ("large", 1e21), ("plain", 0.1), ("plain", 0.2)], "k string, x double")
    sums = rows.groupBy("k").agg(*exact_sum_parts("x", "x")).select("k", exact_sum("x").alias("total"))
    assert {r.k: r.total for r in sums.collect()} == {"small": pytest.approx(3e-12, abs=0, rel=1e-9), "large": 1e21, "plain": 0.3}
