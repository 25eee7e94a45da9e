"""Hand-worked edge cases run through the file readers and both read paths.

The station list and weather lines below are made up for the test.  The ten
weather rows carry, in turn: an ISO week 53 in January and a radiation of
exactly 15; two ids sharing a name and a positive rounding tie; a day
before 2014 in ISO week 1 of the next year with no radiation; a tie for the
peak; a negative rounding tie; a station listed twice; an unlisted station;
a bad number; an impossible day; and a station with no name.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from isobar.functions.dates import add_calendar_parts
from isobar.plans.climate import run_radiation, run_weekly_max
from isobar.plans.clean import clean_rows
from isobar.plans.monthly import run_monthly_table_from_files, run_peak_report
from isobar.sources.files import read_locations_csv, read_weather_csv

LOCATIONS = """location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name
0,1.5,10.5,5,3600,Zone/A,100,Alder
1,2.5,11.5,900,3600,Zone/A,100,Birch Hill
2,3.5,12.5,20,3600,Zone/A,100,Old Name
2,3.5,12.5,20,3600,Zone/A,100,Cedar[1]
3,4.5,13.5,7,3600,Zone/A,100,
4,5.5,14.5,8,3600,Zone/A,100,Alder"""

# (id, date, max, mean, hours, radiation); the other 15 fields are 1.
ROWS = [
    ("0", "1/1/2016", "30.0", "25.0", "4", "15.0"),
    ("4", "1/4/2016", "31.0", "25.25", "6", "15.5"),
    ("0", "12/31/2013", "29.0", "24.0", "24", ""),
    ("1", "2/1/2014", "2.0", "-0.25", "10", "20.0"),
    ("1", "2/2/2014", "3.0", "0.0", "0", ""),
    ("2", "3/1/2015", "28.0", "22.0", "3", "10.0"),
    ("9", "1/5/2016", "35.0", "26.0", "24", "16.0"),
    ("0", "1/6/2016", "32.0", "abc", "24", "14.0"),
    ("0", "2/30/2015", "27.0", "21.0", "1", "18.0"),
    ("3", "11/1/2015", "26.0", "20.0", "24", "16.0"),
]

HEADER = (
    "location_id,date,weather_code,temperature_2m_max,temperature_2m_min,temperature_2m_mean,"
    "apparent_temperature_max,apparent_temperature_min,apparent_temperature_mean,daylight_duration,"
    "sunshine_duration,precipitation_sum,rain_sum,precipitation_hours,wind_speed_10m_max,"
    "wind_gusts_10m_max,wind_direction_10m_dominant,shortwave_radiation_sum,et0_fao_evapotranspiration,"
    "sunrise,sunset"
)


def _line(row):
    fields = ["1"] * 21
    fields[0], fields[1], fields[3], fields[5], fields[13], fields[17] = row
    return ",".join(fields)


def _write_inputs(folder):
    os.makedirs(f"{folder}/weather")
    os.makedirs(f"{folder}/locations")
    with open(f"{folder}/weather/weather.csv", "w") as f:
        f.write("\n".join([HEADER] + [_line(r) for r in ROWS]) + "\n")
    with open(f"{folder}/locations/locations.csv", "w") as f:
        f.write(LOCATIONS)
    return f"{folder}/weather", f"{folder}/locations"


def _read_text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_monthly_text_and_peak(spark, scratch):
    weather, locations = _write_inputs(scratch)
    run_monthly_table_from_files(spark, weather, locations, f"{scratch}/monthly")
    assert sorted(_read_text(spark, f"{scratch}/monthly")) == [
        "Alder,2015,2\t1.0,21.0",
        "Alder,2016,1\t10.0,25.13",
        "Birch Hill,2014,2\t10.0,-0.12",
        "Cedar[1],2015,3\t3.0,22.0",
    ]
    run_peak_report(spark, f"{scratch}/monthly", f"{scratch}/peak")
    assert _read_text(spark, f"{scratch}/peak") == ["\t1st month in 2016 had the highest total precipitation of 10.0 hr"]


def test_monthly_text_refuses_existing_output(spark, scratch):
    weather, locations = _write_inputs(scratch)
    run_monthly_table_from_files(spark, weather, locations, f"{scratch}/monthly")
    try:
        run_monthly_table_from_files(spark, weather, locations, f"{scratch}/monthly")
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("an existing output path must not be overwritten")


def _clean(spark, scratch):
    weather, locations = _write_inputs(scratch)
    return clean_rows(read_weather_csv(spark, weather), read_locations_csv(spark, locations))


def test_clean_rows_keep_everything(spark, scratch):
    clean = _clean(spark, scratch)
    assert clean.count() == 11
    assert len(clean.columns) == 32
    bad = clean.where(F.col("location_id") == 0).where(F.col("temperature_max") == 32.0).first()
    assert bad["temperature_mean"] is None and bad["precipitation_hours"] == 24.0
    unknown = clean.where(F.col("location_id") == 9).first()
    assert unknown["city_name"] is None and unknown["latitude"] is None


def test_radiation_share(spark, scratch):
    share = run_radiation(_clean(spark, scratch), f"{scratch}/radiation")
    got = {r["month"]: r["percentage_above_15"] for r in share.collect()}
    assert got == {None: 100.0, 1: 50.0, 2: 100.0, 3: 0.0, 11: 100.0, 12: None}
    csv = spark.read.option("header", True).csv(f"{scratch}/radiation/csv")
    assert csv.columns == ["month", "percentage_above_15"] and csv.count() == 6


def test_weekly_max_order(spark, scratch):
    weekly = run_weekly_max(_clean(spark, scratch), f"{scratch}/weekly")
    assert [tuple(r) for r in weekly.collect()] == [
        (None, None, None, 27.0),
        (2013, 12, 1, 29.0),
        (2014, 2, 5, 3.0),
        (2015, 3, 9, 28.0),
        (2015, 11, 44, 26.0),
        (2016, 1, 1, 35.0),
        (2016, 1, 53, 30.0),
    ]


def test_calendar_of_the_record_gives_902_week_keys(spark):
    import hashlib

    days = spark.sql("select explode(sequence(date'2010-01-01', date'2024-06-08')) as date")
    keys = add_calendar_parts(days).select("year", "month", "week").distinct().orderBy("year", "month", "week")
    rows = keys.collect()
    assert len(rows) == 902
    text = "".join(f"{r.year},{r.month},{r.week}\n" for r in rows)
    assert hashlib.md5(text.encode()).hexdigest() == "80ea689355dd0f9a9d71735a8bc3c470"


def test_sentence_report_from_files(spark, scratch):
    from isobar.plans.monthly import run_monthly_report_from_files

    weather, locations = _write_inputs(scratch)
    run_monthly_report_from_files(spark, weather, locations, f"{scratch}/report")
    assert sorted(_read_text(spark, f"{scratch}/report")) == [
        "Alder had a total precipitation of 1.0 hours with a mean temperature of 21.0 for 2nd month",
        "Alder had a total precipitation of 10.0 hours with a mean temperature of 25.13 for 1st month",
        "Birch Hill had a total precipitation of 10.0 hours with a mean temperature of -0.12 for 2nd month",
        "Cedar[1] had a total precipitation of 3.0 hours with a mean temperature of 22.0 for 3rd month",
    ]


def test_report_key_orders_months_as_text(spark):
    from isobar.operators.monthly import sort_by_report_key

    df = spark.createDataFrame([("A", 2015, m) for m in (2, 10, 1, 12, 11)], "district string, year int, month int")
    assert [r.month for r in sort_by_report_key(df).collect()] == [1, 10, 11, 12, 2]


def test_empty_input_gives_no_peak(spark, scratch):
    from isobar.operators.monthly import peak_precipitation

    empty = spark.createDataFrame([], "district string, year int, month int, total_precipitation_hours double, mean_temperature double")
    assert peak_precipitation(empty).count() == 0
    nan_only = spark.createDataFrame([("A", 2015, 1, float("nan"), 1.0), ("B", 2015, 1, -1.0, 1.0)], empty.schema)
    assert peak_precipitation(nan_only).count() == 0


def test_line_path_oddities(spark, scratch):
    """A header inside the file, rows of 13 and 14 fields, tab-padded
    fields, months 01 and 13 and NaN, through the file-based line path."""
    from isobar.plans.monthly import line_path_from_files

    os.makedirs(f"{scratch}/w")
    os.makedirs(f"{scratch}/l")
    base = ["1"] * 21
    def line(i, d, mean, hours, n=21):
        f = list(base)
        f[0], f[1], f[5], f[13] = i, d, mean, hours
        return ",".join(f[:n])
    lines = [
        HEADER,
        line("0", "01/3/2015", "20.0", "2"),
        line("0", "1/4/2015", "22.0", "3"),
        HEADER,
        line("0", "13/1/2015", "10.0", "1"),
        line("0", "2/1/2015", "10.0", "1", n=13),
        line("0", "2/2/2015", "10.0", "1", n=14),
        line("\t0", "\t2/3/2015", "\t12.0", "\t5"),
        line("0", "2/4/2015", "NaN", "1"),
        line("01", "2/5/2015", "10.0", "1"),
    ]
    with open(f"{scratch}/w/w.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{scratch}/l/l.csv", "w") as f:
        f.write(LOCATIONS)
    rows = line_path_from_files(spark, f"{scratch}/w", f"{scratch}/l")
    got = sorted((r.month, r.temperature_mean) for r in rows.collect())
    assert [m for m, _ in got] == [1, 1, 2, 2, 2, 13]
    assert got[0] == (1, 20.0) and got[1] == (1, 22.0)
    assert any(t != t for _, t in got)


def test_rain_counts_without_hours(spark):
    from isobar.operators.daily import precipitation_consistency

    # made-up readings: more rain than precipitation, once with hours and once without
    rows = [(1, dt.date(2020, 1, 1), 2.0, 1.0, 3.0), (1, dt.date(2020, 1, 2), None, 1.0, 3.0), (2, dt.date(2020, 1, 2), None, 1.0, 3.0)]
    days = spark.createDataFrame(rows, "location_id long, date date, precipitation_hours double, precipitation_sum double, rain_sum double")
    found = precipitation_consistency(days).select("location_id", "judged", "contradictory", "rain_below_sum").collect()
    assert [tuple(r) for r in found] == [(1, 1, 0, 2)]
