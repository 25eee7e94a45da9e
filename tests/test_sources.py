"""File sources on small files written by the test (all values made up)."""

import os

import pytest

from isobar.sources.files import read_district_lookup, read_monthly_text, read_weather_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_weather_csv_binds_by_position_and_keeps_bad_rows(spark, scratch):
    header = ",".join(f"name{i}" for i in range(21))
    full = "1,1/5/2010,2,30.5,20,25,31,21,27,41800,30000,0,0,0,12,30,180.0,17.5,3.5,2010-01-05T06:20,2010-01-05T18:00"
    short = "2,1/6/2010,3,29.0,19,24"
    _write(f"{scratch}/w/a.csv", "\n".join([header, full, short]) + "\n")
    rows = {r.location_id: r for r in read_weather_csv(spark, f"{scratch}/w").collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].wind_direction is None and rows[1].temperature_max == pytest.approx(30.5)
    assert rows[1].sunset == "2010-01-05T18:00"
    assert rows[2].temperature_mean == 24.0 and rows[2].sunset is None


def test_district_lookup_from_csv(spark, scratch):
    _write(
        f"{scratch}/l/l.csv",
        "location_id,a,b,c,d,e,f,city_name\n"
        "1,0,0,0,0,z,0,First\n"
        "2,0,0,0,0,z,0, Spaced \t\n"
        "1,0,0,0,0,z,0,Second\n"
        "3,0,0,0,0,z,0,",
    )
    got = {r.location_id: r.district for r in read_district_lookup(spark, f"{scratch}/l").collect()}
    assert got == {"1": "Second", "2": "Spaced"}


def test_missing_lookup_file_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_district_lookup(spark, f"{scratch}/absent").collect()


def test_monthly_text_skips_lines_without_one_tab(spark, scratch):
    _write(
        f"{scratch}/m/part-0",
        "Alder,2016,1\t10.0,25.13\n"
        "Old, Town,2015,2\t1.0,21.0\n"
        "no tab here\n"
        "two\ttabs\there\n"
        "Birch,2014,2\t1.0E7,-0.12\n",
    )
    got = sorted(tuple(r) for r in read_monthly_text(spark, f"{scratch}/m").collect())
    assert got == [("Alder", 2016, 1, 10.0, 25.13), ("Birch", 2014, 2, 1.0e7, -0.12), ("Old, Town", 2015, 2, 1.0, 21.0)]
