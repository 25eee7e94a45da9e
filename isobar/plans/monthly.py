"""Monthly district jobs of the line path: the key/value table, the
sentence report and the peak report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.text import monthly_sentence, peak_sentence
from isobar.operators.locations import attach_district, district_lookup
from isobar.functions.numbers import exact_mean_hundredths, exact_sum
from isobar.operators.monthly import (
    MONTHLY_COLUMNS,
    district_monthly,
    monthly_sum_parts,
    filter_since_year,
    monthly_from_observations,
    peak_precipitation,
    sort_by_report_key,
)
from isobar.plans.clean import clean_rows
from isobar.plans.ingest import READ_WEATHER_LINES_SQL, first_deliveries
from isobar.session import run_dir
from isobar.sinks import write_monthly_text, write_parquet, write_report_text
from isobar.sources.feed import read_weather_lines as read_line_records
from isobar.sources.files import read_district_lookup, read_monthly_text, read_weather_text_lines
from isobar.sources.tables import read_feed_lines, read_locations, read_observations

# DuckDB SQL of the line path, over the views ``observations`` and
# ``locations``: the district lookup, the date tokens and the kept readings.
LINE_PATH_CTES_SQL = """
with names as (
  select location_id, regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as district, listed_at
  from locations
), lookup as (
  select location_id, arg_max(district, listed_at) as district
  from names where district <> '' group by location_id
), toks as (
  select location_id,
         string_split(regexp_replace(date, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g'), '/') as p,
         cast(cast(temperature_mean as varchar) as double) as t,
         cast(cast(precipitation_hours as varchar) as double) as h,
         try_cast(cast(temperature_mean as varchar) as decimal(30,10)) as te,
         try_cast(cast(precipitation_hours as varchar) as decimal(30,10)) as he
  from observations
), rows as (
  select location_id, try_cast(p[1] as integer) as month, try_cast(p[3] as integer) as year, t, h, te, he
  from toks
  where len(p) >= 3 and regexp_matches(p[1], '^[+-]?[0-9]+$') and regexp_matches(p[3], '^[+-]?[0-9]+$')
    and t is not null and h is not null
)
"""

# Reference SQL (DuckDB) for the monthly district table: exact decimal sums
# and a half-up rounded mean computed with integer floor division.
MONTHLY_DISTRICT_TABLE_SQL = LINE_PATH_CTES_SQL + """select district, year, month,
       case when nh > nhe then sh else she::double end as total_precipitation_hours,
       case when nt > nte then (case when isnan(mean_t) then 0.0 else floor(mean_t * 100 + 0.5)::double / 100 end)
            when a >= 0 then (a // b)::double / 100
            else (-((-a + b - 1) // b))::double / 100 end as mean_temperature
from (
  select *, ste_scaled * 200 + nte * 10000000000 as a, 2 * nte * 10000000000 as b
  from (
    select l.district, cast(r.year as integer) as year, cast(r.month as integer) as month,
           count(r.t) as nt, count(r.te) as nte, avg(r.t) as mean_t,
           (sum(r.te) * 10000000000)::hugeint as ste_scaled,
           count(r.h) as nh, count(r.he) as nhe, sum(r.h) as sh, sum(r.he) as she
    from rows r join lookup l using (location_id)
    where r.year >= 2014
    group by all
  )
)
"""


def monthly_table(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """The monthly district table, ordered by the report key."""
    readings = monthly_from_observations(observations, district_lookup(locations))
    return sort_by_report_key(district_monthly(readings)).select(*MONTHLY_COLUMNS)


def run_monthly_table(observations: DataFrame, locations: DataFrame, out: str) -> DataFrame:
    """Write the monthly key/value text; fails if ``out`` exists."""
    monthly = monthly_table(observations, locations)
    write_monthly_text(monthly, out)
    return monthly


def monthly_report(monthly: DataFrame) -> DataFrame:
    """One English sentence per district-month, year kept as a column."""
    sentence = monthly_sentence("district", "total_precipitation_hours", "mean_temperature", "month")
    return sort_by_report_key(monthly).select("district", "year", "month", sentence.alias("sentence"))


def run_monthly_report(observations: DataFrame, locations: DataFrame, out: str) -> DataFrame:
    """Write the sentence report, one line per district-month; fails if
    ``out`` exists."""
    report = monthly_report(monthly_table(observations, locations))
    write_report_text(report, out)
    return report


def peak_report(monthly: DataFrame) -> DataFrame:
    """The peak district-month with its report sentence."""
    peak = peak_precipitation(monthly)
    return peak.select(
        "district",
        "year",
        "month",
        "total_precipitation_hours",
        peak_sentence("month", "year", "total_precipitation_hours").alias("sentence"),
    )


def run_peak_report(spark: SparkSession, monthly_text: str, out: str) -> DataFrame:
    """Read the monthly key/value text back, pick the peak and write one
    line: a tab, then the sentence; fails if ``out`` exists."""
    report = peak_report(read_monthly_text(spark, monthly_text))
    write_report_text(report, out, leading_tab=True)
    return report


def stored_monthly(monthly: DataFrame, path: str) -> DataFrame:
    """Write monthly rows as Parquet and read them back in the order of the report key.

    Texts and results then come from the same aggregation, and rows keep names that
    the key/value text cannot hold, such as one with a tab.
    """
    write_parquet(monthly, path)
    return sort_by_report_key(monthly.sparkSession.read.parquet(path))


def monthly_district_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: write the monthly key/value text and return its rows."""
    out = run_dir(spark, "monthly_district_table")
    monthly = stored_monthly(monthly_table(read_observations(spark, source_dir), read_locations(spark, source_dir)), f"{out}/rows")
    write_monthly_text(monthly, f"{out}/text")
    return monthly


def monthly_district_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: write the sentence report and return it with its key columns."""
    out = run_dir(spark, "monthly_district_report")
    monthly = stored_monthly(monthly_table(read_observations(spark, source_dir), read_locations(spark, source_dir)), f"{out}/rows")
    report = monthly_report(monthly)
    write_report_text(report, f"{out}/text")
    return report


def peak_precipitation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: monthly text, then the peak report read from it."""
    base = run_dir(spark, "peak_precipitation_report")
    run_monthly_table(read_observations(spark, source_dir), read_locations(spark, source_dir), f"{base}/monthly")
    report = run_peak_report(spark, f"{base}/monthly", f"{base}/peak")
    return report


def line_path_from_files(spark: SparkSession, weather_path: str, locations_path: str) -> DataFrame:
    """Line-path readings straight from delivered CSV files, with districts
    from the station list CSV.

    The station id stays trimmed text on both sides, so ``01`` does not
    match ``1``; when the list names an id twice, its last line wins.
    """
    raw = read_weather_text_lines(spark, weather_path)
    feed = raw.select(
        "file_name",
        F.col("position").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        "line",
    )
    readings = filter_since_year(read_line_records(feed))
    lookup = read_district_lookup(spark, locations_path)
    return attach_district(readings, lookup, "inner")


def run_monthly_table_from_files(spark: SparkSession, weather_path: str, locations_path: str, out: str) -> DataFrame:
    """The monthly key/value text computed from delivered CSV files; fails
    if ``out`` exists."""
    monthly = sort_by_report_key(district_monthly(line_path_from_files(spark, weather_path, locations_path)))
    monthly = monthly.select(*MONTHLY_COLUMNS)
    write_monthly_text(monthly, out)
    return monthly


def run_monthly_report_from_files(spark: SparkSession, weather_path: str, locations_path: str, out: str) -> DataFrame:
    """The sentence report computed from delivered CSV files."""
    monthly = district_monthly(line_path_from_files(spark, weather_path, locations_path))
    report = monthly_report(monthly)
    write_report_text(report, out)
    return report


def monthly_table_from_feed(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """The monthly district table from delivered files by the line-path
    rules: each line of the earliest delivery of a file counts once, and
    station ids match as trimmed text, so ``01`` is not station 1."""
    readings = first_deliveries(feed, read=lambda lines: filter_since_year(read_line_records(lines)))
    lookup = district_lookup(locations).select(F.col("location_id").cast("string").alias("location_id"), "district")
    named = attach_district(readings, lookup, "inner")
    return sort_by_report_key(district_monthly(named)).select(*MONTHLY_COLUMNS)


def monthly_district_table_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the monthly district table computed from the delivered files,
    written as key/value text."""
    out = run_dir(spark, "monthly_district_table_from_feed")
    monthly = stored_monthly(monthly_table_from_feed(read_feed_lines(spark, source_dir), read_locations(spark, source_dir)), f"{out}/rows")
    write_monthly_text(monthly, f"{out}/text")
    return monthly


# Reference SQL (DuckDB) for the sentence report, over ``observations`` and
# ``locations``.
MONTHLY_DISTRICT_REPORT_SQL = "with monthly as (" + MONTHLY_DISTRICT_TABLE_SQL + """)
select district, year, month,
       district || ' had a total precipitation of ' || total_precipitation_hours::varchar
         || ' hours with a mean temperature of ' || mean_temperature::varchar || ' for '
         || month::varchar || case month when 1 then 'st' when 2 then 'nd' when 3 then 'rd' else 'th' end || ' month' as sentence
from monthly
"""

# Reference SQL (DuckDB) for the peak report, over ``observations`` and
# ``locations``.
PEAK_PRECIPITATION_REPORT_SQL = "with monthly as (" + MONTHLY_DISTRICT_TABLE_SQL + """)
select district, year, month, total_precipitation_hours,
       month::varchar || case month when 1 then 'st' when 2 then 'nd' when 3 then 'rd' else 'th' end || ' month in '
         || year::varchar || ' had the highest total precipitation of ' || total_precipitation_hours::varchar || ' hr' as sentence
from monthly
where not isnan(total_precipitation_hours) and total_precipitation_hours > -1
order by total_precipitation_hours desc, district || ',' || year::varchar || ',' || month::varchar
limit 1
"""


# Reference SQL (DuckDB) for the reconciliation of the two read paths, over
# ``observations`` and ``locations``.
MONTHLY_PATH_RECONCILIATION_SQL = LINE_PATH_CTES_SQL.rstrip().rstrip(")") + """)
, line_side as (
  select district, year, month, nt as line_rows, total_precipitation_hours as line_hours, mean_temperature as line_mean
  from (""" + MONTHLY_DISTRICT_TABLE_SQL.replace(LINE_PATH_CTES_SQL, "").replace(
    "select district, year, month,\n       case when nh > nhe", "select district, year, month, nt,\n       case when nh > nhe"
) + """)
), typed_side as (
  select l.city_name as district, year(d)::integer as year, month(d)::integer as month, count(*) as typed_rows,
         sum(o.precipitation_hours::double) as typed_hours, avg(o.temperature_mean::double) as typed_mean
  from (select *, case when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                       then try_strptime(date, '%m/%d/%Y')::date end as d from observations) o
  join locations l using (location_id)
  where l.city_name is not null and year(d) >= 2014 and o.temperature_mean is not null and o.precipitation_hours is not null
  group by all
)
select coalesce(a.district, b.district) as district, coalesce(a.year, b.year) as year, coalesce(a.month, b.month) as month,
       a.line_rows, b.typed_rows, a.line_hours, b.typed_hours, a.line_mean, b.typed_mean, a.line_hours - b.typed_hours as hours_diff
from line_side a full outer join typed_side b on a.district = b.district and a.year = b.year and a.month = b.month
"""


def path_reconciliation(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Line-path monthly figures against the same figures from the typed
    clean rows, per district-month, with a full outer match.

    The line side is the monthly district table with its reading counts;
    the typed side groups clean rows (every listing of a station, so
    repeated listings count again) by ``city_name`` as written, calendar
    year (from 2014) and month, with an unrounded mean.
    """
    readings = monthly_from_observations(observations, district_lookup(locations))
    line = monthly_sum_parts(readings).select(
        "district",
        "year",
        "month",
        F.col("t_n").alias("line_rows"),
        exact_sum("h").alias("line_hours"),
        exact_mean_hundredths("t").alias("line_mean"),
    )
    clean = clean_rows(observations, locations)
    typed = (
        clean.where(
            F.col("city_name").isNotNull()
            & (F.col("year") >= 2014)
            & F.col("temperature_mean").isNotNull()
            & F.col("precipitation_hours").isNotNull()
        )
        .groupBy(F.col("city_name").alias("district"), "year", "month")
        .agg(
            F.count(F.lit(1)).alias("typed_rows"),
            F.sum(F.col("precipitation_hours").cast("double")).alias("typed_hours"),
            F.avg(F.col("temperature_mean").cast("double")).alias("typed_mean"),
        )
    )
    joined = line.join(typed, ["district", "year", "month"], "full")
    return joined.select(
        "district",
        "year",
        "month",
        "line_rows",
        "typed_rows",
        "line_hours",
        "typed_hours",
        "line_mean",
        "typed_mean",
        (F.col("line_hours") - F.col("typed_hours")).alias("hours_diff"),
    )


def monthly_path_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: compare the line-path monthly figures with the typed path."""
    return path_reconciliation(read_observations(spark, source_dir), read_locations(spark, source_dir))

# Reference SQL (DuckDB) for the monthly table from the delivered files,
# over ``feed_lines`` and ``locations``.
MONTHLY_DISTRICT_TABLE_FROM_FEED_SQL = (
    "with first as (select file_name, min(received_at) as received_at from feed_lines group by file_name),\n"
    "lines as (select distinct on (file_name, line_no) f.* from feed_lines f join first using (file_name, received_at)),\n"
    "parsed as (" + READ_WEATHER_LINES_SQL.replace("from feed_lines", "from lines") + "),\n"
    + """names as (
  select location_id::varchar as location_id, listed_at,
         regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as district
  from locations
), lookup as (
  select location_id, arg_max(district, listed_at) as district from names where district <> '' group by location_id
), r as (
  select l.district, p.year, p.month, p.temperature_mean as t, p.precipitation_hours as h,
         try_cast(p.temperature_mean::varchar as decimal(30,10)) as te,
         try_cast(p.precipitation_hours::varchar as decimal(30,10)) as he
  from parsed p join lookup l using (location_id) where p.year >= 2014
)
select district, year, month,
       case when nh > nhe then sh else she::double end as total_precipitation_hours,
       case when nt > nte then (case when isnan(mean_t) then 0.0 else floor(mean_t * 100 + 0.5)::double / 100 end)
            when a >= 0 then (a // b)::double / 100
            else (-((-a + b - 1) // b))::double / 100 end as mean_temperature
from (
  select *, ste_scaled * 200 + nte * 10000000000 as a, 2 * nte * 10000000000 as b
  from (
    select district, year, month, count(t) as nt, count(te) as nte, avg(t) as mean_t,
           (sum(te) * 10000000000)::hugeint as ste_scaled,
           count(h) as nh, count(he) as nhe, sum(h) as sh, sum(he) as she
    from r group by all
  )
)
"""
)
