"""Delivered-file jobs: typed and line-path reads, line validation with
quarantine, per-file audit and the once-per-file ingest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.operators.quality import delivery_file_audit as audit_files
from isobar.operators.quality import feed_line_statuses
from isobar.session import run_dir
from isobar.sinks import write_parquet
from isobar.sinks.ledger import BatchLedger
from isobar.sources.feed import BAD_STATUSES, typed_weather_fields
from isobar.sources.feed import read_weather_files as typed_read
from isobar.sources.feed import read_weather_lines as line_read
from isobar.sources.tables import read_feed_lines

# Reference SQL (DuckDB) for line validation, over ``feed_lines``.
WEATHER_LINE_VALIDATION_SQL = """
with l as (
  select file_name, line_no, received_at, regexp_replace(line, '\\r$', '') as line from feed_lines
), f as (
  select *, string_split(line, ',') as p from l
), t as (
  select *, list_transform(p, lambda x: regexp_replace(x, '^[ \\t]+|[ \\t]+$', '', 'g')) as q from f
)
select file_name, line_no, received_at,
  case
    when line_no = 1 or contains(line, 'temperature_2m_mean') then 'header'
    when regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') = '' then 'blank'
    when len(p) <> 21 then 'field_count'
    when not regexp_matches(q[2], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') or try_strptime(q[2], '%m/%d/%Y') is null then 'bad_date'
    when len(list_filter(list_zip(q, range(0, 21)), lambda z:
           z[2] in (0, 2, 16) and z[1] <> '' and not regexp_matches(z[1], '^[+-]?[0-9]+$')
        or z[2] between 3 and 18 and z[2] <> 16 and z[1] <> '' and not regexp_matches(z[1], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))) > 0
      then 'bad_number'
    else 'ok'
  end as status
from t
"""

INGEST_COLUMNS = ["file_name", "line_no", "received_at"]
BLOCK_LINES = 10_000


def weather_line_validation_rows(feed: DataFrame) -> DataFrame:
    """Every delivered line with its status."""
    return feed_line_statuses(feed)


def run_line_validation(feed: DataFrame, quarantine: str) -> DataFrame:
    """Classify every line and write the bad ones, with their text and
    reason, to the quarantine table."""
    statuses = weather_line_validation_rows(feed)
    bad = statuses.where(F.col("status").isin(*BAD_STATUSES)).select(
        *INGEST_COLUMNS, "line", F.col("status").alias("reason")
    )
    write_parquet(bad, quarantine)
    return statuses.select(*INGEST_COLUMNS, "status")


def first_deliveries(feed: DataFrame, registry: DataFrame = None, read=None) -> DataFrame:
    """Lines of the earliest delivery of each file name, copies removed.

    A name in ``registry`` stands for the delivery recorded there: the rest
    of that delivery is taken, any other delivery of the name is not.
    With ``read``, the result has what it makes of the lines, each by itself: fields
    take less room in the shuffle than the text.
    """
    # Lines are shuffled once, in blocks of their file, so a large file spreads over tasks.  What the
    # join needs together then also holds all copies of a line.
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(0)).alias("block")
    lines = (feed if read is None else read(feed)).select("*", block)
    first = feed.groupBy("file_name", block).agg(F.min("received_at").alias("received_at"))
    first = first.withColumn("received_at", F.min("received_at").over(Window.partitionBy("file_name")))
    if registry is not None:
        known = registry.groupBy("file_name").agg(F.min("received_at").alias("loaded_at"))
        first = first.join(known, "file_name", "left").select(
            "file_name", "block", F.coalesce("loaded_at", "received_at").alias("received_at")
        )
    keys = ["file_name", "received_at", "block"]
    return lines.join(first, keys, "left_semi").dropDuplicates([*keys, "line_no"]).drop("block")


def ingest_batch(feed: DataFrame, ledger: BatchLedger, batch: int) -> None:
    """Load what ``feed`` holds of deliveries not loaded before as batch ``batch``.

    Only the earliest delivery of each file name counts, and each of its
    lines once, so a rerun or a re-delivery adds nothing and a delivery
    split over several batches loads in full.  Good lines go to the typed
    table, the others to the quarantine with their reason; then the batch is
    committed.
    """
    registry = ledger.read("registry") if ledger.last() is not None else None
    lines = first_deliveries(feed, registry)
    if registry is not None:
        continued = lines.join(registry, ["file_name", "received_at"], "left_semi").select("file_name").distinct()
        if not continued.isEmpty():
            loaded = ledger.read("lines").select("file_name", "line_no").join(continued, "file_name", "left_semi")
            lines = lines.join(loaded, ["file_name", "line_no"], "left_anti")
    statuses = ledger.write("lines", feed_line_statuses(lines), batch)
    typed = statuses.where(F.col("status") == "ok").select(
        *INGEST_COLUMNS, *typed_weather_fields(F.col("line"), trim_text=True, parse_dates=True)
    )
    ledger.write("weather", typed, batch)
    bad = statuses.where(F.col("status").isin(*BAD_STATUSES))
    ledger.write("quarantine", bad.select(*INGEST_COLUMNS, "line", F.col("status").alias("reason")), batch)
    ledger.write("registry", statuses.select("file_name", "received_at").distinct(), batch)
    ledger.commit(batch)


def ingested_weather(ledger: BatchLedger) -> DataFrame:
    """The typed table of all committed batches."""
    rows = ledger.read("weather")
    return rows.drop("batch") if rows is not None else None


def run_file_ingest(feed: DataFrame, path: str) -> DataFrame:
    """Ingest the delivered files into the ledger at ``path``; returns the
    typed table."""
    ledger = BatchLedger(feed.sparkSession, path)
    ingest_batch(feed, ledger, ledger.next_batch())
    return ingested_weather(ledger)


def read_weather_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: delivered files read by position into typed columns."""
    return typed_read(read_feed_lines(spark, source_dir))


def read_weather_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: line-path read of the delivered files."""
    return line_read(read_feed_lines(spark, source_dir))


def weather_line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: status of every delivered line, bad lines quarantined."""
    return run_line_validation(read_feed_lines(spark, source_dir), run_dir(spark, "weather_line_validation"))


def delivery_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: arrivals, lines and date range per delivered file."""
    return audit_files(read_feed_lines(spark, source_dir))


def weather_file_ingest(spark: SparkSession, source_dir: str, state: str = None) -> DataFrame:
    """Job: each delivered file loaded once into the typed table kept in the
    folder ``state``; without a folder, a new table is built."""
    return run_file_ingest(read_feed_lines(spark, source_dir), state or run_dir(spark, "weather_file_ingest"))


# Reference SQL (DuckDB) for the per-file audit, over ``feed_lines``.
DELIVERY_FILE_AUDIT_SQL = "with v as (" + WEATHER_LINE_VALIDATION_SQL + """),
d as (select file_name, line_no, received_at, status,
             try_strptime(regexp_replace(string_split(regexp_replace(line, '\\r$', ''), ',')[2], '^[ \\t]+|[ \\t]+$', '', 'g'), '%m/%d/%Y')::date as day
      from v join feed_lines using (file_name, line_no, received_at))
select file_name, count(distinct received_at) as deliveries, min(received_at) as first_received_at,
       max(received_at) as last_received_at, count(distinct line_no) as lines,
       count(distinct line_no) filter (where status = 'ok') as ok_lines,
       count(distinct line_no) filter (where status in ('blank', 'field_count', 'bad_date', 'bad_number')) as bad_lines,
       min(day) filter (where status = 'ok') as first_date, max(day) filter (where status = 'ok') as last_date
from d group by file_name
"""


def _typed_field_sql(i: int, name: str, kind: str, trim_text: bool, parse_dates: bool) -> str:
    raw = f"p[{i + 1}]"
    value = f"regexp_replace({raw}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    if kind in ("int", "bigint"):
        sql_type = "integer" if kind == "int" else "bigint"
        return f"case when regexp_matches({value}, '^[+-]?[0-9]+$') then try_cast({value} as {sql_type}) end as {name}"
    if kind == "float":
        return (
            f"case when regexp_matches({value}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"or lower({value}) = 'nan' then try_cast({value} as float) end as {name}"
        )
    if name == "date" and parse_dates:
        return (
            f"case when regexp_matches({value}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"then try_strptime({value}, '%m/%d/%Y')::date end as {name}"
        )
    return f"{value if trim_text else raw} as {name}"


def _typed_fields_sql(trim_text: bool = False, parse_dates: bool = False) -> str:
    from isobar.schemas import WEATHER_FIELDS

    return ",\n       ".join(_typed_field_sql(i, n, k, trim_text, parse_dates) for i, (n, k) in enumerate(WEATHER_FIELDS))


# Reference SQL (DuckDB) for the typed read by position, over ``feed_lines``.
READ_WEATHER_FILES_SQL = """
with l as (select file_name, line_no, received_at, regexp_replace(line, '\\r$', '') as line from feed_lines),
f as (select *, string_split(line, ',') as p from l
      where line_no <> 1 and regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') <> '')
select file_name, line_no, received_at,
       """ + _typed_fields_sql() + """
from f
"""

# Reference SQL (DuckDB) for the once-per-file ingest, over ``feed_lines``.
WEATHER_FILE_INGEST_SQL = """
with first as (select file_name, min(received_at) as received_at from feed_lines group by file_name),
lines as (select distinct on (file_name, line_no) f.* from feed_lines f join first using (file_name, received_at)),
v as (""" + WEATHER_LINE_VALIDATION_SQL.replace("from feed_lines", "from lines") + """),
ok as (select l.file_name, l.line_no, l.received_at, string_split(regexp_replace(l.line, '\\r$', ''), ',') as p
       from lines l join v using (file_name, line_no, received_at) where v.status = 'ok')
select file_name, line_no, received_at,
       """ + _typed_fields_sql(trim_text=True, parse_dates=True) + """
from ok
"""

# Reference SQL (DuckDB) for the line-path read, over ``feed_lines``.
READ_WEATHER_LINES_SQL = """
with l as (select file_name, line_no, received_at, regexp_replace(line, '\\r$', '') as line from feed_lines),
f as (select *, string_split(line, ',') as p, string_split(regexp_replace(line, ',+$', ''), ',') as q from l
      where not contains(line, 'temperature_2m_mean')),
t as (select file_name, line_no, received_at,
             regexp_replace(p[1], '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as location_id,
             regexp_replace(p[2], '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as date,
             regexp_replace(p[6], '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as tm,
             regexp_replace(p[14], '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as ph
      from f where len(q) >= 14),
k as (select *, string_split(date, '/') as dp from t)
select file_name, line_no, received_at, location_id, date,
       try_cast(dp[3] as integer) as year, try_cast(dp[1] as integer) as month,
       try_cast(tm as double) as temperature_mean, try_cast(ph as double) as precipitation_hours
from k
where len(dp) >= 3 and regexp_matches(dp[1], '^[+-]?[0-9]+$') and regexp_matches(dp[3], '^[+-]?[0-9]+$')
  and (regexp_matches(tm, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') or lower(tm) = 'nan')
  and (regexp_matches(ph, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') or lower(ph) = 'nan')
"""
