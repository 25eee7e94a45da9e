"""Reduce landed readings to one current reading per station and day.

The winner of a key is the row with the latest ``received_at``, then the
greatest ``source_file``, then the greatest ``line_no``; rows equal in all
three are identical copies.  The rule is a maximum, so it is computed as a
grouped ``max`` over a struct led by those three fields: Spark combines
partial maxima map-side before the shuffle, which also absorbs stations that
report many times a day, and the result does not depend on arrival order or
on how the input is split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.dates import parse_date
from isobar.schemas import WEATHER_COLUMNS

ARRIVAL_ORDER = ["received_at", "source_file", "line_no"]


def latest_per_key(df: DataFrame, keys, order=ARRIVAL_ORDER) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, values copied
    unchanged (NULL and NaN included)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + rest])


def with_parsed_date(observations: DataFrame) -> DataFrame:
    """Readings with ``date`` read strictly as ``M/d/yyyy`` (NULL otherwise)."""
    return observations.withColumn("date", parse_date("date"))


def observation_dedup(observations: DataFrame, columns=None) -> DataFrame:
    """One current reading per ``(location_id, date)``, latest arrival
    winning; rows whose date text does not parse are left out.

    Columns: the 21 weather fields with ``date`` typed (or only the
    ``columns`` asked for), then ``source_file``, ``line_no`` and
    ``received_at`` of the winner.  The optimizer cannot prune fields out
    of the grouped maximum, so a report that needs two measures asks for
    them and shuffles and sorts narrow rows instead of whole readings; the
    winner does not depend on the columns carried.
    """
    carried = [c for c in WEATHER_COLUMNS if c not in ("location_id", "date")] if columns is None else list(columns)
    narrow = observations.select("location_id", "date", *carried, *ARRIVAL_ORDER)
    dated = with_parsed_date(narrow).where(F.col("date").isNotNull())
    latest = latest_per_key(dated, ["location_id", "date"])
    return latest.select("location_id", "date", *carried, "source_file", "line_no", "received_at")
