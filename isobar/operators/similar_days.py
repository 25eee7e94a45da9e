"""Days on which the weather was alike across the whole network.

A day's pattern holds how far every station was from its usual weather.  Days are as
many as the calendar has, stations may be any number: blocks of stations are
compared for all days at once as a product of matrices, and Spark adds the blocks up.
The work grows with the number of readings times the days on record, and no pair of
days is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["temperature_mean", "precipitation_hours"]
#: About how many stations a task compares at once; their patterns take 16 bytes for each day and station.
BLOCK_STATIONS = 1000
#: Days whose products leave a task together.
ROWS = 256
DIGITS = 12


def unusual_weather(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Each listed station's :data:`MEASURES` minus its means in that calendar month over all years.

    Each measure is divided by the root mean square of its differences; missing values give 0.
    """
    valid = [F.when(~F.isnan(m), F.col(m).cast("double")).alias(m) for m in MEASURES]
    listed = days.join(locations.select("location_id").distinct(), "location_id", "left_semi")
    listed = listed.select("location_id", "date", F.month("date").alias("month"), *valid)
    usual = listed.groupBy("location_id", "month").agg(*(F.avg(m).alias(f"usual_{m}") for m in MEASURES))
    apart = listed.join(usual, ["location_id", "month"]).select("location_id", "date", *((F.col(m) - F.col(f"usual_{m}")).alias(m) for m in MEASURES))
    apart = apart.checkpoint()
    spread = apart.agg(*(F.sqrt(F.avg(F.col(m) * F.col(m))).alias(m) for m in MEASURES)).first()
    return apart.select("location_id", "date", *(F.coalesce(F.col(m) / F.lit(spread[m] or 1.0), F.lit(0.0)).alias(m) for m in MEASURES))


def block_products(days: int):
    """Multiplies the patterns of a block of stations: for each day its products with all days."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        stations, column = np.unique(block.column("location_id").to_numpy(), return_inverse=True)
        patterns = np.zeros((days, len(MEASURES), len(stations)))
        for i, measure in enumerate(MEASURES):
            patterns[block.column("place").to_numpy(), i, column] = block.column(measure).to_numpy()
        patterns = patterns.reshape(days, -1)
        for first in range(0, days, ROWS):
            found = patterns[first : first + ROWS] @ patterns.T
            offsets = np.arange(len(found) + 1, dtype=np.int32) * days
            places = np.arange(first, first + len(found), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))], ["place", "products"])

    return products


def best_places(years: np.ndarray, count: int):
    """Finds each day's most similar days of other years, ties to the earlier day."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, row in zip(batch.column("place").to_pylist(), batch.column("similarities"), strict=True):
                others = np.flatnonzero(years != years[place])
                similarities = row.values.to_numpy()[others].round(DIGITS)
                order = np.argsort(-similarities, kind="stable")[:count]
                rows += [(place, rank, int(others[i]), float(similarities[i])) for rank, i in enumerate(order, 1)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["place", "rank", "similar", "similarity"])

    return best


def similar_days(days: DataFrame, locations: DataFrame, count: int = 5) -> DataFrame:
    """For each date the ``count`` days of other calendar years with the most similar pattern.

    ``similarity`` is the cosine of the two patterns, rounded to 12 digits so that equal
    ones tie.  Days without any unusual weather have no pattern and are left out.
    """
    unusual = unusual_weather(days, locations)
    squares: Column = sum((F.col(m) * F.col(m) for m in MEASURES), F.lit(0.0))
    # one row for each day on record, whatever the number of stations
    calendar = unusual.groupBy("date").agg(F.sqrt(F.sum(squares)).alias("length")).where("length > 0")
    calendar = calendar.withColumn("place", F.row_number().over(Window.orderBy("date")) - 1).checkpoint()
    years = np.array([row[0] for row in calendar.orderBy("place").select(F.year("date")).collect()], dtype=np.int32)

    blocks = -(-unusual.select("location_id").distinct().count() // BLOCK_STATIONS) or 1
    block = F.pmod(F.xxhash64("location_id"), F.lit(blocks)).alias("block")
    patterns = unusual.join(calendar, "date").select(block, "location_id", "place", *((F.col(m) / F.col("length")).alias(m) for m in MEASURES))
    products = patterns.groupBy("block").applyInArrow(block_products(len(years)), "place int, products array<double>")
    sums = products.groupBy("place").agg(Summarizer.sum(array_to_vector("products")).alias("sums"))
    best = sums.select("place", vector_to_array("sums").alias("similarities")).mapInArrow(best_places(years, count), "place int, rank int, similar int, similarity double")
    other = calendar.select(F.col("place").alias("similar"), F.col("date").alias("similar_date"))
    return best.join(calendar, "place").join(other, "similar").select("date", "rank", "similar_date", "similarity")
