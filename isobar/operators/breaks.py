"""Months in which a station's record shifts against its neighbours'."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MONTHS = 12
MIN_SCORE = 9.0


def shifts(values: np.ndarray, first: int = 0) -> Iterator[tuple[int, float, float]]:
    """Where a series splits into stretches with different means: (place, score, shift) of each break.

    The best split has the largest sum of squares between both sides, relative to
    the variance of the stretch; both sides are then searched in the same way.
    """
    n, spread = len(values), values.std()
    if n < 2 * MIN_MONTHS or values.max() == values.min():
        return
    k = np.arange(MIN_MONTHS, n - MIN_MONTHS + 1)
    sums = np.cumsum(values - values.mean())[k - 1]
    before, after = sums / k, -sums / (n - k)
    scores = (k * before**2 + (n - k) * after**2) / spread**2
    best = int(np.argmax(scores))
    if scores[best] > MIN_SCORE:
        split = int(k[best])
        yield first + split, float(scores[best]), float(after[best] - before[best])
        yield from shifts(values[:split], first)
        yield from shifts(values[split:], first + split)


def station_breaks(station: pa.Table) -> pa.Table:
    station = station.sort_by("break_month")
    found = list(shifts(station.column("difference").to_numpy()))
    places, scores, moves = zip(*found) if found else ((), (), ())
    months = station.column("break_month").take(pa.array(places, pa.int64()))
    stations = station.column("location_id").take(pa.array(places, pa.int64()))
    return pa.table({"location_id": stations, "break_month": months, "score": pa.array(scores, pa.float64()), "shift": pa.array(moves, pa.float64())})


def break_points(differences: DataFrame) -> DataFrame:
    """The breaks in each station's monthly median ``difference``.

    A task sees one station's months at a time: one number for each month on record.
    """
    month = F.trunc("date", "month").alias("break_month")
    monthly = differences.groupBy("location_id", month).agg(F.median("difference").alias("difference"))
    return monthly.groupBy("location_id").applyInArrow(station_breaks, "location_id long, break_month date, score double, shift double")
