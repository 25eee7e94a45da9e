"""Iterative outlier screening of daily maximum temperatures."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def iterative_outlier_screen(days: DataFrame, k: float = 4.0) -> DataFrame:
    """Repeatedly remove values farther than ``k`` population standard
    deviations from their station-month mean (all years pooled) until a
    round removes nothing.

    Each round is one distributed aggregation of the remaining values per
    group and a join of those per-group statistics (one row per station and
    calendar month) back to the values; only
    the number removed returns to the driver.  The state is checkpointed to
    the shared folder so that the lineage stays short however many rounds
    run.  Returns one row per removed reading with the round that removed it.
    """
    t = F.col("temperature_max")
    values = days.where(t.isNotNull() & ~F.isnan(t)).select(
        "location_id", "date", "temperature_max", F.month("date").alias("month"), F.lit(None).cast("int").alias("round")
    )
    state = values.checkpoint()
    for rnd in count(1):
        remaining = state.where(F.col("round").isNull())
        stats = remaining.groupBy("location_id", "month").agg(
            F.avg(F.col("temperature_max").cast("double")).alias("mu"),
            F.stddev_pop(F.col("temperature_max").cast("double")).alias("sigma"),
        )
        joined = state.join(stats, ["location_id", "month"], "left")
        far = F.col("round").isNull() & (F.abs(F.col("temperature_max").cast("double") - F.col("mu")) > F.lit(k) * F.col("sigma"))
        state = joined.select(
            "location_id", "date", "temperature_max", "month", F.when(far, F.lit(rnd)).otherwise(F.col("round")).alias("round")
        )
        state = state.checkpoint()
        removed = state.where(F.col("round") == rnd).count()
        if removed == 0:
            break
    return state.where(F.col("round").isNotNull()).select("location_id", "date", "temperature_max", "round")
