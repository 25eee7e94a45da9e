"""Days of extreme rain at nearby stations, gathered into storms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.components import connected_components
from isobar.operators.locations import latest_listing
from isobar.operators.neighbours import pairs_within


def storm_events(days: DataFrame, locations: DataFrame, least_mm: float = 100.0, reach_km: float = 50.0) -> DataFrame:
    """Storms: station-days of at least ``least_mm`` linked over stations within ``reach_km`` and neighbouring days, however long the chain.

    A storm is named by its first day and the smallest station of that day.
    """
    stations = latest_listing(locations).select("location_id", "latitude", "longitude")
    rain = F.col("precipitation_sum").cast("double")
    wet = days.where((rain >= least_mm) & ~F.isnan(rain)).join(stations.select("location_id"), "location_id", "left_semi")
    wet = wet.select(F.struct("date", "location_id").alias("node"), "date", "location_id", rain.alias("mm")).checkpoint()
    itself = stations.select("location_id", F.col("location_id").alias("neighbour_id"))
    near = pairs_within(stations, stations, reach_km).select("location_id", "neighbour_id").unionAll(itself)
    # pairs of stations go both ways, so the same and the next day find every link
    reach = wet.join(near, "location_id").select(F.col("node").alias("a"), F.explode(F.array("date", F.date_add("date", 1))).alias("date"), F.col("neighbour_id").alias("location_id"))
    links = reach.join(wet.select("date", "location_id", F.col("node").alias("b")), ["date", "location_id"]).select("a", "b")
    found = wet.join(connected_components(links), "node", "left").withColumn("storm", F.coalesce("component", "node"))
    peak = F.max(F.struct("mm", (-F.col("location_id")).alias("station")))
    storms = found.groupBy("storm").agg(F.max("date").alias("end_date"), F.count_distinct("location_id").alias("stations"), F.count("*").alias("station_days"), peak.alias("peak"))
    return storms.select(
        F.col("storm.date").alias("start_date"), F.col("storm.location_id").alias("first_location_id"), "end_date", "stations", "station_days",
        F.col("peak.mm").alias("peak_mm"), (-F.col("peak.station")).alias("peak_location_id"),
    )
