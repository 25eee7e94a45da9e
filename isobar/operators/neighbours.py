"""Stations compared with the stations around them.

Places are put into cells of a three-dimensional grid, so a station only meets those in its
own and the neighbouring cells; no step pairs every station with every other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.locations import latest_listing

EARTH_KM = 6371.0
FARTHEST_KM = 20_100.0


def distance_km(a_lat, a_lon, b_lat, b_lon) -> Column:
    """Great-circle distance between two points given in degrees."""
    a_lat, a_lon, b_lat, b_lon = (F.radians(c) for c in (a_lat, a_lon, b_lat, b_lon))
    half = F.pow(F.sin((b_lat - a_lat) / 2), 2) + F.cos(a_lat) * F.cos(b_lat) * F.pow(F.sin((b_lon - a_lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cell(size_km: float) -> list[Column]:
    """The grid cell of a place; places at most ``size_km`` apart lie in the same or in neighbouring cells."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_KM / size_km) for axis in axes]


def pairs_within(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """All pairs of a station and another one at most ``km`` away: ``location_id``, ``neighbour_id`` and ``distance``."""
    names = ["x", "y", "z"]
    a = places.select("location_id", "latitude", "longitude", *(c.alias(n) for n, c in zip(names, _cell(km))))
    b = others.select(F.col("location_id").alias("neighbour_id"), "latitude", "longitude", *(c.alias(n) for n, c in zip(names, _cell(km))))
    for name in names:
        a = a.withColumn(name, F.explode(F.array(*(F.col(name) + step for step in (-1, 0, 1)))))
    b = b.withColumnsRenamed({"latitude": "b_lat", "longitude": "b_lon"})
    pairs = a.join(b, names).where("location_id <> neighbour_id")
    pairs = pairs.withColumn("distance", distance_km("latitude", "longitude", "b_lat", "b_lon"))
    return pairs.where(F.col("distance") <= km).select("location_id", "neighbour_id", "distance")


def nearest_stations(stations: DataFrame, count: int = 5, first_km: float = 50.0) -> DataFrame:
    """The ``count`` nearest other stations of each, ties to the smaller id; all others if there are fewer.

    Columns: ``location_id``, ``neighbour_id`` and ``rank``, 1 for the nearest.
    Stations that find too few within ``first_km`` look again twice as far, so
    only remote ones search a large area.
    """
    found, missing, km = None, stations, first_km
    order = Window.partitionBy("location_id").orderBy("distance", "neighbour_id")
    while True:
        near = pairs_within(missing, stations, km).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        near = near.select("location_id", "neighbour_id", "rank").checkpoint()
        if km < FARTHEST_KM:
            full = near.groupBy("location_id").count().where(F.col("count") == count).select("location_id")
            near = near.join(full, "location_id", "left_semi")
            missing = missing.join(full, "location_id", "left_anti").checkpoint()
        found = near if found is None else found.unionAll(near)
        if km >= FARTHEST_KM or missing.isEmpty():
            return found
        km *= 2


def departures(days: DataFrame, stations: DataFrame, value: str = "temperature_max") -> DataFrame:
    """Each listed station's readings of ``value`` against its own mean in that calendar month over all years."""
    x = F.col(value).cast("double")
    listed = days.where(x.isNotNull() & ~F.isnan(x)).join(stations.select("location_id"), "location_id", "left_semi")
    listed = listed.select("location_id", "date", x.alias(value))
    normal = listed.groupBy("location_id", F.month("date").alias("month")).agg(F.avg(value).alias("normal"))
    joined = listed.withColumn("month", F.month("date")).join(normal, ["location_id", "month"])
    return joined.select("location_id", "date", value, (F.col(value) - F.col("normal")).alias("departure"))


def neighbour_differences(days: DataFrame, locations: DataFrame, count: int = 5) -> DataFrame:
    """Daily maximum temperatures against the nearest stations of the same day.

    ``difference`` is the station's departure from its own monthly mean minus the
    median departure of its neighbours that reported.  Days without any are left out.
    ``days`` has one reading per station and date.
    """
    stations = latest_listing(locations).select("location_id", "latitude", "longitude").checkpoint()
    own = departures(days, stations)
    near = nearest_stations(stations, count)
    # Each reading goes to the stations that it is compared with, and as rank 0 to its own.
    itself = stations.select("location_id", F.col("location_id").alias("neighbour_id"), F.lit(0).alias("rank"))
    sent = own.withColumnRenamed("location_id", "neighbour_id").join(near.unionAll(itself), "neighbour_id")
    sent = sent.select("location_id", "date", "rank", "departure", F.when(F.col("rank") == 0, F.col("temperature_max")).alias("temperature_max"))
    # A station's day gathers readings from all over, so combining them before the shuffle would
    # fill a task's memory and save nothing: they are shuffled first.
    ranked = [F.max(F.when(F.col("rank") == i, F.col("departure"))).alias(f"departure_{i}") for i in range(count + 1)]
    around = sent.repartition("location_id").groupBy("location_id", "date").agg(F.max("temperature_max").alias("temperature_max"), *ranked)
    others = [F.col(f"departure_{i}") for i in range(1, count + 1)]
    neighbours = sum((c.isNotNull().cast("int") for c in others), F.lit(0))
    joined = around.withColumnRenamed("departure_0", "departure").withColumn("neighbours", neighbours)
    joined = joined.where(F.col("departure").isNotNull() & (F.col("neighbours") > 0))
    others = F.sort_array(F.array(*others), asc=False)  # nulls last
    middle = [F.get(others, F.floor((F.col("neighbours") - less) / 2).cast("int")) for less in (1, 0)]
    joined = joined.withColumn("neighbour_departure", (middle[0] + middle[1]) / 2)
    return joined.select(
        "location_id", "date", "temperature_max", "neighbours", "departure", "neighbour_departure",
        (F.col("departure") - F.col("neighbour_departure")).alias("difference"),
    )


def suspicious_readings(differences: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings whose difference is over ``limit`` times the root mean square of their station's."""
    spread = differences.groupBy("location_id").agg(F.sqrt(F.avg(F.col("difference") * F.col("difference"))).alias("spread"))
    return differences.join(spread, "location_id").where(F.abs("difference") > limit * F.col("spread")).drop("spread")


def climate_grid(days: DataFrame, locations: DataFrame, reach_km: float = 50.0) -> DataFrame:
    """Monthly temperature at sea level and daily rain on the points of a grid of tenths of a degree.

    A point's values are means over the stations within ``reach_km``, weighted by
    1 / (1 + d²); each station goes to the points around it, so none is compared with all points.
    """
    stations = latest_listing(locations).select("location_id", "latitude", "longitude", "elevation")
    rise = reach_km / (EARTH_KM * 3.14159 / 180) + 0.001

    def tenths(middle, half) -> Column:
        return F.explode(F.sequence(F.ceil((middle - half) * 10), F.floor((middle + half) * 10)))

    points = stations.withColumn("lat10", tenths(F.col("latitude"), F.lit(rise))).where(F.col("lat10").between(-900, 900))
    # towards the poles the same distance spans more degrees of longitude
    narrowest = F.greatest(F.cos(F.radians(F.least(F.abs("latitude") + rise, F.lit(90.0)))), F.lit(rise / 180))
    points = points.withColumn("lon10", tenths(F.col("longitude"), F.least(F.lit(rise) / narrowest, F.lit(179.95))))
    distance = distance_km("latitude", "longitude", F.col("lat10") / 10, F.col("lon10") / 10)
    points = points.withColumn("distance", distance).where(F.col("distance") <= reach_km)
    east = F.pmod(F.col("lon10") + 1800, F.lit(3600)) - 1800
    points = points.select("location_id", "lat10", F.when((F.col("lon10") == 1800), 1800).otherwise(east).alias("lon10"), (1 / (1 + F.col("distance") * F.col("distance"))).alias("weight"))

    def valid(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name).cast("double"))

    monthly = days.groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month"))
    monthly = monthly.agg(F.avg(valid("temperature_mean")).alias("temperature"), F.avg(valid("precipitation_sum")).alias("rain"))
    monthly = monthly.join(stations.select("location_id", "elevation"), "location_id").where("temperature is not null or rain is not null")
    monthly = monthly.withColumn("temperature", F.col("temperature") + 0.0065 * F.col("elevation"))

    def weighted(name: str) -> Column:
        return F.sum(F.col(name) * F.col("weight")) / F.sum(F.when(F.col(name).isNotNull(), F.col("weight")))

    grid = monthly.join(points, "location_id").groupBy("lat10", "lon10", "year", "month")
    grid = grid.agg(F.count("*").alias("stations"), weighted("temperature").alias("sea_level_temperature"), weighted("rain").alias("daily_precipitation_mm"))
    return grid.select(
        (F.col("lat10") / 10).cast("decimal(3,1)").alias("latitude"), (F.col("lon10") / 10).cast("decimal(4,1)").alias("longitude"),
        "year", "month", "stations", "sea_level_temperature", "daily_precipitation_mm",
    )
