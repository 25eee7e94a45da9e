"""Climate zones: stations clustered by their yearly climate profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.climate import valid
from isobar.sinks import stored

PROFILE_FEATURES = ["mean_temp", "yearly_precip_hours", "mean_radiation"]


def station_profiles(days: DataFrame) -> DataFrame:
    """Per station: mean daily temperature, mean yearly precipitation hours
    and mean daily radiation, from station-days; stations lacking any of
    the three are left out."""
    yearly = days.groupBy("location_id", F.year("date").alias("year")).agg(
        F.avg(valid("temperature_mean")).alias("t"),
        F.sum(valid("precipitation_hours")).alias("h"),
        F.avg(valid("shortwave_radiation")).alias("r"),
        F.count(F.lit(1)).alias("n"),
    )
    profiles = yearly.groupBy("location_id").agg(
        F.avg("t").alias("mean_temp"),
        F.avg("h").alias("yearly_precip_hours"),
        F.avg("r").alias("mean_radiation"),
        F.count(F.lit(1)).alias("years"),
        F.sum("n").alias("days"),
    )
    return profiles.dropna(subset=PROFILE_FEATURES)


def climate_zones(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Assign each station profile to one of ``k`` zones with k-means on
    standardised features; zone numbers are ordered by the zone's mean
    temperature so that they are stable across runs.

    The scaler, the count, k-means and the result each read the profiles, so
    these are written once and not computed from the readings every time."""
    profiles = stored(profiles, "station_profiles")
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = profiles.count()
    clusters = max(1, min(k, n))
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).drop("raw", "features")
    order = assigned.groupBy("cluster").agg(F.avg("mean_temp").alias("zone_temp"))
    ranked = order.select("cluster", F.dense_rank().over(Window.orderBy("zone_temp", "cluster")).alias("zone"))
    return assigned.join(F.broadcast(ranked), "cluster").drop("cluster")
