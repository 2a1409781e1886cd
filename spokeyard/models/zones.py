"""Cluster stations into service zones by location and ride flows.

Each station with known coordinates is described by its position and its
traffic: departures, arrivals, the share of its rides that are round trips
and its net flow.  Features are standardised and clustered with k-means, so
zones group nearby stations of similar use.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.plans.analytics import _station_coordinates

FEATURES = ["lon", "lat", "log_departures", "log_arrivals", "round_trip_share", "net_share"]


def station_profiles(trips: DataFrame, stations: DataFrame) -> DataFrame:
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a"),
                 (F.col("start_station_id") == F.col("end_station_id")).cast("int").alias("r")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a"), F.lit(0).alias("r")),
    )).alias("e")).select("e.*").where(F.col("station_id").isNotNull())
    traffic = ends.groupBy("station_id").agg(
        F.sum("d").alias("departures"), F.sum("a").alias("arrivals"), F.sum(F.coalesce("r", F.lit(0))).alias("round_trips")
    )
    coords = _station_coordinates(stations)
    joined = coords.join(traffic, "station_id", "left").fillna(0, subset=["departures", "arrivals", "round_trips"])
    total = F.col("departures") + F.col("arrivals")
    return joined.select(
        "station_id", "lon", "lat", "departures", "arrivals",
        F.log1p("departures").alias("log_departures"),
        F.log1p("arrivals").alias("log_arrivals"),
        F.when(F.col("departures") > 0, F.col("round_trips") / F.col("departures")).otherwise(0.0).alias("round_trip_share"),
        F.when(total > 0, (F.col("arrivals") - F.col("departures")) / total).otherwise(0.0).alias("net_share"),
    )


def station_clusters(trips: DataFrame, stations: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Each located station with its zone number 0..k-1."""
    profiles = station_profiles(trips, stations)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="zone", k=k, seed=seed),
    ]).fit(profiles)
    return model.transform(profiles).select(
        "station_id", F.col("zone").cast("int"), "lon", "lat", "departures", "arrivals"
    )
