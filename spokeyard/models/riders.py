"""Tell members from casual riders by how they ride.

Each rider is described by aggregates of their current trips: ride count,
mean and spread of duration, share of weekend rides, mean start hour, share
of round trips, share of each bike type and the number of distinct start
stations.  A logistic regression is fitted on riders whose current record
states a membership flag and scores every rider, so riders with an unknown
flag get a predicted one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard.session import ensure_checkpoint_dir

FEATURES = [
    "trips", "mean_duration", "std_duration", "weekend_share", "mean_hour",
    "round_trip_share", "electric_share", "classic_share", "docked_share", "start_stations",
]


def rider_features(trips: DataFrame) -> DataFrame:
    """One feature row per rider id from current trips with a start time."""
    t = trips.where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull())
    day = fn.utc_date("started_at")
    kind = F.lower(F.trim("rideable_type"))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    feats = t.groupBy("rider_id").agg(
        F.count(F.lit(1)).cast("double").alias("trips"),
        F.avg("duration").alias("mean_duration"),
        F.stddev_samp("duration").alias("std_duration"),
        share(F.weekday(day) >= 5).alias("weekend_share"),
        F.avg(fn.utc_hour("started_at")).alias("mean_hour"),
        share(F.col("start_station_id") == F.col("end_station_id")).alias("round_trip_share"),
        share(kind == "electric_bike").alias("electric_share"),
        share(kind == "classic_bike").alias("classic_share"),
        share(kind == "docked_bike").alias("docked_share"),
        F.approx_count_distinct("start_station_id").cast("double").alias("start_stations"),
    )
    return feats.fillna(0.0, subset=FEATURES)


def fit_member_model(labelled: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on rows with ``FEATURES`` and a boolean ``is_member``."""
    data = labelled.withColumn("label", F.col("is_member").cast("double"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(data)


def score_members(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "rider_id",
        "is_member",
        vector_to_array("probability")[1].alias("member_probability"),
        (F.col("prediction") == 1.0).alias("predicted_member"),
    )


def member_classifier(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Every rider with trips, their stated flag (may be NULL), the model's
    member probability and predicted flag."""
    ensure_checkpoint_dir(trips.sparkSession)
    # Scaling, fitting and scoring each read the features; they are small beside the trips they come from.
    feats = rider_features(trips).join(riders.select("rider_id", "is_member"), "rider_id", "left").checkpoint()
    model = fit_member_model(feats.where(F.col("is_member").isNotNull()))
    return score_members(model, feats)
