"""Predict a ride's duration from when and where it starts, the bike and the rider.

A linear model over start station, end station, bike type, start hour and
weekday, plus the rider's age and membership.  Station effects carry most of
the signal (they stand in for distance).  Free-text categories are hashed to
a fixed number of features, so no list of values is gathered.  Every ride
with a duration trains the model; the Huber loss keeps wrongly typed times,
which give durations of days or years, from bending it.  Every current ride
with a start time is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard.session import ensure_checkpoint_dir

CATEGORIES = ["start_station", "end_station", "bike", "hour", "weekday"]
NUMERIC = ["rider_age", "member"]
HASHED_FEATURES = 4096


def trip_features(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Model inputs per current ride with a start time."""
    people = riders.select(F.col("rider_id").alias("_rider"), "birthday", "is_member")
    t = trips.where(F.col("started_at").isNotNull()).join(people, F.col("rider_id") == F.col("_rider"), "left")
    day = fn.utc_date("started_at")
    return t.select(
        "trip_id",
        "duration",
        F.coalesce("start_station_id", F.lit("?")).alias("start_station"),
        F.coalesce("end_station_id", F.lit("?")).alias("end_station"),
        F.coalesce(F.lower(F.trim("rideable_type")), F.lit("?")).alias("bike"),
        fn.utc_hour("started_at").cast("string").alias("hour"),
        F.weekday(day).cast("string").alias("weekday"),
        F.coalesce(fn.whole_years("birthday", day), F.lit(-1)).cast("double").alias("rider_age"),
        F.coalesce(F.col("is_member").cast("double"), F.lit(0.5)).alias("member"),
    )


def fit_duration_model(features: DataFrame, reg: float = 0.1) -> PipelineModel:
    train = features.where(F.col("duration").isNotNull()).withColumn("label", F.col("duration").cast("double"))
    stages = [
        FeatureHasher(inputCols=CATEGORIES + NUMERIC, outputCol="features", numFeatures=HASHED_FEATURES),
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=reg, elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_durations(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select("trip_id", "duration", F.col("prediction").alias("predicted_duration"))


def trip_duration_model(trips: DataFrame, riders: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(trips.sparkSession)
    # Fitting reads the features more than once, and prediction again.
    feats = trip_features(trips, riders).checkpoint()
    return predict_durations(fit_duration_model(feats), feats)
