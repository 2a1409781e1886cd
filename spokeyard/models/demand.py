"""Forecast hourly departures per station for the coming days.

A seasonal profile: the expected departures of a station in a given weekday
and hour are the weighted mean over all weeks since its first ride, weeks
without rides counting as zero.  A week's weight halves every ``half_life``
weeks.  The forecast lists every hour of the ``days`` days after the last
observed start hour for every station, zeros included.  Times are handled as
epoch seconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7 * 86400


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and start hour (epoch seconds of the hour)."""
    t = trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    hour = F.unix_seconds("started_at") - F.pmod(F.unix_seconds("started_at"), F.lit(3600))
    return t.groupBy(F.col("start_station_id").alias("station_id"), hour.alias("hour_secs")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def seasonal_forecast(hourly: DataFrame, end_secs: int, half_life: float = 8.0, days: int = 7) -> DataFrame:
    """Forecast the ``days`` days from ``end_secs`` on, from all hours before it."""
    keep = 0.5 ** (1 / half_life)
    past = hourly.where(F.col("hour_secs") < end_secs).select(
        "station_id",
        "departures",
        F.pmod(F.col("hour_secs") - F.lit(end_secs), F.lit(WEEK)).alias("slot"),
        F.floor((F.lit(end_secs - 1) - F.col("hour_secs")) / WEEK).alias("age"),
    )
    profile = past.groupBy("station_id", "slot").agg(F.sum(F.col("departures") * F.pow(F.lit(keep), "age")).alias("weighted"))
    # The weights of all weeks since a station's first ride, summed as a geometric series.
    weights = (F.lit(1.0) - F.pow(F.lit(keep), F.max("age") + 1)) / (1 - keep)
    ahead = past.groupBy("station_id").agg(weights.alias("weights")).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit((days * 24 - 1) * 3600), F.lit(3600)))
    )
    return (
        ahead.withColumn("slot", F.pmod(F.col("ahead"), F.lit(WEEK)).cast("long"))
        .join(profile, ["station_id", "slot"], "left")
        .select(
            "station_id",
            F.timestamp_seconds(F.lit(end_secs) + F.col("ahead")).alias("forecast_hour"),
            F.coalesce(F.col("weighted") / F.col("weights"), F.lit(0.0)).alias("expected_departures"),
        )
    )


def forecast_start(hourly: DataFrame) -> int:
    """Epoch seconds of the hour after the last observed start hour; 0 without rides."""
    return int(hourly.agg(F.coalesce(F.max("hour_secs") + 3600, F.lit(0))).first()[0])


def station_demand_forecast(trips: DataFrame, half_life: float = 8.0, days: int = 7) -> DataFrame:
    """Forecast from rides with their landing times; a start after the landing is a typing error and left out."""
    hourly = hourly_departures(trips.where("started_at <= landed_at"))
    return seasonal_forecast(hourly, forecast_start(hourly), half_life, days)
