"""Approximate aggregates: distinct riders, duration quantiles, heavy stations.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``,
about 1.6% standard error at ``lg_k = 12``; small sets are kept as exact
lists inside the sketch).  Quantiles use ``percentile_approx``, whose rank
error is 1 / accuracy of the group size.  All of these combine partially
on the map side, so a hot station or day costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard.session import ensure_checkpoint_dir

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def _distinct_riders(trips: DataFrame, key, name: str) -> DataFrame:
    keyed = trips.select(key.alias(name), "rider_id").where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("rider_id", HLL_LG_K)), F.lit(0)
        ).cast("bigint").alias("riders")
    )


def approx_distinct_riders_by_day(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders per ride start date."""
    return _distinct_riders(trips, fn.utc_date("started_at"), "date")


def approx_distinct_riders_by_station(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders per start station."""
    return _distinct_riders(trips, F.col("start_station_id"), "station_id")


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per bike type."""
    timed = trips.where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = timed.groupBy("rideable_type").agg(q.alias("_q"))
    return out.select(
        "rideable_type",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_start_stations(trips: DataFrame, share: float = 0.015) -> DataFrame:
    """Start stations carrying at least ``share`` of all rides with a start station.

    Per-station counts are exact and cheap: one partial aggregate per task,
    then one row per station, which is checkpointed.  The total is then
    one number summed from those rows.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    counts = (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    total = counts.agg(F.sum("trips")).first()[0] or 0
    return counts.where(F.col("trips") >= F.lit(total * share))
