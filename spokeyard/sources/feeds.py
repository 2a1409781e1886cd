"""Readers for the raw feed tables as delivered.

The feeds arrive as Parquet tables named ``trip_feed``, ``payment_feed``,
``rider_feed``, ``station_feed``, ``feed_manifest``, ``landing_lines`` and
``landing_archives`` inside one folder.  Readers are lazy: Catalyst prunes
columns and pushes filters into the scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "trip_feed",
    "payment_feed",
    "rider_feed",
    "station_feed",
    "feed_manifest",
    "landing_lines",
    "landing_archives",
)


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Lazily scan one feed table from ``feed_dir``."""
    if name not in FEED_TABLES:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.parquet(feed_path(feed_dir, name))


class Feeds:
    """The feed tables of one folder, each scanned on first use."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def __getattr__(self, name: str) -> DataFrame:
        table = f"{name}_feed" if f"{name}_feed" in FEED_TABLES else name
        if table not in FEED_TABLES:
            raise AttributeError(name)
        df = read_feed(self.spark, self.feed_dir, table)
        setattr(self, name, df)
        return df
