"""Bronze ingest from landed files: CSV text lines and zipped CSV exports.

Landed CSV files arrive as text lines (one row per line with its file path
and line number).  Each feed's lines are split by position into the
all-text bronze schema, JVM-side.  Zipped trip exports are decoded per
archive on the executors; unreadable archives are listed, not fatal.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from spokeyard import schemas
from spokeyard.session import configure, new_work_root
from spokeyard.sources import archives
from spokeyard.sources.csv_text import landed_feed_rows
from spokeyard.sources.feeds import Feeds
from spokeyard.sources.storage import TableStore


def ingest_archives(landing_archives: DataFrame, store: TableStore) -> DataFrame:
    """Write archive trip rows to ``bronze_trip`` and unreadable archives to
    ``unreadable_archives``; return the trip rows with their origin."""
    lines = archives.archive_lines(landing_archives).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = archives.archive_trip_rows(lines)
        bad = archives.unreadable_archives(lines)
        store.write(bad, "unreadable_archives", declared=bad.schema)
        stored = store.write(rows, "bronze_trip_archived", declared=rows.schema)
        bronze = stored.select(*schemas.BRONZE_TRIP.fieldNames())
        store.write(bronze, "bronze_trip", declared=schemas.BRONZE_TRIP)
        return stored
    finally:
        lines.unpersist()


def _landed(feed: str):
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        configure(spark)
        return landed_feed_rows(Feeds(spark, feed_dir).landing_lines, feed)

    job.__doc__ = f"Landed {feed} CSV lines split by position into bronze text fields."
    job.__name__ = f"ingest_csv_{feed}"
    return job


ingest_csv_trips = _landed("trips")
ingest_csv_riders = _landed("riders")
ingest_csv_payments = _landed("payments")


def ingest_zipped_csv(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Trip rows from every readable zip archive, stored to bronze."""
    configure(spark)
    store = TableStore(spark, root or new_work_root(spark, "ingest"))
    return ingest_archives(Feeds(spark, feed_dir).landing_archives, store)
