"""From landed files to the twelve reports, in one warehouse folder.

Zipped exports and CSV text take the place of the raw feeds.  Every layer is
stored below the root the caller names and the next one is computed from it;
a run that stopped can be repeated, and each table is replaced whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from spokeyard import schemas
from spokeyard.plans.pipeline import Warehouse
from spokeyard.plans.reports import REPORT_NAMES
from spokeyard.session import configure, new_work_root
from spokeyard.sources import archives
from spokeyard.sources.csv_text import landed_feed_rows
from spokeyard.sources.feeds import Feeds

LAYER_FOLDERS = {
    **{name: f"Bronze/{name.removeprefix('bronze_')}" for name in schemas.BRONZE},
    **{name: f"Silver/{name.removeprefix('silver_')}" for name in schemas.SILVER},
    **{name: f"Gold/{name}" for name in schemas.GOLD},
    **{name: f"Reports/{name}" for name in REPORT_NAMES},
}


class LandedFeeds:
    """The four feeds as landed files hold them; stations come from the station list."""

    def __init__(self, feeds: Feeds):
        self.archived = archives.archive_lines(feeds.landing_archives).persist(StorageLevel.MEMORY_AND_DISK)
        columns = schemas.feed_columns("trip_feed")
        zipped = archives.archive_trip_rows(self.archived).select(*columns)
        self.trip = zipped.unionByName(landed_feed_rows(feeds.landing_lines, "trips").select(*columns))
        self.payment = landed_feed_rows(feeds.landing_lines, "payments")
        self.rider = landed_feed_rows(feeds.landing_lines, "riders")
        self.station = feeds.station


def files_to_reports(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store every layer and report below ``root``; return the place and size of each of the 27 tables.

    Archives that couldn't be read are listed in ``Unreadable/archives``.
    """
    configure(spark)
    landed = LandedFeeds(Feeds(spark, feed_dir))
    warehouse = Warehouse(spark, landed, root or new_work_root(spark), folders={**LAYER_FOLDERS, "unreadable": "Unreadable/archives"})
    try:
        counts = warehouse.bronze_load()
        unreadable = archives.unreadable_archives(landed.archived)
        warehouse.store.write(unreadable, "unreadable", declared=unreadable.schema)
    finally:
        landed.archived.unpersist()
    for feed, (_, silver_name) in schemas.FEEDS.items():
        counts[silver_name] = warehouse.silver_load(feed).count()
    counts |= warehouse.gold_build() | warehouse.report_run()
    return spark.createDataFrame([(LAYER_FOLDERS[name], n) for name, n in counts.items()], "location string, row_count long")
