"""Publish trips only from deliveries that agree with the sender's manifest.

Write, audit, publish: every delivered file is counted first.  Files that hold
as many rows as the sender announced are accepted and their trips published,
each in its latest accepted version.  All rows of other files wait in a
holding table, which the next run audits again: they are published once the
missing announcement arrives or the file is delivered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import schemas
from spokeyard.operators.dedup import latest_per_key
from spokeyard.plans import silver
from spokeyard.sources.storage import TableStore


class AuditedTripLoad:
    """The published trip table and the rows held back from it."""

    def __init__(self, store: TableStore, published: str = "trip_published", held: str = "trip_held"):
        self.store = store
        self.published = published
        self.held = held

    def _waiting(self, trip_feed: DataFrame) -> DataFrame:
        """Delivered rows and those held earlier; a file delivered again replaces its held rows."""
        columns = [*schemas.feed_columns("trip_feed"), "source_file", "landed_at"]
        delivered = trip_feed.select(*columns)
        held = self.store.current(self.held)
        if held is None:
            return delivered
        return delivered.unionByName(held.select(*columns).join(delivered.select("source_file").distinct(), "source_file", "left_anti"))

    def run(self, trip_feed: DataFrame, manifest: DataFrame) -> DataFrame:
        """Audit all waiting files, publish the accepted ones, hold the rest; return the published trips.

        Repeated rows count as rows of their file.  Running it again changes
        nothing, also after a stop between the two tables.
        """
        waiting = self._waiting(trip_feed)
        counted = waiting.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count"))
        accepted = manifest.select("source_file", "record_count").distinct().join(counted, ["source_file", "record_count"], "left_semi").select("source_file")
        good = waiting.join(accepted, "source_file", "left_semi")
        fresh = silver.type_trips(latest_per_key(good, "trip_id", "landed_at"), "source_file", "landed_at")
        published = self.store.current(self.published)
        if published is not None:
            fresh = latest_per_key(published.unionByName(fresh), "trip_id", "landed_at")
        held = waiting.join(accepted, "source_file", "left_anti")
        result = self.store.replace(fresh.select(*schemas.SILVER_TRIP.fieldNames(), "source_file", "landed_at"), self.published)
        self.store.replace(held, self.held)
        return result
