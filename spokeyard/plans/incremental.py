"""Incremental trip loading, one landing day at a time.

Trip records are grouped into batches by the UTC date they landed.  Each
pending batch is merged into the stored trip table by trip id, a
later-landed record replacing the stored one, and the batch's day is then
recorded in a log table.  Because the merge keeps the latest landing per
trip, it is idempotent and order-free: a stop between the table write and
the log write only makes the restart merge that batch again, with the same
result, and merging several pending days in one pass equals merging them
one after another.

The stored table is partitioned by a hash bucket of the trip id.  A merge
reads only the buckets its batch touches (partition pruning) and replaces
only those, so a small batch rewrites a small part of the table.  New buckets
are written beside the old ones, which stay in force until all are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from spokeyard import functions as fn
from spokeyard import schemas
from spokeyard.operators.dedup import latest_per_key
from spokeyard.plans import silver
from spokeyard.sources.storage import TableStore

BATCH_LOG = StructType([StructField("landing_date", DateType()), StructField("records", LongType())])

INCREMENTAL_TRIP = StructType([
    StructField("trip_id", StringType()),
    StructField("rideable_type", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("start_station_id", StringType()),
    StructField("end_station_id", StringType()),
    StructField("rider_id", IntegerType()),
    StructField("landed_at", TimestampType()),
    StructField("trip_duration", IntegerType()),
])

BUCKET_COL = "_bucket"

TRIP_COLUMNS = [
    "trip_id", "rideable_type", "started_at", "ended_at",
    "start_station_id", "end_station_id", "rider_id", "landed_at", "trip_duration",
]


def landed_batches(trip_feed: DataFrame) -> DataFrame:
    """Trip feed rows tagged with their landing batch (UTC landing date)."""
    return trip_feed.withColumn("_batch", fn.utc_date("landed_at"))


def typed_latest(batch_rows: DataFrame) -> DataFrame:
    """Latest landed row per trip id of raw feed rows, typed, with its duration."""
    raw = batch_rows.select(*schemas.feed_columns("trip_feed"), "landed_at")
    fresh = silver.with_duration(silver.type_trips(latest_per_key(raw, "trip_id", "landed_at"), "landed_at"))
    return fresh.select(*TRIP_COLUMNS)


def merge_typed(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Typed trip rows merged by trip id, the latest landing winning."""
    rows = fresh.select(*TRIP_COLUMNS)
    if stored is not None:
        rows = stored.select(*TRIP_COLUMNS).unionByName(rows)
    return latest_per_key(rows, "trip_id", "landed_at").select(*TRIP_COLUMNS)


def merge_by_trip(stored: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Merge raw batch rows into the stored trip table, latest landing winning."""
    return merge_typed(stored, typed_latest(batch_rows))


class IncrementalTripLoad:
    """State of an incremental trip load: the trip table and the batch log."""

    def __init__(
        self,
        store: TableStore,
        table: str = "fact_trip_incremental",
        log: str = "fact_trip_batches",
        buckets: int = 64,
    ):
        self.store = store
        self.table = table
        self.log = log
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("trip_id"), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        """The stored trip table (empty before the first merge)."""
        stored = self.store.current(self.table, BUCKET_COL)
        if stored is None:
            return self.store.spark.createDataFrame([], INCREMENTAL_TRIP)
        return stored.select(*TRIP_COLUMNS)

    def processed(self) -> DataFrame:
        done = self.store.current(self.log)
        return done if done is not None else self.store.spark.createDataFrame([], BATCH_LOG)

    def pending(self, trip_feed: DataFrame) -> DataFrame:
        """Landing days with records not merged yet: (landing_date, records), one row each.

        A day may be delivered in parts.  It is merged again whenever it holds
        another number of records than at its last merge; merging twice
        changes nothing.
        """
        days = landed_batches(trip_feed).groupBy(F.col("_batch").alias("landing_date")).agg(F.count(F.lit(1)).alias("records"))
        return days.join(self.processed(), ["landing_date", "records"], "left_anti")

    def run(self, trip_feed: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Merge pending batches (the earliest ``max_batches`` of them, or all).

        The pending days are a list of calendar dates and the touched buckets
        at most ``buckets`` numbers, both small by nature; the merge itself
        is one distributed job per call.
        """
        pending = [tuple(r) for r in self.pending(trip_feed).orderBy("landing_date").collect()][:max_batches]
        if not pending:
            return self.read()
        days = [day for day, _ in pending]
        batch = landed_batches(trip_feed).where(F.col("_batch").isin(days)).drop("_batch")
        fresh = typed_latest(batch).withColumn(BUCKET_COL, self._bucket()).checkpoint()
        touched = [r[0] for r in fresh.select(BUCKET_COL).distinct().collect()]
        stored = self.store.current(self.table, BUCKET_COL)
        if stored is not None:
            stored = stored.where(F.col(BUCKET_COL).isin(touched))
        merged = merge_typed(stored, fresh).withColumn(BUCKET_COL, self._bucket())
        self.store.replace(merged, self.table, BUCKET_COL)
        earlier = self.processed().where(~F.col("landing_date").isin(days))
        done = earlier.unionByName(self.store.spark.createDataFrame(pending, BATCH_LOG))
        self.store.replace(done, self.log)
        return self.read()
