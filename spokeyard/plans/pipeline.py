"""Layer loads and the full refresh, plus runnable entry points.

A :class:`Warehouse` ties a folder of raw feeds to a :class:`TableStore`.
Loads run in the order bronze, silver, gold; each replaces its tables
whole, so rerunning any step, or the whole refresh after a stop at any
point, leaves the same tables as one clean run.  Dimensions are stored and
read back before the facts are built, so both facts share one stored date
dimension and the planner sees the dimensions' real sizes.

The functions at the bottom take ``(spark, feed_dir)``; each writes into a
new folder beside the session's checkpoint folder and returns the rows it
stored, or one ``(table_name, row_count)`` row per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spokeyard import schemas
from spokeyard.plans import gold, reports, silver
from spokeyard.session import configure, new_work_root
from spokeyard.sources.feeds import Feeds
from spokeyard.sources.storage import RefreshStopped, TableStore

COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def counts_frame(spark: SparkSession, counts: dict[str, int], schema: StructType = COUNTS) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)


class Warehouse:
    """Bronze, silver and gold tables built from one folder of raw feeds."""

    def __init__(self, spark: SparkSession, feeds, root: str | None = None, fmt: str = "parquet", folders: dict[str, str] | None = None):
        """``feeds`` is a folder of feed tables, or any object with the four feeds as attributes."""
        self.spark = spark
        self.feeds = Feeds(spark, feeds) if isinstance(feeds, str) else feeds
        self.store = TableStore(spark, root or new_work_root(spark), fmt, folders)
        # Silver tables that this object has stored; others at the root may stem from other feeds.
        self._typed: set[str] = set()

    # -- typed rows straight from the feeds (nothing stored)
    def typed(self, feed: str) -> DataFrame:
        return silver.TYPERS[feed](getattr(self.feeds, feed.removesuffix("_feed")))

    # -- S5
    def init_tables(self) -> dict[str, int]:
        self.store.init_tables(schemas.ALL_TABLES)
        return {name: 0 for name in schemas.ALL_TABLES}

    # -- L1
    def bronze_load(self) -> dict[str, int]:
        out = {}
        for feed, (bronze_name, _) in schemas.FEEDS.items():
            frame = silver.bronze_columns(getattr(self.feeds, feed.removesuffix("_feed")), schemas.feed_columns(feed))
            out[bronze_name] = self.store.write(frame, bronze_name).count()
        return out

    # -- L2-L5
    def silver_load(self, feed: str, from_bronze: bool = True) -> DataFrame:
        bronze_name, silver_name = schemas.FEEDS[feed]
        source = self.store.read(bronze_name) if from_bronze else getattr(self.feeds, feed.removesuffix("_feed"))
        stored = self.store.write(silver.TYPERS[feed](source), silver_name)
        self._typed.add(silver_name)
        return stored

    def silver_source(self, name: str) -> DataFrame:
        """A silver table: read back if it was loaded from these feeds, else typed from its feed."""
        if name in self._typed:
            return self.store.read(name)
        feed = next(f for f, (_, s) in schemas.FEEDS.items() if s == name)
        return self.typed(feed)

    # -- G1-G5
    def build_dimensions(self) -> dict[str, DataFrame]:
        trip = self.silver_source("silver_trip")
        payment = self.silver_source("silver_payment")
        built = {
            "dim_bike": gold.make_bike_dimension(trip),
            "dim_date": gold.make_date_dimension(trip, payment),
            "dim_time": gold.make_time_dimension(trip),
            "dim_station": gold.make_station_dimension(self.silver_source("silver_station")),
            "dim_rider": gold.make_rider_dimension(self.silver_source("silver_rider")),
        }
        return {name: self.store.write(df, name) for name, df in built.items()}

    def build_dimension(self, name: str) -> DataFrame:
        trip = self.silver_source("silver_trip")
        if name == "dim_bike":
            df = gold.make_bike_dimension(trip)
        elif name == "dim_date":
            df = gold.make_date_dimension(trip, self.silver_source("silver_payment"))
        elif name == "dim_time":
            df = gold.make_time_dimension(trip)
        elif name == "dim_station":
            df = gold.make_station_dimension(self.silver_source("silver_station"))
        else:
            df = gold.make_rider_dimension(self.silver_source("silver_rider"))
        return self.store.write(df, name)

    # -- G6, G7 against stored dimensions
    def build_trip_fact(self) -> DataFrame:
        fact = gold.make_trip_fact(
            self.silver_source("silver_trip"),
            self.silver_source("silver_rider"),
            self.store.read("dim_bike"),
            self.store.read("dim_date"),
            self.store.read("dim_time"),
        )
        return self.store.write(fact, "fact_trip")

    def build_payment_fact(self) -> DataFrame:
        fact = gold.make_payment_fact(self.silver_source("silver_payment"), self.store.read("dim_date"))
        return self.store.write(fact, "fact_payment")

    # -- G8
    def gold_build(self) -> dict[str, int]:
        """Store five dimensions, then both facts against them.

        Typed trips and payments feed four of the seven tables, so they are
        stored first, unless they have been already.
        """
        for feed, silver_name in (("trip_feed", "silver_trip"), ("payment_feed", "silver_payment")):
            if silver_name not in self._typed:
                self.silver_load(feed, from_bronze=False)
        tables = self.build_dimensions()
        tables["fact_trip"] = self.build_trip_fact()
        tables["fact_payment"] = self.build_payment_fact()
        return {name: tables[name].count() for name in schemas.GOLD}

    # -- L6
    def full_refresh(self) -> dict[str, int]:
        self.init_tables()
        counts = self.bronze_load()
        for feed, (_, silver_name) in schemas.FEEDS.items():
            counts[silver_name] = self.silver_load(feed).count()
        counts.update(self.gold_build())
        return {name: counts[name] for name in schemas.ALL_TABLES}

    # -- reports over stored gold
    def gold_views(self) -> tuple[DataFrame, DataFrame]:
        s = self.store
        trips = reports.trip_view_from_gold(s.read("fact_trip"), s.read("dim_date"), s.read("dim_time"))
        payments = reports.payment_view_from_gold(s.read("fact_payment"), s.read("dim_date"))
        return trips, payments

    def gold_reports(self) -> dict[str, DataFrame]:
        trips, payments = self.gold_views()
        return reports.all_reports(trips, payments, self.store.read("dim_rider"), self.store.read("dim_station"))

    def report_run(self) -> dict[str, int]:
        """Store the twelve reports computed from the stored gold tables."""
        out = {}
        for name, df in self.gold_reports().items():
            out[name] = self.store.write(df, name, declared=df.schema).count()
        return out


def silver_views(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Trip view, payment view, typed riders and typed stations, straight from the feeds."""
    feeds = Feeds(spark, feed_dir)
    trip = silver.type_trips(feeds.trip)
    rider = silver.type_riders(feeds.rider)
    payment = silver.type_payments(feeds.payment)
    station = silver.type_stations(feeds.station)
    return (
        reports.trip_view_from_silver(trip),
        reports.payment_view_from_silver(payment),
        rider,
        station,
    )


# ---------------------------------------------------------------- runnable jobs


def _warehouse(spark: SparkSession, feed_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``; without it, one in a new folder beside the checkpoint folder."""
    configure(spark)
    return Warehouse(spark, feed_dir, root)


def init_tables(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Create the fifteen tables empty with their declared schemas."""
    return counts_frame(spark, _warehouse(spark, feed_dir, root).init_tables())


def bronze_load(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store the four raw feeds as all-text bronze tables; report row counts."""
    return counts_frame(spark, _warehouse(spark, feed_dir, root).bronze_load())


def _silver(feed: str):
    def job(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
        return _warehouse(spark, feed_dir, root).silver_load(feed, from_bronze=False)

    job.__doc__ = f"Type {feed} into its silver table, keeping every row; return the stored rows."
    job.__name__ = schemas.FEEDS[feed][1]
    return job


silver_trip = _silver("trip_feed")
silver_payment = _silver("payment_feed")
silver_station = _silver("station_feed")
silver_rider = _silver("rider_feed")


def _dimension(name: str):
    def job(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
        return _warehouse(spark, feed_dir, root).build_dimension(name)

    job.__doc__ = f"Build and store {name}; return the stored rows."
    job.__name__ = name
    return job


dim_bike = _dimension("dim_bike")
dim_date = _dimension("dim_date")
dim_time = _dimension("dim_time")
dim_station = _dimension("dim_station")
dim_rider = _dimension("dim_rider")


def fact_trip(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store the dimensions, then build and store the trip fact against them."""
    wh = _warehouse(spark, feed_dir, root)
    wh.build_dimensions()
    return wh.build_trip_fact()


def fact_payment(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Store the date dimension, then build and store the payment fact against it."""
    wh = _warehouse(spark, feed_dir, root)
    wh.build_dimension("dim_date")
    return wh.build_payment_fact()


def gold_build(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the seven gold tables; report row counts."""
    return counts_frame(spark, _warehouse(spark, feed_dir, root).gold_build())


def full_refresh(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all fifteen tables from the feeds; report row counts."""
    return counts_frame(spark, _warehouse(spark, feed_dir, root).full_refresh())


REPORT_COUNTS = StructType([StructField("report_name", StringType()), StructField("row_count", LongType())])


def report_run(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Build gold, then store the twelve reports computed from it; report their sizes."""
    wh = _warehouse(spark, feed_dir, root)
    wh.gold_build()
    return counts_frame(spark, wh.report_run(), REPORT_COUNTS)


def _report(name: str):
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        configure(spark)
        trips, payments, riders, stations = silver_views(spark, feed_dir)
        return reports.all_reports(trips, payments, riders, stations)[name]

    job.__doc__ = f"The {name} report, computed from the feeds."
    job.__name__ = name
    return job


duration_by_weekday = _report("duration_by_weekday")
duration_by_hour = _report("duration_by_hour")
duration_by_start_station = _report("duration_by_start_station")
duration_by_end_station = _report("duration_by_end_station")
duration_by_age = _report("duration_by_age")
duration_by_membership = _report("duration_by_membership")
spend_by_month = _report("spend_by_month")
spend_by_quarter = _report("spend_by_quarter")
spend_by_year = _report("spend_by_year")
spend_by_signup_age = _report("spend_by_signup_age")
member_spend_by_rides = _report("member_spend_by_rides")
member_spend_by_minutes = _report("member_spend_by_minutes")


def refresh_restart(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Run a full refresh that stops after its fourth table write, then rerun it
    from the start into the same folder; report the final table sizes.

    Every step replaces its tables whole, so the rerun leaves the same
    tables as one uninterrupted refresh.
    """
    wh = _warehouse(spark, feed_dir, root)
    wh.store.stop_after = 4
    try:
        wh.full_refresh()
    except RefreshStopped:
        pass
    wh.store.stop_after = None
    return counts_frame(spark, wh.full_refresh())
