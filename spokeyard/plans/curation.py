"""Curating the raw feeds: current versions, merges, history and validation.

The feeds repeat records, re-deliver them later and correct them.  These
jobs pick the current version of each record, keep a validity history of
riders, set failing rows aside with their reasons, and reconcile what
arrived with what the sender announced.  Each job is a shuffle on its key;
rule checks against reference lists are joins with the distinct keys of
those lists, never a per-row lookup.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard import schemas
from spokeyard.operators.asof import join_as_of
from spokeyard.operators.dedup import latest_per_key
from spokeyard.plans import silver

RIDEABLE_TYPES = ["classic_bike", "electric_bike", "docked_bike"]

# ---------------------------------------------------------------- current versions


TRIP_PARSERS = {
    "started_at": fn.parse_trip_time,
    "ended_at": fn.parse_trip_time,
    "rider_id": fn.parse_int_id,
}


def current_trips(trip_feed: DataFrame, columns: list[str] | None = None, copies: bool = False) -> DataFrame:
    """Latest-landed row per exact trip id, typed as in silver, with its duration.

    ``columns`` names the feed columns a caller needs (all by default).  The
    latest version is picked with an aggregate over a struct of the carried
    columns, which the optimizer cannot narrow afterwards, so carrying only
    what is used keeps the sort and shuffle small.  ``duration`` is added
    when both times are carried.
    """
    feed_cols = schemas.feed_columns("trip_feed") + ["source_file"]
    wanted = [c for c in feed_cols if c != "trip_id" and (columns is None or c in columns)]
    raw = trip_feed.select("trip_id", *wanted, "landed_at")
    latest = latest_per_key(raw, "trip_id", "landed_at", copies="copies" if copies else None)
    typed = [TRIP_PARSERS[c](c).alias(c) if c in TRIP_PARSERS else F.col(c) for c in wanted]
    out = latest.select("trip_id", *typed, "landed_at", *(["copies"] if copies else []))
    if "started_at" in wanted and "ended_at" in wanted:
        out = out.withColumn("duration", fn.duration_minutes("started_at", "ended_at"))
    return out


def dedup_trips(trip_feed: DataFrame) -> DataFrame:
    """One row per trip id: the latest landed version and how many copies arrived."""
    return current_trips(trip_feed, copies=True).drop("duration").select(
        *schemas.SILVER_TRIP.fieldNames(), "source_file", "landed_at", "copies"
    )


def dedup_payments(payment_feed: DataFrame) -> DataFrame:
    """One row per payment id text: the latest landed version, typed, with its copy count."""
    raw = payment_feed.select(*schemas.feed_columns("payment_feed"), "source_file", "landed_at")
    latest = latest_per_key(raw, "payment_id", "landed_at", copies="copies")
    return latest.select(
        F.col("payment_id").alias("payment_key"),
        fn.parse_int_id("payment_id").alias("payment_id"),
        fn.parse_iso_date("date").alias("date"),
        fn.parse_amount("amount").alias("amount"),
        fn.parse_int_id("rider_id").alias("rider_id"),
        "source_file",
        "landed_at",
        "copies",
    )


def typed_rider_versions(rider_feed: DataFrame) -> DataFrame:
    """Typed rider rows with a valid id, keeping their landing time."""
    typed = silver.type_riders(rider_feed, "landed_at")
    return typed.where(F.col("rider_id").isNotNull())


def upsert_riders(rider_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current rider table: per parsed id, the fields of its latest-landed row.

    ``current`` is an earlier result to merge into; a stored row is replaced
    only by a row that landed no earlier.  Merging the same rows again
    changes nothing.
    """
    fresh = typed_rider_versions(rider_feed).withColumnRenamed("landed_at", "updated_at")
    if current is not None:
        fresh = current.select(*fresh.columns).unionByName(fresh)
    return latest_per_key(fresh, "rider_id", "updated_at").select(
        *schemas.SILVER_RIDER.fieldNames(), "updated_at"
    )


def rider_history(rider_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every version of each rider with its validity interval.

    One row per parsed id and landing time; ``valid_to`` is the rider's next
    landing time.  A rider has one version per delivered snapshot, so the
    window per rider is bounded by the number of deliveries.
    """
    versions = typed_rider_versions(rider_feed).withColumnRenamed("landed_at", "valid_from")
    if stored is not None:
        versions = stored.select(*versions.columns).unionByName(versions)
    versions = latest_per_key(versions, ["rider_id", "valid_from"], "valid_from")
    w = Window.partitionBy("rider_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        *schemas.SILVER_RIDER.fieldNames(),
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def riders_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each current trip with its rider's membership as it stood when the ride began.

    ``history`` has every version of each rider.  The version in force is the
    latest one that had landed by the start of the ride, so versions landing
    later never change the ride's row.
    """
    versions = history.select("rider_id", "is_member", "account_end", F.col("valid_from").alias("version_from"))
    return join_as_of(trips.select("trip_id", "rider_id", "started_at"), versions, "rider_id", "started_at", "version_from")


# ---------------------------------------------------------------- validation


def _reasons(rules: dict[str, Column]) -> Column:
    """Sorted names of the failed rules (each rule column is true on failure)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_compact(F.array(*flags))


def _known(keys: DataFrame, key_expr: Column, flag: str) -> DataFrame:
    return keys.select(key_expr.alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull()).distinct().withColumn(flag, F.lit(True))


def annotate_trips(trip_feed: DataFrame, station_feed: DataFrame, rider_feed: DataFrame) -> DataFrame:
    """Trip feed rows with the sorted list of rules each fails, and the row typed
    as in silver (``typed``), parsed once for both."""
    stations = _known(station_feed, F.col("station_id"), "_st")
    riders = _known(rider_feed, fn.parse_int_id("rider_id"), "_rd")
    start = stations.select(F.col("__st_key").alias("_s_key"), F.col("_st").alias("_s_ok"))
    end = stations.select(F.col("__st_key").alias("_e_key"), F.col("_st").alias("_e_ok"))
    t = trip_feed.select(
        *schemas.feed_columns("trip_feed"), "source_file", "landed_at",
        fn.parse_trip_time("started_at").alias("_start"),
        fn.parse_trip_time("ended_at").alias("_end"),
        fn.parse_int_id("rider_id").alias("_rider"),
    )
    t = (
        t.join(start, F.col("start_station_id") == F.col("_s_key"), "left")
        .join(end, F.col("end_station_id") == F.col("_e_key"), "left")
        .join(riders, F.col("_rider") == F.col("__rd_key"), "left")
    )
    rules = {
        "bad_started_at": F.col("_start").isNull(),
        "bad_ended_at": F.col("_end").isNull(),
        "negative_duration": F.col("_end") < F.col("_start"),
        "bad_rideable_type": ~F.coalesce(F.col("rideable_type").isin(RIDEABLE_TYPES), F.lit(False)),
        "unknown_start_station": F.col("_s_ok").isNull(),
        "unknown_end_station": F.col("end_station_id").isNotNull() & F.col("_e_ok").isNull(),
        "unknown_rider": F.col("_rd").isNull(),
    }
    typed = F.struct(
        "trip_id", "rideable_type", F.col("_start").alias("started_at"), F.col("_end").alias("ended_at"),
        "start_station_id", "end_station_id", F.col("_rider").alias("rider_id"),
    )
    return t.select(
        *schemas.feed_columns("trip_feed"), "source_file", "landed_at",
        _reasons(rules).alias("reasons"), typed.alias("typed"),
    )


def annotate_payments(payment_feed: DataFrame, rider_feed: DataFrame) -> DataFrame:
    """Payment feed rows with the sorted list of rules each fails, and the row typed."""
    riders = _known(rider_feed, fn.parse_int_id("rider_id"), "_rd")
    p = payment_feed.select(
        *schemas.feed_columns("payment_feed"), "source_file", "landed_at",
        fn.parse_int_id("payment_id").alias("_pid"),
        fn.parse_iso_date("date").alias("_date"),
        fn.parse_amount("amount").alias("_amount"),
        fn.parse_int_id("rider_id").alias("_rider"),
    )
    p = p.join(riders, F.col("_rider") == F.col("__rd_key"), "left")
    rules = {
        "bad_payment_id": F.col("_pid").isNull(),
        "bad_date": F.col("_date").isNull(),
        "bad_amount": F.col("_amount").isNull(),
        "unknown_rider": F.col("_rd").isNull(),
    }
    typed = F.struct(
        F.col("_pid").alias("payment_id"), F.col("_date").alias("date"),
        F.col("_amount").alias("amount"), F.col("_rider").alias("rider_id"),
    )
    return p.select(
        *schemas.feed_columns("payment_feed"), "source_file", "landed_at",
        _reasons(rules).alias("reasons"), typed.alias("typed"),
    )


def annotate_riders(rider_feed: DataFrame) -> DataFrame:
    """Rider feed rows with the sorted list of rules each fails, and the row typed."""
    r = rider_feed.select(
        *schemas.feed_columns("rider_feed"), "source_file", "landed_at",
        fn.parse_int_id("rider_id").alias("_rid"),
        fn.parse_iso_date("birthday").alias("_birthday"),
        fn.parse_iso_date("account_start").alias("_start"),
        fn.parse_iso_date("account_end").alias("_end"),
        fn.parse_flag("is_member").alias("_member"),
    )
    rules = {
        "bad_rider_id": F.col("_rid").isNull(),
        "bad_birthday": F.col("_birthday").isNull(),
        "bad_account_start": F.col("_start").isNull(),
        "bad_account_end": F.col("account_end").isNotNull() & F.col("_end").isNull(),
        "bad_is_member": F.col("_member").isNull(),
    }
    typed = F.struct(
        F.col("_rid").alias("rider_id"), "first", "last", "address", F.col("_birthday").alias("birthday"),
        F.col("_start").alias("account_start"), F.col("_end").alias("account_end"),
        F.col("_member").alias("is_member"),
    )
    return r.select(
        *schemas.feed_columns("rider_feed"), "source_file", "landed_at",
        _reasons(rules).alias("reasons"), typed.alias("typed"),
    )


def split_valid(annotated: DataFrame, store, typed_name: str, quarantine_name: str) -> DataFrame:
    """Write passing rows, typed, and failing rows with reasons; return the failing rows."""
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passing = annotated.where(F.size("reasons") == 0).select("typed.*")
        store.write(passing, typed_name, declared=passing.schema)
        failing = annotated.where(F.size("reasons") > 0).drop("typed")
        return store.write(failing, quarantine_name, declared=failing.schema)
    finally:
        annotated.unpersist()


# ---------------------------------------------------------------- delivery reports


def duplicate_trips(trip_feed: DataFrame) -> DataFrame:
    """Trips delivered more than once: copies, distinct versions, files, first and last landing.

    Distinct values are collected as digests of 16 bytes, so each row is
    shuffled once, and only after the copies in one task have been combined.
    """
    # JSON leaves out nulls, so a null differs from every text.
    version = F.to_json(F.struct(*schemas.feed_columns("trip_feed")[1:]))
    digests = lambda text: F.size(F.collect_set(F.unhex(F.md5(text)))).cast("bigint")
    return (
        trip_feed.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            digests(version).alias("versions"),
            digests(F.col("source_file")).alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def station_conflicts(station_feed: DataFrame) -> DataFrame:
    """Stations listed more than once, and whether the listings disagree."""
    version = F.struct("name", "longitude", "latitude")
    return (
        station_feed.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(version).alias("versions"))
        .where(F.col("listings") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def late_arrivals(trip_feed: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per UTC landing day: rows, rows landing over ``late_hours`` after the ride ended,
    rows whose lateness is unknown, and the largest lateness in hours."""
    lateness = fn.hours_between(fn.parse_trip_time("ended_at"), F.col("landed_at"))
    rows = trip_feed.select(fn.utc_date("landed_at").alias("landing_date"), lateness.alias("_late"))
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_late") > late_hours, 1)).alias("late_rows"),
        F.count(F.when(F.col("_late").isNull(), 1)).alias("unknown_rows"),
        F.max("_late").alias("max_lateness_hours"),
    )


def reconcile_manifest(manifest: DataFrame, trip_feed: DataFrame, payment_feed: DataFrame, rider_feed: DataFrame) -> DataFrame:
    """Every announced or delivered file with claimed and received counts and amounts."""
    claims = manifest.select(
        "source_file", F.col("feed").alias("_claimed_feed"),
        F.col("record_count").alias("claimed_count"), F.col("amount_total").alias("claimed_amount"),
    ).dropDuplicates(["source_file"])
    received = (
        trip_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("received_count"))
        .select("source_file", F.lit("trips").alias("_got_feed"), "received_count", F.lit(None).cast("double").alias("received_amount"))
        .unionByName(
            payment_feed.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("received_count"),
                F.sum(fn.parse_amount("amount").cast("double")).alias("received_amount"),
            ).select("source_file", F.lit("payments").alias("_got_feed"), "received_count", "received_amount")
        )
        .unionByName(
            rider_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("received_count"))
            .select("source_file", F.lit("riders").alias("_got_feed"), "received_count", F.lit(None).cast("double").alias("received_amount"))
        )
    )
    joined = claims.join(received, "source_file", "full")
    feed = F.coalesce("_claimed_feed", "_got_feed")
    got = F.coalesce("received_count", F.lit(0))
    amounts_agree = F.coalesce(F.abs(F.col("claimed_amount") - F.col("received_amount")) < 0.005, F.lit(False))
    status = (
        F.when(F.col("_claimed_feed").isNull(), "unannounced")
        .when(got == 0, "missing")
        .when((F.col("claimed_count") == got) & ((feed != "payments") | amounts_agree), "ok")
        .otherwise("mismatch")
    )
    return joined.select(
        "source_file", feed.alias("feed"), "claimed_count", got.cast("bigint").alias("received_count"),
        "claimed_amount", "received_amount", status.alias("status"),
    )


def orphan_keys(trip_feed: DataFrame, payment_feed: DataFrame, station_feed: DataFrame, rider_feed: DataFrame) -> DataFrame:
    """Station and rider ids referenced by trips or payments but missing from the lists.

    Rows are counted per key first, so only distinct keys meet the lists.
    """
    stations = station_feed.select(F.col("station_id").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    riders = rider_feed.select(fn.parse_int_id("rider_id").alias("_key")).where(F.col("_key").isNotNull()).distinct()

    def orphans(kind: str, rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
        counted = rows.select(key.alias("_key")).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("row_count"))
        return counted.join(known, "_key", "left_anti").select(
            F.lit(kind).alias("kind"), F.col("_key").cast("string").alias("key_value"), "row_count"
        )

    return (
        orphans("trip_start_station", trip_feed, F.col("start_station_id"), stations)
        .unionByName(orphans("trip_end_station", trip_feed, F.col("end_station_id"), stations))
        .unionByName(orphans("trip_rider", trip_feed, fn.parse_int_id("rider_id"), riders))
        .unionByName(orphans("payment_rider", payment_feed, fn.parse_int_id("rider_id"), riders))
    )
