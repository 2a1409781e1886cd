"""As-of joins: give each fact the version of its key that was in force at its time.

Facts and versions are merged into one stream per key, ordered by time, and
the last version seen is carried forward to the facts after it.  The stream
is cut into days, each scanned by itself, so a key with a large share of all
facts spreads over as many tasks as it has days.  A day starts with the last
version of the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.functions import utc_date
from spokeyard.session import ensure_checkpoint_dir


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Every row of ``facts`` with the other columns of the latest version of its ``key`` not later than ``at``.

    ``versions`` has ``key``, the time ``since`` which a version is in force,
    and its values; the latest one counts as it is, NULLs included.  Facts
    without a key, a time or a version get NULLs.  A key has one version per
    time.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    values = [c for c in versions.columns if c != key]
    version, fact = F.struct(*values), F.struct(*facts.columns)
    no_version = F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType)
    no_fact = F.lit(None).cast(facts.select(fact.alias("f")).schema["f"].dataType)

    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    stream = facts.where(placed).select(F.col(key).alias("_key"), F.col(at).alias("_at"), fact.alias("_fact"), no_version.alias("_version"))
    stream = stream.unionByName(
        versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), no_fact.alias("_fact"), version.alias("_version"))
    )
    stream = stream.withColumn("_day", utc_date("_at")).checkpoint()

    # A version counts from its own time on, so it comes before the facts of that time.
    within = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    scanned = stream.withColumn("_latest", F.last("_version", ignorenulls=True).over(within)).where("_fact is not null")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = stream.groupBy("_key", "_day").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
    days = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    joined = scanned.join(days, ["_key", "_day"]).withColumn("_latest", F.coalesce("_latest", "_before"))
    found = joined.select("_fact.*", *(F.col("_latest").getField(c).alias(c) for c in values))
    missing = facts.where(~placed).select("*", *(F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in values))
    return found.unionByName(missing)
