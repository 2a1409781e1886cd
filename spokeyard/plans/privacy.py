"""Erase the personal data of riders whose account closed long ago.

Names, address and birthday are blanked in every stored rider table, in each
version of a rider and in earlier versions of the tables too.  Everything else
stays, so rides and payments can still be counted.  Tables are rewritten, not
only hidden behind a view: no stored file keeps the erased values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard.sources.storage import TableStore

PERSONAL = ["first", "last", "address", "birthday"]
# Tables replaced whole, and tables that keep earlier versions.
RIDER_TABLES = ["bronze_rider", "silver_rider", "dim_rider"]
VERSIONED_TABLES = ["rider", "rider_current", "rider_history"]


def closed_riders(current: DataFrame, cutoff: str) -> DataFrame:
    """Ids of current riders whose account ended before an ISO date; open accounts have no end."""
    return current.where(F.col("account_end") < F.lit(cutoff).cast("date")).select(F.col("rider_id").alias("_erased"))


def without_personal_data(riders: DataFrame, erased: DataFrame) -> DataFrame:
    """Rider rows, typed or as text, with the personal columns of erased riders set to NULL."""
    is_text = dict(riders.dtypes)["rider_id"] == "string"
    rider = fn.parse_int_id("rider_id") if is_text else F.col("rider_id")
    joined = riders.withColumn("_rider", rider).join(erased, F.col("_rider") == F.col("_erased"), "left")
    blanked = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in riders.columns]
    return joined.select(*blanked)


def erase_riders(store: TableStore, current: DataFrame, cutoff: str) -> list[str]:
    """Erase closed riders from every rider table stored below ``store``; return the tables rewritten.

    A run that stopped can be repeated, and repeating it changes nothing.
    """
    erased = closed_riders(current, cutoff).distinct().checkpoint()
    names = [name for name in RIDER_TABLES if store.try_read(name) is not None]
    names += [version for name in VERSIONED_TABLES for version in store.versions(name)]
    for name in names:
        store.rewrite(name, lambda riders: without_personal_data(riders, erased))
    return names
