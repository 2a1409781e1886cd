"""Compare two stored warehouses and list every record that differs.

Tables are stored in buckets by key, each with a digest that doesn't depend on
the order of its rows.  Buckets with equal digests are equal and never read;
only the others are compared row by row.  Comparing a rebuild that changed
little therefore reads little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.sources.storage import TableStore

BUCKET_COL = "_bucket"
DIFFERENCE = "table_name string, row_key string, change string, changed_columns array<string>"


class ComparableTables:
    """Keyed tables stored in buckets with their digests; both sides of a comparison need equal bucket counts."""

    def __init__(self, store: TableStore, buckets: int = 16):
        self.store = store
        self.buckets = buckets

    def write(self, rows: DataFrame, name: str, key: str) -> None:
        """Store a table whose ``key`` is unique and never null, and the digest of each of its buckets."""
        # Each task writes its part of every bucket, which spares a shuffle of the whole table.
        bucketed = rows.withColumn(BUCKET_COL, F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int"))
        self.store.replace(bucketed, name, BUCKET_COL)
        # Hashes pass over nulls, so each value is hashed with whether it is one.
        values = [x for c in rows.columns for x in (F.isnull(c), F.col(c))]
        stored = self.store.current(name, BUCKET_COL)
        stored = (bucketed.limit(0) if stored is None else stored).groupBy(BUCKET_COL).agg(
            F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("a"), F.bit_xor(F.xxhash64(F.lit("second"), *values)).alias("b")
        )
        self.store.replace(stored, f"{name}_digests")

    def digests(self, name: str) -> DataFrame:
        return self.store.current(f"{name}_digests")

    def read(self, name: str, buckets: list[int]) -> DataFrame | None:
        """The rows of some buckets, or None if the table is empty."""
        stored = self.store.current(name, BUCKET_COL)
        return None if stored is None else stored.where(F.col(BUCKET_COL).isin(buckets)).drop(BUCKET_COL)


def differing_buckets(first: ComparableTables, second: ComparableTables, name: str) -> list[int]:
    """Buckets whose digests differ or that only one side has; at most as many as there are buckets."""
    one, two = first.digests(name), second.digests(name)
    lone = one.exceptAll(two).unionByName(two.exceptAll(one))
    return [r[0] for r in lone.select(BUCKET_COL).distinct().collect()]


def table_differences(first: ComparableTables, second: ComparableTables, name: str, key: str) -> DataFrame:
    """table_name, row_key, change (added, removed or changed) and changed_columns of every key that differs.

    NULL equals NULL, numbers compare by value and text exactly.
    """
    buckets = differing_buckets(first, second, name)
    one, two = (side.read(name, buckets) for side in (first, second))
    if one is None and two is None:
        return first.store.spark.createDataFrame([], DIFFERENCE)
    one, two = one if one is not None else two.limit(0), two if two is not None else one.limit(0)
    columns = sorted(c for c in one.columns if c != key)
    joined = one.select(key, F.struct(*columns).alias("one")).join(two.select(key, F.struct(*columns).alias("two")), key, "full")
    change = F.when(F.col("one").isNull(), "added").when(F.col("two").isNull(), "removed").otherwise("changed")
    differs = F.array_compact(F.array(*(F.when(~F.col(f"one.{c}").eqNullSafe(F.col(f"two.{c}")), F.lit(c)) for c in columns)))
    listed = joined.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), change.alias("change"), differs.alias("changed_columns"))
    return listed.where("change != 'changed' or size(changed_columns) > 0").withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def differences(first: ComparableTables, second: ComparableTables, keys: dict[str, str]) -> DataFrame:
    """Differences of all tables given with their keys."""
    return reduce(DataFrame.unionByName, [table_differences(first, second, name, key) for name, key in keys.items()])
