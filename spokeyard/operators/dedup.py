"""Keep the latest version of each key.

One hash shuffle on the key.  ``max_by`` is an ordinary aggregate, so Spark
combines partially on the map side before the shuffle: repeated copies of a
record collapse where they are read, and a key with many copies never
concentrates its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: str,
    copies: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``.

    Rows tied on key and order must be identical, so the pick is unique.
    With ``copies`` set, add the number of input rows of the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*values), F.col(order)).alias("_latest")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_latest").getField(c).alias(c) for c in values]]
    if copies:
        cols.append(copies)
    return out.select(*cols)


def earliest_per_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*values), F.col(order)).alias("_first"))
    return out.select(*keys, *[F.col("_first").getField(c).alias(c) for c in values])
