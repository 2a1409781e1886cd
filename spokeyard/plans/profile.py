"""Profile the raw feeds before loading: missing, distinct and unusable values per column.

All columns of a feed are profiled in one pass.  Each row becomes one (column,
value) pair per column, and equal pairs are counted before the shuffle, so
frequent values cost little.  Whether a value can be typed is then decided once
per distinct value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeyard import schemas
from spokeyard.plans import silver


def _unusable(feed: str) -> Column:
    """Whether ``value`` turns NULL when typed as its column is; false for columns that stay text."""
    unusable = F.lit(False)
    for column, rule in silver.RULES[feed].items():
        unusable = F.when(F.col("column_name") == column, rule("value").isNull()).otherwise(unusable)
    return F.col("value").isNotNull() & unusable


def profile_feed(rows: DataFrame, feed: str) -> DataFrame:
    """One row per feed column with its row, null, distinct and invalid counts and its longest value."""
    columns = schemas.feed_columns(feed)
    pairs = rows.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))))
    values = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(_unusable(feed), F.col("n"))).alias("invalid_count"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    # An empty feed still has its columns.
    named = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = ["row_count", "null_count", "distinct_count", "invalid_count"]
    return named.join(found, "column_name", "left").select(
        F.lit(feed.removesuffix("_feed")).alias("feed"), "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), "max_length"
    )


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several feeds, given by feed name."""
    return reduce(DataFrame.unionByName, [profile_feed(rows, feed) for feed, rows in feeds.items()])
