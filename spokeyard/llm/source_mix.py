"""Mix sources to target weights, word for word.

Every document gets a random but repeatable place in its source: a hash of
its id.  Places are cut into ranges; word counts are summed per range, then
summed up over the ranges of a source, then over the documents of one range,
which gives each document the number of words before it without sorting a
whole source in one task.  A source gives its budget exactly: full rounds
over all its documents, then documents in order of place up to the last word
due, which may fall inside a document.

Null texts hold no words; a null source is a source of its own.  Rows sharing
a ``doc_id`` count one by one; ``take_mix`` cannot tell those of one source
apart, nor those without an id, and takes each as often as the most taken one.
An empty table has an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.llm.texts import store

MOST_ROUNDS = 3
# Ranges per source; each range of a source is ordered in one task.
RANGES_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words due from each source: source, source_size and target.

    Sources in order of their name, null last, take the weights in turn and
    share all words by weight.  None gives more than ``MOST_ROUNDS`` times its
    size; what it cannot give is shared again by weight.  The shares are
    ``level * weight``, where sources that reach their limit first leave the
    rest to the others.  One row per source passes through these windows.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("most", F.col("source_size") * float(MOST_ROUNDS)).withColumn("reached_at", F.col("most") / F.col("weight"))
    by_limit = everything.orderBy("reached_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("turn", F.row_number().over(by_limit)).withColumn("level", left / weight_left)
    fits = F.when(F.col("level") <= F.col("reached_at"), F.struct("turn", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select("source", "source_size", "target")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target of its source and taken words, repeats counted."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = store(documents.select("doc_id", "source", words.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place")), "sizes")
    sizes = sizes.withColumn("range", F.shiftrightunsigned("place", 64 - RANGES_BITS))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before_range"))
    targets = source_targets(sizes, weights).withColumnRenamed("source", "_source")
    ranges = ranges.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranges = ranges.withColumnsRenamed({"source": "_source", "range": "_range"})
    rows = sizes.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))

    within = Window.partitionBy("source", "range").orderBy(F.shiftleft("place", RANGES_BITS), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_range") + F.coalesce(F.sum("size").over(within), F.lit(0))
    due = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(due / F.col("source_size"))).otherwise(0).cast("long")
    last_round = due - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.least("size", F.greatest(F.lit(0), last_round - F.col("before")))
    return rows.withColumn("before", before).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, repeated as often as it takes them; one that is taken in part stays whole."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    wanted = mix.where("taken > 0").groupBy(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source")).agg(F.max(copies).alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    repeated = documents.join(wanted, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*documents.columns)
