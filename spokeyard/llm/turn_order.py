"""Number the turns of conversations, and digest ordered texts, without holding a conversation in a task.

Turns are sorted over range partitions, so one very long conversation is
spread over many tasks.  A turn's place is its place in the whole table less
the place of its conversation's first turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.llm.texts import store

_PLACE_BITS = 33  # monotonically_increasing_id keeps the partition number above these


def number_turns(turns: DataFrame, *carried: Column) -> DataFrame:
    """conv_id, place (from 1), n_turns and the carried columns of every turn.

    Turns follow ``turn``, null first; turns with equal numbers follow a
    digest of their role and text.  Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("tie")]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("tie"), *carried,
    )
    names = rows.columns[3:]
    rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("seq", F.monotonically_increasing_id())
    rows = store(rows, "turns").withColumn("part", F.shiftright("seq", _PLACE_BITS))
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    # One row per partition, so one task can sum them and every task can hold them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    local = F.col("seq").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    placed = rows.join(F.broadcast(offsets), "part").withColumn("at", F.col("offset") + local)
    spans = placed.groupBy("conv_id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n_turns"))
    return placed.join(spans, "conv_id").select("conv_id", (F.col("at") - F.col("first") + 1).alias("place"), "n_turns", "turn", *names)


def _digests(separator: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and key == current:
                    digest.update(separator + text.encode())
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["key", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "sha256"])

    return run


def joined_digest(rows: DataFrame, key: Column, order: Column, text: Column, separator: str) -> DataFrame:
    """(key, sha256) of the texts of each text ``key``, joined by ``separator`` in ``order``.

    The texts pass through one task per key, sorted by Spark, and are never held together.
    """
    sorted_rows = rows.select(key.alias("key"), order.alias("place"), text.alias("text")).repartition("key").sortWithinPartitions("key", "place")
    return sorted_rows.select("key", "text").mapInArrow(_digests(separator.encode()), "key string, sha256 string")
