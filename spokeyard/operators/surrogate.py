"""Dense surrogate keys: number distinct values 1..n in ascending order.

A global ``row_number()`` over an unpartitioned window would send every
value to one task.  Instead the distinct values are range-partitioned and
sorted, each row takes its position within its partition, and the per-partition
row counts (one small row per partition) give each partition's offset.
The tagged values are checkpointed so the positions are fixed before they
are counted and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_ids(values: DataFrame, value_col: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``value_col`` values with ids 1..n, ascending, NULL first.

    Strings order by Unicode code point (Spark's binary collation).
    """
    order = F.col(value_col).asc_nulls_first()
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        values.select(value_col)
        .distinct()
        .repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned("_seq", _LOCAL_BITS)
    local = F.col("_seq").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this small window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + local + 1).cast("int")
    # No id is 0, so this changes none, but lets the column be stored as nullable like all others.
    return tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(F.nullif(number, F.lit(0)).alias(id_col), value_col)


def extend_ids(dimension: DataFrame, values: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Values that ``dimension`` lacks, numbered from its largest id on, ascending, NULL first.

    The ids already given out stay as they are.
    """
    known = dimension.select(F.col(value_col).alias("_known"))
    new = values.select(value_col).distinct().join(known, F.col(value_col).eqNullSafe(F.col("_known")), "left_anti")
    largest = dimension.agg(F.max(id_col)).first()[0] or 0
    return dense_ids(new, value_col, id_col).select((F.col(id_col) + largest).alias(id_col), value_col)
