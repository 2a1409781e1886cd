"""Tables written one micro-batch at a time, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeyard.sources.storage import read_if_written

BATCH_COL = "batch_id"


class BatchTable:
    """A table partitioned by micro-batch id.

    ``write`` replaces only the partition of the given batch, so writing a
    batch twice leaves one copy, also when the second one is empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def _read(self) -> DataFrame | None:
        return read_if_written(self.spark.read.format("parquet"), self.path)

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows written by earlier micro-batches (partitions pruned by id)."""
        df = self._read()
        return None if df is None else df.where(F.col(BATCH_COL) < int(batch_id))

    def all(self) -> DataFrame | None:
        return self._read()

    def latest_before(self, batch_id: int) -> DataFrame | None:
        """The snapshot written by the last micro-batch before ``batch_id``."""
        earlier = self.before(batch_id)
        if earlier is None:
            return None
        last = earlier.agg(F.max(BATCH_COL)).first()[0]
        return None if last is None else earlier.where(F.col(BATCH_COL) == last).drop(BATCH_COL)

    def latest(self) -> DataFrame | None:
        return self.latest_before(2**62)
