"""Stored tables: one folder per table under a warehouse root.

``write`` replaces the table whole (``mode("overwrite")``), checking the
frame against the declared schema first, because a Parquet overwrite would
otherwise silently accept a new schema.  The format is a parameter; the
default is Parquet.

``replace`` is for tables computed from their own stored rows.  It writes the
new rows to a folder of their own and then adds a line to the table's version
list, which names the folder to read.  A stop before that line leaves the
table as it was.  Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeyard import schemas


class SchemaMismatch(ValueError):
    pass


class RefreshStopped(RuntimeError):
    """Raised when a store set to stop after a number of writes reaches it."""


def conform_check(df: DataFrame, declared: StructType, name: str) -> None:
    """Raise unless names, order and types equal the declaration."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: {schemas.describe(df.schema)} != {schemas.describe(declared)}")


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table at ``path``, or None when the folder does not exist; a damaged table raises."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableStore:
    """Named tables stored under ``root`` in one file format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", folders: dict[str, str] | None = None):
        """``folders`` names the folder below ``root`` of tables that aren't stored under their own name."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.folders = folders or {}
        self.stop_after: int | None = None
        self.writes = 0

    def path(self, name: str) -> str:
        return f"{self.root}/{self.folders.get(name, name)}"

    def write(self, df: DataFrame, name: str, declared: StructType | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows, read back."""
        declared = declared if declared is not None else schemas.ALL_TABLES.get(name)
        if declared is not None:
            conform_check(df, declared, name)
        df.write.format(self.fmt).mode("overwrite").save(self.path(name))
        self._wrote()
        return self.read(name)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the stored rows of ``name`` by ``change`` of them, leaving no file that holds the old ones.

        The changed rows are first stored whole beside the table.  If a run
        stops while it replaces the table, the next one takes them from there.
        """
        path, changed = self.path(name), f"{self.path(name)}_changed"
        if self._exists(f"{changed}/_SUCCESS"):
            self.spark.read.format(self.fmt).load(changed).write.format(self.fmt).mode("overwrite").save(path)
        change(self.read(name)).write.format(self.fmt).mode("overwrite").save(changed)
        self._wrote()
        self.spark.read.format(self.fmt).load(changed).write.format(self.fmt).mode("overwrite").save(path)
        self._wrote()
        self._files(changed).delete(self._path(changed), True)
        return self.read(name)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _exists(self, path: str) -> bool:
        return self._files(path).exists(self._path(path))

    def versions(self, name: str) -> list[str]:
        """Names under which every version that ``replace`` stored of a table can be read, old ones included."""
        listed = self._versions(name)
        return [] if listed is None else [f"{name}/version={x.version}" for x in listed.select("version").distinct().collect()]

    def _wrote(self) -> None:
        self.writes += 1
        if self.stop_after is not None and self.writes >= self.stop_after:
            raise RefreshStopped(f"stopped after {self.writes} writes")

    def replace(self, df: DataFrame, name: str, column: str | None = None) -> DataFrame:
        """Make ``df`` the rows of ``name`` and return them, read back.

        With ``column``, which has few values, only the partitions that ``df``
        has rows for are replaced.  ``df`` may read the table itself.
        """
        version = f"v{uuid.uuid4().hex}"
        folder = f"{self.path(name)}/version={version}"
        writer = df.write.format(self.fmt)
        (writer.partitionBy(column) if column else writer).save(folder)
        self._wrote()
        listed = self._versions(name)
        number = 0 if listed is None else listed.agg(F.coalesce(F.max("number"), F.lit(-1))).first()[0] + 1
        if column:
            # An empty table leaves no file to take the schema from.
            parts = self.spark.read.format(self.fmt).schema(df.schema).load(folder).select(F.col(column).cast("string").alias("part")).distinct()
        else:
            parts = self.spark.range(1).select(F.lit(None).cast("string").alias("part"))
        lines = parts.select("part", F.lit(number).alias("number"), F.lit(version).alias("version"))
        lines.coalesce(1).write.mode("append").parquet(f"{self.path(name)}_versions")
        return self.current(name, column)

    def _versions(self, name: str) -> DataFrame | None:
        return read_if_written(self.spark.read.format("parquet"), f"{self.path(name)}_versions")

    def current(self, name: str, column: str | None = None) -> DataFrame | None:
        """The rows last stored by ``replace`` (with the same ``column``), or None before the first time."""
        listed = self._versions(name)
        if listed is None:
            return None
        latest = listed.groupBy("part").agg(F.max_by("version", "number").alias("version")).orderBy("part").collect()
        if not latest:
            return None
        folders = [f"{self.path(name)}/version={x.version}" + (f"/{column}={x.part}" if column else "") for x in latest]
        if not column:
            return self.spark.read.format(self.fmt).load(folders[0])
        return self.spark.read.format(self.fmt).option("basePath", self.path(name)).load(folders).drop("version")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def try_read(self, name: str) -> DataFrame | None:
        """The stored table, or None when it was never written."""
        return read_if_written(self.spark.read.format(self.fmt), self.path(name))

    def init_tables(self, declared: dict[str, StructType]) -> dict[str, DataFrame]:
        """Create each declared table empty, with its schema."""
        return {
            name: self.write(self.spark.createDataFrame([], schema), name, schema)
            for name, schema in declared.items()
        }
