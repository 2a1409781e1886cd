"""Read headerless, positional CSV files with an explicit all-text schema.

The same rules as landed CSV text: fields bind by position, empty and
``""`` fields are NULL, short rows are padded with NULL, extra fields are
dropped, blank lines are skipped and a header line is ordinary data.  The
scan is Spark's splittable CSV source, so one large file is read by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeyard.sources.csv_text import CSV_OPTIONS


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan CSV files at ``path`` (a file, folder or glob) into ``schema``'s text columns."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .option("emptyValue", None)
        .csv(path)
    )
