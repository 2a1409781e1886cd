"""Parse landed CSV text by position.

Rules: fields split on commas; a field in double quotes may hold commas and
a doubled quote inside it stands for one; empty and ``""`` fields are NULL;
missing trailing fields are NULL and extra ones dropped; a trailing
carriage return belongs to the line break; blank lines give no row; a
header line is ordinary data.  Parsing runs in the JVM through
``from_csv``, so each line is handled where it is stored, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeyard import schemas

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FEED_PATH_PREFIX = {
    "trips": schemas.BRONZE_TRIP,
    "payments": schemas.BRONZE_PAYMENT,
    "riders": schemas.BRONZE_RIDER,
}


def strip_line_break(value) -> Column:
    """The line without one trailing carriage return."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(value, "\r$", "")


def parse_lines(lines: DataFrame, schema: StructType, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split each non-blank text line into the text fields of ``schema``.

    ``keep`` names columns of ``lines`` carried in front of the fields.
    """
    keep = keep or []
    line = strip_line_break(value_col)
    ddl = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = (
        lines.select(*keep, line.alias("_line"))
        .where(F.col("_line") != "")
        .select(*keep, F.from_csv(F.col("_line"), ddl, CSV_OPTIONS).alias("_f"))
    )
    return parsed.select(*keep, *[F.col("_f").getField(f.name).alias(f.name) for f in schema.fields])


def landed_feed_rows(landing_lines: DataFrame, feed: str) -> DataFrame:
    """Bronze rows of one feed (``trips``, ``payments`` or ``riders``) from landed lines."""
    schema = FEED_PATH_PREFIX[feed]
    lines = landing_lines.where(F.col("path").startswith(f"landing/{feed}/"))
    return parse_lines(lines, schema, keep=["path", "line_no"])
