"""Zipped CSV exports: read archive files into bronze trip rows.

A zip archive is not splittable, so each archive is decoded whole by one
task; the work spreads across archives.  Decoding runs in ``mapInPandas``
(Python's ``zipfile`` on the executors) and emits the archive's text lines
in bounded batches.  The lines are then split into fields by the same
JVM-side CSV parser as landed text files.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spokeyard import schemas
from spokeyard.sources.csv_text import parse_lines

LINE_BATCH_ROWS = 20_000

ARCHIVE_LINES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("member", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
        StructField("error", StringType(), True),
    ]
)


def wanted_member(name: str) -> bool:
    """CSV members, leaving out macOS resource forks and their folder."""
    parts = name.split("/")
    base = parts[-1]
    return name.endswith(".csv") and "__MACOSX" not in parts[:-1] and not base.startswith("._")


def _lines(path: str, member: str | None, first: int, values: list, error: str | None = None) -> pd.DataFrame:
    numbers = pd.Series(range(first, first + len(values)), dtype="Int64") if error is None else pd.Series([None], dtype="Int64")
    return pd.DataFrame({"path": path, "member": member, "line_no": numbers, "value": values, "error": error})


def _member_lines(path: str, archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[pd.DataFrame]:
    """The text lines of one member, read as a stream in bounded batches."""
    with archive.open(info) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
        first = 1
        while chunk := [line.removesuffix("\n") for line in itertools.islice(text, LINE_BATCH_ROWS)]:
            yield _lines(path, info.filename, first, chunk)
            first += len(chunk)


def _checked(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Read a member to its end, which fails if its bytes do not match its checksum."""
    with archive.open(info) as raw:
        while raw.read(1 << 20):
            pass


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
            except Exception as exc:  # damaged or truncated archive
                yield _lines(path, None, 0, [None], f"{type(exc).__name__}: {exc}")
                continue
            for info in archive.infolist():
                if info.is_dir() or not wanted_member(info.filename):
                    continue
                try:
                    _checked(archive, info)
                except Exception as exc:  # a damaged member leaves the others readable
                    yield _lines(path, info.filename, 0, [None], f"{type(exc).__name__}: {exc}")
                    continue
                yield from _member_lines(path, archive, info)


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per text line of every readable member, plus one error row per damaged archive or member."""
    return archives.select("path", "content").repartition("path").mapInPandas(_explode_archives, ARCHIVE_LINES)


def archive_trip_rows(lines: DataFrame) -> DataFrame:
    """Bronze trip rows (with path, member, line_no) from :func:`archive_lines` output."""
    good = lines.where(F.col("error").isNull())
    return parse_lines(good, schemas.BRONZE_TRIP, keep=["path", "member", "line_no"])


def unreadable_archives(lines: DataFrame) -> DataFrame:
    """Path and error of every archive, or member of one, that could not be read."""
    return lines.where(F.col("error").isNotNull()).select("path", "error")
