"""Landed CSV lines and zip archives against plain-Python parsers."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest

from spokeyard import schemas
from spokeyard.plans import ingest
from spokeyard.sources import archives


def _fields(line: str, n: int) -> list:
    line = line[:-1] if line.endswith("\r") else line
    if line == "":
        return None
    raw_line = line
    parsed = next(csv.reader([raw_line], quotechar='"', doublequote=True))
    # csv cannot tell ,"", from ,, -- both mean NULL here.
    out = [None if v == "" else v for v in parsed[:n]]
    return out + [None] * (n - len(out))


@pytest.mark.parametrize("feed,schema", [
    ("trips", schemas.BRONZE_TRIP),
    ("riders", schemas.BRONZE_RIDER),
    ("payments", schemas.BRONZE_PAYMENT),
])
def test_landed_lines_match_python_csv(spark, odd_dir, feed, schema):
    job = getattr(ingest, f"ingest_csv_{feed}")
    got = {(r[0], r[1]): tuple(r[2:]) for r in job(spark, odd_dir).collect()}
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet").collect()
    want = {}
    for row in lines:
        if not row.path.startswith(f"landing/{feed}/"):
            continue
        fields = _fields(row.value, len(schema.fields))
        if fields is not None:
            want[(row.path, row.line_no)] = tuple(fields)
    assert got == want


def test_quoted_commas_and_doubled_quotes(spark):
    # Made-up rider lines for the test.
    lines = spark.createDataFrame(
        [("landing/riders/a.csv", 1, '7,Ann,"O""Neil","1 Main St, Apt 2",,"",x\r'),
         ("landing/riders/a.csv", 2, ""),
         ("landing/riders/a.csv", 3, "8,Bo")],
        "path string, line_no bigint, value string",
    )
    from spokeyard.sources.csv_text import landed_feed_rows

    rows = {r.line_no: r for r in landed_feed_rows(lines, "riders").collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].last == 'O"Neil' and rows[1].address == "1 Main St, Apt 2"
    assert rows[1].birthday is None and rows[1].account_start is None and rows[1].account_end == "x"
    assert rows[3].first == "Bo" and rows[3].last is None


def _archive_rows(content: bytes, path: str):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            members = [(i.filename, zf.read(i).decode("utf-8", errors="replace")) for i in zf.infolist()
                       if not i.is_dir() and archives.wanted_member(i.filename)]
    except Exception:
        return None
    out = {}
    for name, text in members:
        for no, line in enumerate(text.split("\n"), start=1):
            fields = _fields(line, 7)
            if fields is not None:
                out[(path, name, no)] = tuple(fields)
    return out


def test_zipped_exports_match_python_zipfile(spark, small_dir):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in ingest.ingest_zipped_csv(spark, small_dir).collect()}
    want, unreadable = {}, 0
    for row in spark.read.parquet(f"{small_dir}/landing_archives.parquet").collect():
        rows = _archive_rows(bytes(row.content), row.path)
        if rows is None:
            unreadable += 1
        else:
            want.update(rows)
    assert got == want
    assert len(want) > 0


@pytest.mark.parametrize("feed,schema", [
    ("trips", schemas.BRONZE_TRIP),
    ("riders", schemas.BRONZE_RIDER),
    ("payments", schemas.BRONZE_PAYMENT),
])
def test_csv_files_read_like_landed_lines(spark, odd_dir, tmp_path, feed, schema):
    from spokeyard.sources.csv_files import read_csv_feed
    from spokeyard.sources.csv_text import landed_feed_rows

    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet").where(f"path LIKE 'landing/{feed}/%'").collect()
    by_file: dict[str, list] = {}
    for row in lines:
        by_file.setdefault(row.path, []).append((row.line_no, row.value))
    for i, (path, rows) in enumerate(sorted(by_file.items())):
        text = "\n".join(v for _, v in sorted(rows)) + "\n"
        (tmp_path / f"part-{i}.csv").write_text(text, encoding="utf-8")
    got = sorted(tuple(r) for r in read_csv_feed(spark, str(tmp_path), schema).collect())
    want = sorted(tuple(r)[2:] for r in landed_feed_rows(spark.read.parquet(f"{odd_dir}/landing_lines.parquet"), feed).collect())
    assert got == want


def test_archive_member_selection():
    cases = {
        "trips.csv": True, "export/trips.csv": True, "__MACOSX/trips.csv": False,
        "export/__MACOSX/trips.csv": False, "export/._trips.csv": False, "export/meta.json": False,
    }
    assert {name: archives.wanted_member(name) for name in cases} == cases
