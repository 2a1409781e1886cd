"""Store the trip fact so that a filter on date or start station reads few of its files.

The fact is cut into stripes of about equal size by start date, and each
stripe into cells by start station; a cell is one file.  Parquet keeps the
least and largest value of each column per file, so a filter on one date opens
about one stripe and a filter on one station about one cell per stripe.

Cuts come from counts per date, then per stripe and station, not from sorting
the fact.  A value too frequent for one piece is spread over neighbouring
pieces by a hash of the trip.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.sources.storage import TableStore

CELL_COL = "_cell"


def _cut(rows: DataFrame, within: list[str], by: str, pieces: int, spread: Column, name: str) -> DataFrame:
    """Number each row's piece: ``pieces`` ranges of ``by`` of about equal size inside each group of ``within``."""
    counts = rows.groupBy(*within, by).agg(F.count(F.lit(1)).alias("_n"))
    # Few rows: one per distinct value of each group.
    ordered = Window.partitionBy(*within).orderBy(F.col(by).asc_nulls_first())
    counts = counts.withColumn("_before", F.sum("_n").over(ordered) - F.col("_n")).withColumn("_all", F.sum("_n").over(Window.partitionBy(*within)))
    keys = [F.col(c).alias(f"_of_{c}") for c in (*within, by)]
    placed = rows.join(counts.select(*keys, "_n", "_before", "_all"), [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*within, by)])
    piece = F.floor((F.col("_before") + spread * F.col("_n")) * pieces / F.col("_all")).cast("int")
    return placed.select(*rows.columns, F.least(piece, F.lit(pieces - 1)).alias(name))


def cluster_trips(fact_trip: DataFrame, files: int = 64) -> DataFrame:
    """The fact with the number of the file each row belongs to."""
    stripes = max(1, math.isqrt(files))
    spread = F.pmod(F.xxhash64("trip_id"), F.lit(1 << 20)) / float(1 << 20)
    dated = _cut(fact_trip, [], "started_at_date_id", stripes, spread, "_stripe")
    again = F.pmod(F.xxhash64(F.lit("station"), F.col("trip_id")), F.lit(1 << 20)) / float(1 << 20)
    placed = _cut(dated, ["_stripe"], "start_station_id", files // stripes, again, "_part")
    return placed.withColumn(CELL_COL, F.col("_stripe") * (files // stripes) + F.col("_part")).drop("_stripe", "_part")


def write_clustered(fact_trip: DataFrame, store: TableStore, name: str = "fact_trip_clustered", files: int = 64) -> DataFrame:
    """Store the fact in clustered files and return the rows read back."""
    cells = cluster_trips(fact_trip, files).repartition(files, CELL_COL)
    cells.write.format(store.fmt).mode("overwrite").partitionBy(CELL_COL).save(store.path(name))
    return store.read(name).drop(CELL_COL)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Rows and the range of dates and start stations of every file of the clustered fact."""
    date, station = "started_at_date_id", "start_station_id"
    ranges = stored.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(date).alias("min_date_id"), F.max(date).alias("max_date_id"),
        F.min(station).alias("min_station_id"), F.max(station).alias("max_station_id"),
    )
    # Paths are shortened once per file, not once per row.
    return ranges.withColumn("file", F.substring_index("file", "/", -2))
