"""Silver layer: type the all-text bronze rows, keeping every row.

Nothing is filtered or deduplicated here; bad values become NULL under the
rules of :mod:`spokeyard.functions.parse`.  Each function is one projection,
so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard import functions as fn
from spokeyard import schemas


# How each feed column that doesn't stay text is typed.
RULES = {
    "trip_feed": {"started_at": fn.parse_trip_time, "ended_at": fn.parse_trip_time, "rider_id": fn.parse_int_id},
    "payment_feed": {"payment_id": fn.parse_int_id, "date": fn.parse_iso_date, "amount": fn.parse_amount, "rider_id": fn.parse_int_id},
    "station_feed": {"longitude": fn.parse_decimal_float, "latitude": fn.parse_decimal_float},
    "rider_feed": {
        "rider_id": fn.parse_int_id, "birthday": fn.parse_iso_date, "account_start": fn.parse_iso_date,
        "account_end": fn.parse_iso_date, "is_member": fn.parse_flag,
    },
}


def _typed(rows: DataFrame, feed: str, extra: tuple[str, ...]) -> DataFrame:
    rules = RULES[feed]
    return rows.select(*(rules[c](c).alias(c) if c in rules else c for c in schemas.feed_columns(feed)), *extra)


def type_trips(trips: DataFrame, *extra: str) -> DataFrame:
    """Trip rows: day-first times and rider id typed, other text unchanged."""
    return _typed(trips, "trip_feed", extra)


def type_payments(payments: DataFrame, *extra: str) -> DataFrame:
    """Payment rows: ids, ISO date and amount typed; refunds stay negative."""
    return _typed(payments, "payment_feed", extra)


def type_stations(stations: DataFrame, *extra: str) -> DataFrame:
    """Station rows: coordinates as 32-bit floats; id and name unchanged."""
    return _typed(stations, "station_feed", extra)


def type_riders(riders: DataFrame, *extra: str) -> DataFrame:
    """Rider rows: id, three dates and membership flag typed; names unchanged."""
    return _typed(riders, "rider_feed", extra)


TYPERS = {
    "trip_feed": type_trips,
    "payment_feed": type_payments,
    "station_feed": type_stations,
    "rider_feed": type_riders,
}


def with_duration(trips: DataFrame, name: str = "trip_duration") -> DataFrame:
    """Add whole minutes from start to end of typed trips."""
    return trips.withColumn(name, fn.duration_minutes("started_at", "ended_at"))


def bronze_columns(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Only the positional feed columns, as text."""
    return feed.select(*[F.col(c).cast("string").alias(c) for c in columns])
