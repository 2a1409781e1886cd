"""Declared schemas of the three layers.

Bronze holds every feed column as nullable text; silver has the same names
typed; gold is two facts and five dimensions.  All fields are nullable, as
stored Parquet tables read back.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, F32, D, B, TS = StringType(), IntegerType(), FloatType(), DateType(), BooleanType(), TimestampType()

SILVER_TRIP = _struct(
    ("trip_id", S), ("rideable_type", S), ("started_at", TS), ("ended_at", TS),
    ("start_station_id", S), ("end_station_id", S), ("rider_id", I),
)
SILVER_PAYMENT = _struct(("payment_id", I), ("date", D), ("amount", F32), ("rider_id", I))
SILVER_STATION = _struct(("station_id", S), ("name", S), ("longitude", F32), ("latitude", F32))
SILVER_RIDER = _struct(
    ("rider_id", I), ("first", S), ("last", S), ("address", S), ("birthday", D),
    ("account_start", D), ("account_end", D), ("is_member", B),
)


def all_text(schema: StructType) -> StructType:
    """Bronze form of a silver schema: same names, every field text."""
    return _struct(*[(f.name, S) for f in schema.fields])


BRONZE_TRIP = all_text(SILVER_TRIP)
BRONZE_PAYMENT = all_text(SILVER_PAYMENT)
BRONZE_STATION = all_text(SILVER_STATION)
BRONZE_RIDER = all_text(SILVER_RIDER)

FACT_TRIP = _struct(
    ("trip_id", S), ("rider_id", I), ("bike_id", I), ("start_station_id", S), ("end_station_id", S),
    ("started_at_date_id", I), ("ended_at_date_id", I), ("started_at_time_id", I),
    ("ended_at_time_id", I), ("rider_age", I), ("trip_duration", I),
)
FACT_PAYMENT = _struct(("payment_id", I), ("rider_id", I), ("date_id", I), ("amount", F32))
DIM_RIDER = SILVER_RIDER
DIM_STATION = SILVER_STATION
DIM_BIKE = _struct(("bike_id", I), ("rideable_type", S))
DIM_DATE = _struct(("date_id", I), ("date", D))
DIM_TIME = _struct(("time_id", I), ("time", S))

BRONZE = {
    "bronze_trip": BRONZE_TRIP,
    "bronze_payment": BRONZE_PAYMENT,
    "bronze_station": BRONZE_STATION,
    "bronze_rider": BRONZE_RIDER,
}
SILVER = {
    "silver_trip": SILVER_TRIP,
    "silver_payment": SILVER_PAYMENT,
    "silver_station": SILVER_STATION,
    "silver_rider": SILVER_RIDER,
}
# Gold tables in the order they are built: dimensions first, then facts.
GOLD = {
    "dim_bike": DIM_BIKE,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_station": DIM_STATION,
    "dim_rider": DIM_RIDER,
    "fact_trip": FACT_TRIP,
    "fact_payment": FACT_PAYMENT,
}
ALL_TABLES = {**BRONZE, **SILVER, **GOLD}

# Feed name -> (bronze table, silver table) for the four raw feeds.
FEEDS = {
    "trip_feed": ("bronze_trip", "silver_trip"),
    "payment_feed": ("bronze_payment", "silver_payment"),
    "station_feed": ("bronze_station", "silver_station"),
    "rider_feed": ("bronze_rider", "silver_rider"),
}


def feed_columns(feed: str) -> list[str]:
    """The positional CSV columns of a feed, without landing metadata."""
    return ALL_TABLES[FEEDS[feed][0]].fieldNames()


def describe(schema: StructType) -> str:
    """``name type`` pairs in column order, joined by ``, ``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
