"""Column expressions for typing raw feed text and deriving calendar fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from spokeyard.functions.parse import (
    parse_amount,
    parse_decimal,
    parse_decimal_float,
    parse_flag,
    parse_int_id,
    parse_iso_date,
    parse_trip_time,
)
from spokeyard.functions.calendar import (
    duration_minutes,
    hours_between,
    month_name,
    utc_date,
    utc_hhmm,
    utc_hour,
    weekday_name,
    whole_years,
    year_text,
)

__all__ = [
    "parse_amount",
    "parse_decimal",
    "parse_decimal_float",
    "parse_flag",
    "parse_int_id",
    "parse_iso_date",
    "parse_trip_time",
    "duration_minutes",
    "hours_between",
    "month_name",
    "utc_date",
    "utc_hhmm",
    "utc_hour",
    "weekday_name",
    "whole_years",
    "year_text",
]
