"""Calendar fields of UTC timestamps, independent of the session time zone.

Trip times are UTC instants.  Deriving their date, hour or ``HH:mm`` from
epoch seconds keeps results the same whatever ``spark.sql.session.timeZone``
a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day 0-23 of a timestamp in UTC."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_hhmm(ts) -> Column:
    """Zero-padded 24-hour ``HH:mm`` text of a timestamp in UTC."""
    secs = F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY))
    return F.when(
        _col(ts).isNotNull(),
        F.format_string("%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int")),
    )


def duration_minutes(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero, negatives kept; NULL beyond the 32-bit range."""
    diff = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return (diff / 60).cast("long").try_cast("int")


def hours_between(start, end) -> Column:
    """Elapsed hours from start to end as a double (microsecond precision)."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return diff / F.lit(3_600_000_000.0)


def whole_years(from_date, to_date) -> Column:
    """Whole days between two dates divided by 365, truncated toward zero."""
    return (F.datediff(_col(to_date), _col(from_date)) / 365).cast("int")


def weekday_name(d) -> Column:
    """English full weekday name of a date."""
    return F.date_format(_col(d), "EEEE")


def month_name(d) -> Column:
    """English full month name of a date."""
    return F.date_format(_col(d), "MMMM")


def year_text(d) -> Column:
    """Four-digit year of a date, as text."""
    return F.date_format(_col(d), "yyyy")
