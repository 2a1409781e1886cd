"""Typing rules for the raw, all-text feeds.

Each rule accepts exactly one textual form and yields NULL for anything
else, so bad input never fails a job (Spark's ANSI mode would otherwise
raise on a plain cast).  The accepted forms are:

* trip times: ``dd/MM/yyyy HH:mm`` with two-digit day, month, hour and
  minute and a four-digit year, naming a real minute, read as UTC;
* integer ids: optional sign and decimal digits, blanks around ignored,
  within the 32-bit range;
* dates: ISO ``yyyy-M-d`` with a four-digit year and one- or two-digit
  month and day, blanks around ignored, naming a real date;
* amounts and coordinates: a decimal number with optional sign, fraction
  and exponent, blanks around ignored, within the range of a 32-bit float;
* membership flags: ``t, true, y, yes, 1`` or ``f, false, n, no, 0``, case
  and blanks ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first trip time: day, month, year, hour, minute.
TRIP_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"
INT_ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
ISO_DATE_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

# Spellings of a true and a false membership flag, compared after trimming
# and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c) -> Column:
    """Strict ``dd/MM/yyyy HH:mm`` text to a UTC timestamp, else NULL.

    One regular-expression match checks the shape; the fields then sit at
    fixed positions, and ``try_make_timestamp`` rejects impossible dates
    and times.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    stamp = F.try_make_timestamp(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0), F.lit("UTC"))
    return F.when(c.rlike(TRIP_TIME_PATTERN), stamp)


def parse_int_id(c) -> Column:
    """Signed decimal digits, blanks around ignored, 32-bit range, else NULL."""
    return F.regexp_extract(_col(c), INT_ID_PATTERN, 1).try_cast("int")


def parse_iso_date(c) -> Column:
    """Four-digit-year ISO date naming a real date, else NULL."""
    body = F.regexp_extract(_col(c), ISO_DATE_PATTERN, 1)
    return F.when(body != "", F.try_to_date(body, "yyyy-M-d"))


def _finite(number: Column) -> Column:
    """NULL instead of the infinity that a number beyond the type's range becomes."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal_float(c) -> Column:
    """A plain decimal number within the range of a 32-bit float, else NULL."""
    return _finite(F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("float"))


def parse_decimal(c) -> Column:
    """A plain decimal number within the range of a double, at its full precision, else NULL."""
    return _finite(F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("double"))


def parse_amount(c) -> Column:
    """Payment amount as a 32-bit float; refunds stay negative."""
    return parse_decimal_float(c)


def parse_flag(c) -> Column:
    """Membership flag text to a boolean, else NULL."""
    word = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
