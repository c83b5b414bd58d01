"""Time expressions.

Catalog times are wall-clock values without a zone (``timestamp_ntz``) and are read as
UTC; collection times are instants (``timestamp``).  Nothing here depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a date or naive datetime, with no zone shift."""
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 of a wall-clock timestamp read as UTC.

    Built from the value's date and time fields, which involve no time zone: a
    conversion through the session zone would shift wall-clock times that fall in a
    daylight-saving gap of that zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(col) * 3600 + F.minute(col) * 60).cast("long")
    fraction = (F.date_part(F.lit("SECOND"), col) * F.lit(_MICROS)).cast("long")
    return days * F.lit(86_400 * _MICROS) + seconds * F.lit(_MICROS) + fraction


def round_half_even_div(numerator: Column, divisor: int) -> Column:
    """``numerator / divisor`` for longs, rounded half to even, in exact integer arithmetic."""
    rem = F.pmod(numerator, F.lit(divisor))
    quot = (numerator - rem) / F.lit(divisor)
    quot = quot.cast("long")
    half = divisor // 2
    up = (rem > half) | ((rem == half) & (F.pmod(quot, F.lit(2)) == 1))
    return F.when(up, quot + 1).otherwise(quot)


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a wall-clock timestamp read as UTC.

    Rounds half to even, as a database cast of the fractional epoch does, and is not
    limited to 32 bits.  Null stays null; wrap with :func:`zero_if_null` for the
    exported form.
    """
    return round_half_even_div(ntz_micros(c), _MICROS)


def zero_if_null(c: Column | str) -> Column:
    """A missing value becomes 0 (how unknown times are exported)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def calendar_day(c: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def format_epoch(c: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC; 0 and null become null.

    Fractions of a second are dropped.  The text is built from the calendar date and
    the seconds of the day, so no session time zone takes part.
    """
    col = F.col(c) if isinstance(c, str) else c
    secs = F.floor(col).cast("long")
    days = F.floor(secs / F.lit(86_400)).cast("long")
    of_day = secs - days * F.lit(86_400)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")), "yyyy-MM-dd"),
        F.lit(" "), two(F.floor(of_day / 3600)), F.lit(":"), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"), two(F.pmod(of_day, F.lit(60))),
    )
    return F.when(col.isNull() | (col == 0), F.lit(None).cast("string")).otherwise(text)


def instant_micros(c: Column | str) -> Column:
    """Epoch microseconds of an instant (``timestamp``)."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def micros_instant(c: Column) -> Column:
    """The instant at the given epoch microseconds."""
    return F.timestamp_micros(c)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = instant_micros(c)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / F.lit(86_400 * _MICROS)).cast("int"))


def checked_sum(c: Column | str, what: str = "sum") -> Column:
    """Sum of a long column that fails instead of wrapping, whatever the ANSI setting.

    The sum runs exactly in ``decimal(38,0)`` and is cast back to a long only when it
    fits; nulls are skipped and an all-null group gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast("decimal(38,0)"))
    fits = total.between(F.lit(-(2**63)).cast("decimal(38,0)"), F.lit(2**63 - 1).cast("decimal(38,0)"))
    return (
        F.when(total.isNull(), F.lit(None).cast("long"))
        .when(fits, total.cast("long"))
        .otherwise(F.raise_error(F.lit(f"{what} overflows a 64-bit integer")).cast("long"))
    )


def sample_value(c: Column | str) -> Column:
    """A measure as a sample value (double; exact below 2**53)."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")
