"""Date and time arithmetic on UTC timestamps.

Elapsed time is measured in exact microseconds and expressed as fractional
days, so that a gap of 30.5 days is never mistaken for 30.  The helpers use
``unix_micros`` / ``unix_date`` and integer arithmetic, which makes them
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start, end) -> Column:
    """Exact elapsed fractional days from ``start`` to ``end`` (timestamps)."""
    return ((F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double")
            / F.lit(float(MICROS_PER_DAY)))


def truncate_days(days: Column) -> Column:
    """Whole days, truncated toward zero (-0.5 gives 0)."""
    return days.cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def age_years(birth_date, ts) -> Column:
    """Age in whole 365.25-day years from midnight UTC of ``birth_date`` to ``ts``."""
    birth_micros = F.unix_date(_col(birth_date)).cast("long") * F.lit(MICROS_PER_DAY)
    days = (F.unix_micros(_col(ts)) - birth_micros).cast("double") / F.lit(float(MICROS_PER_DAY))
    return (days / F.lit(365.25)).cast("int")


def month_key(ts) -> Column:
    """``yyyy-MM`` of a timestamp's UTC date (years before 1970 included)."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_iso(ts) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    seconds_of_day = F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)
    sod = seconds_of_day.cast("long")
    return F.when(_col(ts).isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        F.lpad((sod / 3600).cast("long").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((sod % 3600) / 60).cast("long").cast("string"), 2, "0"), F.lit(":"),
        F.lpad((sod % 60).cast("string"), 2, "0"), F.lit("Z")))
