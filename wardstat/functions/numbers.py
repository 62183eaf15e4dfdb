"""Numeric helpers: lenient text-to-number reading and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The longest numeric prefix of a text value after leading white space:
# optional sign, digits with optional point and fraction (or a point and
# digits), optional exponent.
NUMERIC_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

# Money and scores are summed as decimals so that the result does not depend
# on the order in which partitions are combined.
EXACT = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(value) -> Column:
    """Read the number at the start of a text value; 0.0 when there is none.

    NULL stays NULL.  '131.2 mmHg' gives 131.2, ' 118' gives 118.0, and
    'refused', 'NA' or '' give 0.0, the way a lenient SQL cast reads text.
    """
    v = _col(value)
    prefix = F.regexp_extract(v, NUMERIC_PREFIX, 1)
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when(prefix == "", F.lit(0.0))
            .otherwise(F.coalesce(prefix.try_cast("double"), F.lit(0.0))))


def exact_decimal(c) -> Column:
    """A double as an exact decimal (its shortest decimal representation)."""
    return _col(c).cast(EXACT)


def round_half_up(c, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero, as a double."""
    return F.round(_col(c), places).cast("double")


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` computed exactly in decimals, rounded half away from zero.

    ``total`` should be an exact decimal sum; the quotient keeps 18
    fractional digits before rounding, so the rounding sees the true value.
    """
    quotient = total.cast("decimal(38,18)") / count.cast("decimal(20,0)")
    return F.round(quotient, places).cast("double")


def rate_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero."""
    return rounded_mean(numerator.cast("decimal(38,0)") * F.lit(100), denominator, places)
