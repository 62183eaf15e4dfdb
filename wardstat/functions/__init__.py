"""Column expressions shared by the operators (all JVM-side built-ins)."""

from wardstat.functions.numbers import (exact_decimal, lenient_number, rate_pct,
                                        round_half_up, rounded_mean)
from wardstat.functions.text import ACUTE_CLASSES, contains_ci, is_acute, MISSING_TOKENS
from wardstat.functions.time import (age_years, days_between, MICROS_PER_DAY, month_key,
                                     truncate_days, utc_date, utc_iso)

__all__ = [
    "ACUTE_CLASSES", "MICROS_PER_DAY", "MISSING_TOKENS", "age_years", "contains_ci",
    "days_between", "exact_decimal", "is_acute", "lenient_number", "month_key", "rate_pct",
    "round_half_up", "rounded_mean", "truncate_days", "utc_date", "utc_iso",
]
