"""Text predicates and the token lists the clinical extracts use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encounter classes treated as acute hospital visits (exact spelling).
ACUTE_CLASSES = ("inpatient", "emergency")

# Text values that the extracts use for a missing value (whole value,
# case-sensitive, no trimming).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_acute(encounter_class="ENCOUNTERCLASS", classes=ACUTE_CLASSES) -> Column:
    """True for the listed classes, compared exactly (case and spaces matter)."""
    return _col(encounter_class).isin(*classes)


def contains_ci(text, needle: str) -> Column:
    """Substring test that ignores ASCII case, like SQL ``LIKE '%needle%'``."""
    return F.lower(_col(text)).contains(needle.lower())
