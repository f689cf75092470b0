"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report conversion rate: RON per EUR when a report needs one price column.
REPORT_RATE = 5.0
# Conversion rate used to fill a missing currency on a sighting.
FILL_RATE = 4.98


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Two decimal places, half away from zero (Spark rounds HALF_UP on the decimal value)."""
    return F.round(col(c), 2)


def is_set(c: str | Column) -> Column:
    """A price is set when it is neither null nor 0."""
    c = col(c)
    return c.isNotNull() & (c != 0)


def ron_equivalent(ron: str | Column = "price_ron", eur: str | Column = "price_eur", rate: float = REPORT_RATE) -> Column:
    """RON price, or the EUR price times the report rate when RON is missing."""
    return F.coalesce(col(ron), col(eur) * F.lit(rate))


def percent_change(new: str | Column, old: str | Column) -> Column:
    """Unrounded ``(new - old) / old * 100``; null when old is 0 or null."""
    return F.try_divide(col(new) - col(old), col(old)) * F.lit(100.0)
