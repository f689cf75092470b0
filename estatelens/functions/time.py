"""Cut-off expressions relative to an explicit ``as_of`` instant (never the wall clock)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_text(as_of: str | datetime) -> str:
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def ts(as_of: str | datetime) -> Column:
    """A UTC timestamp literal."""
    return F.expr(f"TIMESTAMP'{as_of_text(as_of)}'")


def days_before(as_of: str | datetime, days: int) -> Column:
    return F.expr(f"TIMESTAMP'{as_of_text(as_of)}' - INTERVAL {int(days)} DAYS")


def hours_before(as_of: str | datetime, hours: int) -> Column:
    return F.expr(f"TIMESTAMP'{as_of_text(as_of)}' - INTERVAL {int(hours)} HOURS")


def months_before(as_of: str | datetime, months: int) -> Column:
    """Calendar months back, as PostgreSQL's ``NOW() - INTERVAL 'n months'``."""
    return F.expr(f"TIMESTAMP'{as_of_text(as_of)}' - INTERVAL {int(months)} MONTHS")
