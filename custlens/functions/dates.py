"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(None if timestamp is None else timestamp.isoformat()).cast(
        "timestamp_ntz"
    )


def elapsed_full_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; ``datediff`` counts calendar days."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp, "month")


def calendar_months_between(
    start_month: Column | str, end_month: Column | str
) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end_month, start_month).cast("int")
