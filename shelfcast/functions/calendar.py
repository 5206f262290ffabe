"""Calendar helpers for date and TIMESTAMP_NTZ columns, all independent of the session time zone."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def weekday_from_sunday(time: Column | str) -> Column:
    """Return 0 (Sunday) to 6 (Saturday), as used by the business views. Features start at Monday (`F.weekday`)."""
    return F.dayofweek(time) - 1


def is_weekend(time: Column | str) -> Column:
    return F.weekday(time) >= 5


def hour_of_week(time: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(time) * HOURS_PER_DAY + F.hour(time)


def as_timestamp_ntz(col_name: str) -> Column:
    """Cast a column to TIMESTAMP_NTZ. Dates map to midnight."""
    return F.col(col_name).cast("timestamp_ntz")


def clock_literal(time: datetime.date | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. Passing a datetime directly to `F.lit` would apply the system time zone."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def add_hours(time: Column, hours: Column) -> Column:
    return time + F.make_dt_interval(F.lit(0), hours)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours between two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def encode_cyclical(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical feature as `<name>_sin` and `<name>_cos`, so that 23:00 is adjacent to 00:00."""
    angle = value * math.tau / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
