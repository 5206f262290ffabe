"""Helpers for column names, literals, missing values and flags."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, ready for `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def double_sql(value: float) -> str:
    """Format a float as a SQL double literal without losing precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant numeric array that stays a single node in the query plan regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons never match it."""
    return F.expr(f"nanvl({quoted(name)}, NULL)")


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN also yields false, because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_cents(value: Column) -> Column:
    """Round to two decimals by scaling and then rounding half to even, matching NumPy and pandas."""
    return F.rint(value * 100) / 100
