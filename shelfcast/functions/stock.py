"""Helpers for parsing stock status encoded as a bracketed string (`[1 1 0]`), an array, or a single flag.

Each element is a *slot*, indexed by hour. A slot is out of stock if it is 0 and in stock if it
is 1. Any other value (-1, null, `...`) is a slot with unknown state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from shelfcast.columns import STOCK_STATUS_COLUMN
from shelfcast.functions.calendar import HOURS_PER_DAY

OUT, IN = 0, 1

_VECTOR_TRIM_CHARS = "[] "
_ALL_IN_STOCK_VECTOR = "[" + " ".join("1" * HOURS_PER_DAY) + "]"


def parse_stock_slots(status_type: DataType) -> Column:
    """Parse the stock status into an array of slots: tokens for string input, the original values otherwise."""
    status = F.col(STOCK_STATUS_COLUMN)
    if isinstance(status_type, StringType):
        return F.array_remove(
            F.split(F.btrim(status, F.lit(_VECTOR_TRIM_CHARS)), " "), ""
        )
    if isinstance(status_type, ArrayType):
        return status
    return F.when(status.isNotNull(), F.array(status))


def has_slots(status_type: DataType) -> Column:
    if isinstance(status_type, StringType):
        return F.btrim(F.col(STOCK_STATUS_COLUMN), F.lit(_VECTOR_TRIM_CHARS)) != ""
    return F.array_size(parse_stock_slots(status_type)) > 0


def slot_value(status_type: DataType, state: int) -> Column:
    """Return the literal that represents `state` in the output of `parse_stock_slots`."""
    return F.lit(str(state) if isinstance(status_type, StringType) else state)


def slot_counts(status_type: DataType) -> dict[str, Column]:
    """Return the per-row counts `n_slots`, `n_out` and `n_in`. All are 0 if the status is null."""
    slots = parse_stock_slots(status_type)

    def count_slots(state: int) -> Column:
        return F.array_size(slots) - F.array_size(
            F.array_remove(slots, slot_value(status_type, state))
        )

    counts = {
        "n_slots": F.array_size(slots),
        "n_out": count_slots(OUT),
        "n_in": count_slots(IN),
    }
    return {name: F.coalesce(count, F.lit(0)) for name, count in counts.items()}


def count_stockout_slots_fast() -> Column:
    """Count out-of-stock slots if the status string is exactly 24 binary flags; return null otherwise.

    This fast path covers nearly every vector and is several times faster than tokenizing the string.
    """
    status = F.col(STOCK_STATUS_COLUMN)
    zero = F.lit("0")
    n_out = len(_ALL_IN_STOCK_VECTOR) - F.octet_length(F.replace(status, zero))
    return F.when(status == _ALL_IN_STOCK_VECTOR, 0).when(
        F.replace(status, zero, F.lit("1")) == _ALL_IN_STOCK_VECTOR, n_out
    )
