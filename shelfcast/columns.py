"""Column names and roles for the sales data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

STOCK_STATUS_COLUMN = "hours_stock_status"
CATEGORY_LEVELS = ("first_category_id", "second_category_id", "third_category_id")
PRODUCT_HIERARCHY = ("management_group_id", *CATEGORY_LEVELS)
ID_COLUMNS = ("city_id", "store_id", *PRODUCT_HIERARCHY, "product_id")


@dataclass(frozen=True)
class Panel:
    """The series key, time and target column names of a panel (multiple time series) dataset."""

    keys: tuple[str, ...] = ("store_id", "product_id")
    time: str = "dt"
    target: str = "sale_amount"

    @property
    def order(self) -> tuple[str, str]:
        """The sort columns within a series. The target breaks ties, so restated days sort deterministically."""
        return self.time, self.target

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.keys, self.time, self.target


SALES = Panel()


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a ValueError listing any of `required_cols` that are missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")
