"""Many-to-one left joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from shelfcast.functions.values import quoted
from shelfcast.session import get_broadcast_threshold, get_max_group_rows
from shelfcast.sources.scratch import checkpoint

# The most skewed keys are broadcast to every executor. Any key beyond this limit holds under
# 1/10,000 of the rows and is joined without salting.
_MAX_SKEWED_KEYS = 10_000
_MAX_SALT_BUCKETS = 4096


class LookupTable:
    """A table with one row per key, materialized and sized once for reuse across joins.

    It is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled, and skewed
    keys are salted across several tasks. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.frame = checkpoint(table)
        any_key_null = " OR ".join(f"{quoted(key)} IS NULL" for key in self.keys)
        row_bytes = " + ".join(_estimate_bytes_sql(field) for field in table.schema)
        self.n_rows, self.n_bytes, self._has_null_key = self.frame.selectExpr(
            "count(*)",
            f"coalesce(sum({row_bytes}), 0)",
            f"count_if({any_key_null}) > 0",
        ).first()

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the table's non-key columns onto `df`; unmatched rows get nulls."""
        return self._attach(df, counted=df)

    def _attach(self, df: DataFrame, counted: DataFrame) -> DataFrame:
        """Join onto `df`, detecting skew from `counted`, which has the same join keys as `df`."""
        if self.fits_broadcast:
            return _join(df, F.broadcast(self.frame), self.keys, self._has_null_key)
        skewed_keys_df = self._heavy_keys(counted)
        if skewed_keys_df.isEmpty():
            return _join(df, self.frame.hint("merge"), self.keys, self._has_null_key)
        return self._salted_join(df, F.broadcast(skewed_keys_df))

    def _heavy_keys(self, df: DataFrame) -> DataFrame:
        max_rows = get_max_group_rows(df.sparkSession)
        counts_df = (
            df.groupBy(*self.keys)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > max_rows)
        )
        n_salts = F.least(
            F.ceil(F.col("_rows") / max_rows), F.lit(_MAX_SALT_BUCKETS)
        ).alias("_salts")
        return checkpoint(
            counts_df.orderBy(F.desc("_rows"))
            .limit(_MAX_SKEWED_KEYS)
            .select(*self.keys, n_salts)
        )

    def _salted_join(self, df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
        n_salts = F.coalesce("_salts", F.lit(1))
        # Hashing row values with the source partition ID spreads even duplicate rows and is stable on task retries.
        hash_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        row_salt = F.pmod(F.xxhash64(*hash_cols, F.spark_partition_id()), n_salts)
        exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        left_df = (
            _join(df, skewed_keys_df, self.keys, True)
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        right_df = (
            _join(self.frame, skewed_keys_df, self.keys, True)
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        return _join(
            left_df, right_df.hint("merge"), [*self.keys, "_salt"], self._has_null_key
        ).drop("_salt")


def join_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `table`, which must have one row per key, onto `df`."""
    return LookupTable(table, keys).attach(df)


def join_lookups(df: DataFrame, lookups: Sequence[LookupTable]) -> DataFrame:
    """Left join several lookups. Skew is detected on the original `df` to avoid recomputing earlier joins."""
    joined_df = df
    for lookup in lookups:
        joined_df = lookup._attach(joined_df, counted=df)
    return joined_df


def _join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], null_safe: bool
) -> DataFrame:
    """Left join on `keys`, using plain equality unless `null_safe` so later steps can reuse the partitioning."""
    right_keys = {key: f"_twin_{key}" for key in keys}
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return df.join(table.withColumnsRenamed(right_keys), join_conditions, "left").drop(
        *right_keys.values()
    )


def _estimate_bytes_sql(field: StructField) -> str:
    """Return a SQL expression for an upper estimate of the field's size in bytes per row."""
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"32L + 4L * coalesce(octet_length(to_json({name})), 0)"
