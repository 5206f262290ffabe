"""Generate a copy of a dataset with synthetic skew and data quality issues for testing.

A single series, store and run score each account for about a third of their table, partly as duplicates
of one row. IDs require 64 bits, measures contain nulls and NaN, and the train and eval splits overlap in time.
"""

from __future__ import annotations

from pathlib import Path

import duckdb

HOT_KEY_SQL = "(1::BIGINT << 62) AS store_id, 0::BIGINT AS product_id"


def _inject_missing_sql(col_name: str, key_expr: str, with_nan: bool = True) -> str:
    """Return SQL that injects nulls, and optionally NaN, into a column at rows chosen deterministically by `key_expr`."""
    nan_clause = "WHEN 1 THEN 'NaN'::DOUBLE " if with_nan else ""
    return f"CASE hash({key_expr}, '{col_name}') % 23 WHEN 0 THEN NULL {nan_clause}ELSE {col_name} END AS {col_name}"


def _build_hourly_query(extra_rows_sql: str) -> str:
    key_expr = "store_id, product_id, dt"
    replacements = [
        _inject_missing_sql("sale_amount", key_expr),
        _inject_missing_sql("discount", key_expr),
        _inject_missing_sql("hours_stock_status", key_expr, False),
    ]
    return f"SELECT * REPLACE ({', '.join(replacements)}) FROM (FROM source UNION ALL {extra_rows_sql})"


# The hot-key series has a row every few minutes, and one row of another series is duplicated 400 times.
_HOT_KEY_HOURS_SQL = f"""
    SELECT * REPLACE ({HOT_KEY_SQL}, dt + to_seconds(row_number() OVER (PARTITION BY dt) * 150) AS dt)
    FROM (SELECT DISTINCT * FROM source WHERE hash(store_id, product_id, dt) % 2 = 0 ORDER BY ALL)
    UNION ALL
    SELECT one.* FROM (FROM source WHERE sale_amount > 0 ORDER BY dt DESC, store_id LIMIT 1) AS one, range(400)
"""

_QUERIES = {
    "raw_sales_data": f"""
        SELECT * REPLACE (
            {_inject_missing_sql("sale_amount", "dt, hours_sale, product_id", False)},
            {_inject_missing_sql("dt", "hours_sale, product_id, sale_amount", False)},
            CASE hash(dt, hours_sale, product_id) % 31
                WHEN 0 THEN ' [0  1 00 10 -0 x] ' WHEN 1 THEN '0' WHEN 2 THEN '[ ]' ELSE hours_stock_status
            END AS hours_stock_status
        )
        FROM (FROM source UNION ALL SELECT * REPLACE ({HOT_KEY_SQL}) FROM source WHERE hours_sale % 2 = 0)
    """,
    "hourly_train": _build_hourly_query(_HOT_KEY_HOURS_SQL),
    "hourly_eval": _build_hourly_query(
        f"{_HOT_KEY_HOURS_SQL} UNION ALL SELECT * REPLACE (dt - INTERVAL 7 DAY AS dt) FROM source"
    ),
    "daily_train": f"""
        SELECT * REPLACE ({_inject_missing_sql("sale_amount", "dt, product_id")}, NULL::DOUBLE AS precpt)
        FROM (FROM source UNION ALL SELECT * REPLACE ({HOT_KEY_SQL}) FROM source)
    """,
    "daily_eval_lines": "FROM source",
    "scored_hours": f"""
        SELECT * REPLACE ({_inject_missing_sql("y_true", "dt, product_id")}, 'NaN'::DOUBLE AS pred_legacy)
        FROM (FROM source UNION ALL SELECT * REPLACE ({HOT_KEY_SQL}) FROM source WHERE hour(dt) % 2 = 0)
    """,
    "run_records": """
        FROM source
        UNION ALL SELECT source.* REPLACE (run_name || ' rerun ' || range AS run_name) FROM source, range(250)
    """,
}


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    with duckdb.connect(config={"threads": 1}) as conn:
        for table_name, query in _QUERIES.items():
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view("source")
            conn.sql(query).write_parquet(str(output_dir / f"{table_name}.parquet"))
    return str(output_dir)
