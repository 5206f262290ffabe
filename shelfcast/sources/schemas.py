"""Explicit table schemas. Schemas are never inferred, so schema drift fails at load time."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.columns import ID_COLUMNS, SALES, STOCK_STATUS_COLUMN, Panel

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

WEATHER = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")
METRIC_NAMES = ("mae", "rmse", "mape", "smape", "bias", "bias_percentage", "mase")
FORECAST_COLUMNS = ("pred_planner", "pred_legacy", "pred_candidate")


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_panel_names(schema: StructType, panel: Panel) -> StructType:
    """Return the fact schema with its time and target columns renamed to match `panel`."""
    renames = {SALES.time: panel.time, SALES.target: panel.target}
    return StructType(
        [
            StructField(renames.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )


def _fact_schema(time_type: DataType, stock_type: DataType) -> StructType:
    return struct_of(
        **dict.fromkeys(ID_COLUMNS, LONG),
        dt=time_type,
        sale_amount=DOUBLE,
        hours_sale=INT,
        stock_hour6_22_cnt=INT,
        **{STOCK_STATUS_COLUMN: stock_type},
        discount=DOUBLE,
        holiday_flag=INT,
        activity_flag=INT,
        **dict.fromkeys(WEATHER, DOUBLE),
    )


# Point-of-sale transactions: hours_sale is the hour of day, and the daily stock vector is a bracketed string.
TRANSACTIONS = _fact_schema(DateType(), TEXT)

# Forecasting panels: hours_sale is 1 if anything sold, and stock is a vector (daily) or a flag (hourly).
DAILY = _fact_schema(DateType(), ArrayType(INT))
HOURLY = _fact_schema(TIMESTAMP_NTZ, INT)

# CSV files archived as a table, with one row per line.
ARCHIVED_LINES = struct_of(file_name=TEXT, line_no=LONG, line_text=TEXT)

SCORED_HOURS = struct_of(
    store_id=LONG,
    product_id=LONG,
    city_id=LONG,
    first_category_id=LONG,
    dt=TIMESTAMP_NTZ,
    hour_of_day=INT,
    hours_stock_status=INT,
    y_true=DOUBLE,
    **dict.fromkeys(FORECAST_COLUMNS, DOUBLE),
)

METRICS = struct_of(**dict.fromkeys(METRIC_NAMES, DOUBLE))
IMPORTANCES = ArrayType(struct_of(feature=TEXT, importance=DOUBLE))

RUN_RECORDS = struct_of(
    run_name=TEXT,
    saved_at=TIMESTAMP_NTZ,
    model_name=TEXT,
    training_time_seconds=DOUBLE,
    train_metrics=METRICS,
    eval_metrics=METRICS,
    feature_importance=IMPORTANCES,
    model_config=TEXT,
    n_features=LONG,
    n_train_samples=LONG,
    n_eval_samples=LONG,
)

TABLES = {
    "raw_sales_data": TRANSACTIONS,
    "daily_train": DAILY,
    "daily_eval_lines": ARCHIVED_LINES,
    "hourly_train": HOURLY,
    "hourly_eval": HOURLY,
    "scored_hours": SCORED_HOURS,
    "run_records": RUN_RECORDS,
}
