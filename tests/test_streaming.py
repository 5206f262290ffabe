"""Tests that streaming jobs match batch results despite out-of-order data, failures and replays."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import get_job_sql, streams
from shelfcast.sources import files
from shelfcast.sources.schemas import HOURLY, TRANSACTIONS
from shelfcast.sources.tables import stream_files
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.monitors import keep_store_stockouts
from tests.support import (
    assert_same_rows,
    column,
    hour,
    run_sql,
    make_series_records,
    write_table,
)


def run_and_crash(monkeypatch, run_stream, after_writing):
    """Inject a failure into a micro-batch, just before or just after its first table write."""
    original_write = VersionedTable._write

    def failing_write(*args):
        if after_writing:
            original_write(*args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "_write", failing_write)
        run_stream()


def deliver_with_crashes(monkeypatch, write_input_file, run_stream):
    write_input_file(0)
    run_stream()
    write_input_file(1)
    run_and_crash(monkeypatch, run_stream, after_writing=False)
    run_and_crash(monkeypatch, run_stream, after_writing=True)
    write_input_file(2)
    run_stream()
    return run_stream()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_hourly_summary, "raw_sales_data"),
        (streams.stream_store_stockouts, "raw_sales_data"),
        (streams.stream_forecast_errors, "scored_hours"),
        (streams.stream_series_forecasts, "hourly_train"),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, rough_data, tmp_path, monkeypatch, job, table
):
    source_table = pq.read_table(f"{rough_data}/{table}.parquet")
    split_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    result_df = deliver_with_crashes(
        monkeypatch,
        lambda file_index: pq.write_table(
            source_table.take(split_indices[file_index]),
            input_dir / f"{file_index}.parquet",
        ),
        lambda: job(spark, str(tmp_path), str(tmp_path / "out")),
    )
    assert_same_rows(result_df, run_sql(get_job_sql()[job.__name__], rough_data))


def test_each_csv_file_is_scored_exactly_once(
    spark, medium_data, tmp_path, monkeypatch
):
    lines_pdf = pd.read_parquet(f"{medium_data}/daily_eval_lines.parquet")
    header = lines_pdf.line_text[lines_pdf.line_no == 1].iloc[0]
    data_lines = list(lines_pdf.line_text[lines_pdf.line_no > 1])
    shutil.copyfile(
        f"{medium_data}/daily_train.parquet", tmp_path / "daily_train.parquet"
    )
    input_dir = tmp_path / "daily_eval"
    input_dir.mkdir()
    result_df = deliver_with_crashes(
        monkeypatch,
        lambda file_index: (input_dir / f"{file_index}.csv").write_text(
            "\n".join([header, *data_lines[file_index::3]]) + "\n", "utf-8"
        ),
        lambda: streams.stream_csv_scoring(spark, str(tmp_path), str(tmp_path / "out")),
    )
    assert_same_rows(
        result_df, run_sql(get_job_sql()["stream_csv_scoring"], medium_data)
    )
    assert (
        VersionedTable(spark, str(tmp_path / "out" / "rejected")).read().count()
        == len(data_lines) - result_df.count()
    )


def test_backlog_runs_as_stateless_batches_that_rewrite_only_affected_date_partitions(
    spark, tmp_path
):
    days = [hour(24 * day).date() for day in range(3)]
    for file_index, dates in enumerate([[*days, None], days[1:2], days[1:2]]):
        write_table(
            tmp_path / "raw_sales_data.parquet" / f"{file_index}.parquet",
            [{"dt": day} for day in dates],
            TRANSACTIONS,
        )
    summary_df = streams.stream_hourly_summary(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert column(summary_df, "transaction_count", "dt") == [1, 1, 3, 1]
    assert sorted(
        len(list(batch_dir.glob("part=*")))
        for batch_dir in (tmp_path / "out" / "table").iterdir()
    ) == [1, 1, 4]
    assert not (tmp_path / "out" / "progress" / "state").exists()


def test_late_record_rewrites_only_affected_store_and_duplicate_is_noop(
    spark, tmp_path
):
    batches = [
        make_series_records([2.0], 1, start=900) + make_series_records([5.0], 2),
        make_series_records([4.0]),
        make_series_records([4.0]),
    ]
    for file_index, rows in enumerate(batches):
        write_table(
            tmp_path / "hourly_train.parquet" / f"{file_index}.parquet", rows, HOURLY
        )
        forecasts_df = streams.stream_series_forecasts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert forecasts_df.orderBy("store_id").select(
        "n_hours", "pred_last", "pred_mean"
    ).collect() == [(2, 2, 3), (1, 5, 5)]
    assert sorted(
        int(Path(file_path).parts[-3][:12]) for file_path in forecasts_df.inputFiles()
    ) == [0, 1]


@pytest.mark.parametrize("job", [streams.stream_csv_scoring])
def test_job_recovers_from_failure_during_model_save(
    spark, small_data, tmp_path, monkeypatch, job
):
    original_write_json = files.write_json

    def fail_on_model_json(spark, path, document):
        if path.endswith("model.json"):
            raise ConnectionError("stopped")
        original_write_json(spark, path, document)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_json", fail_on_model_json)
        job(spark, small_data, str(tmp_path))
    assert list(tmp_path.glob("*/*/series/_SUCCESS"))
    assert_same_rows(job(spark, small_data, str(tmp_path)), job(spark, small_data))


def test_late_transaction_clears_at_risk_flag_in_running_stream(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_table(
        input_dir / "first.parquet",
        [{"store_id": 1, "hours_stock_status": "[0 1]"}],
        TRANSACTIONS,
    )
    monitor = keep_store_stockouts(
        stream_files(spark, str(input_dir), TRANSACTIONS),
        str(tmp_path / "out"),
        every="0.2 seconds",
    )
    try:
        monitor.query.processAllAvailable()
        assert column(monitor.table.read(), "at_risk") == [1]
        write_table(
            tmp_path / "late.parquet",
            [{"store_id": 1, "hours_stock_status": "[1 1 1]"}],
            TRANSACTIONS,
        )
        (input_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        monitor.query.processAllAvailable()
        assert column(monitor.table.read(), "at_risk") == [0]
        assert (
            "rocksdbSstFileSize"
            in monitor.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        monitor.query.stop()


def test_resuming_existing_table_without_checkpoint_raises(spark, small_data, tmp_path):
    VersionedTable(spark, str(tmp_path / "table")).append(spark.range(1), 0)
    with pytest.raises(FileNotFoundError, match="saved progress"):
        streams.stream_store_stockouts(spark, small_data, str(tmp_path))
