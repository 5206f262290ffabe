"""Tests for CSV and database ingestion and for table persistence."""

import datetime
import logging
import shutil
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.analytics.views import publish_view
from shelfcast.plans import loading
from shelfcast.sources import scratch
from shelfcast.sources.csv_lines import read_csv_lines, parse_lines
from shelfcast.sources.outputs import OUTPUT_DIR_KEY, resolve_output_dir
from shelfcast.sources.schemas import DAILY, HOURLY
from shelfcast.sources.versioned import KeyedTable, VersionedTable
from tests.support import assert_same_rows, column, session_settings

VALID_FIELDS = (
    "1,2,3,4,5,6,7,2025-04-07,2.5,1,16,[1 0],0.0,0,1,0.0,12.5,60.0,1.5".split(",")
)


def make_csv_line(**overrides):
    return ",".join((dict(zip(DAILY.names, VALID_FIELDS)) | overrides).values())


def write_and_parse_csv(spark, csv_dir, lines, schema=DAILY, **options):
    (csv_dir / "eval.csv").write_text(
        "\n".join([",".join(DAILY.names), *lines]) + "\n", "utf-8"
    )
    return parse_lines(read_csv_lines(spark, str(csv_dir)), schema, **options)


def test_parses_quoted_empty_and_padded_fields(spark, tmp_path):
    lines = [
        ",".join(f'"{field}"' for field in VALID_FIELDS),
        make_csv_line(
            store_id=str(2**63 - 1), hours_stock_status="[ 1  -1 0 ]", sale_amount="-3"
        ),
        make_csv_line(store_id="4", hours_stock_status="[]", dt='""'),
        "," * 18,
    ]
    valid_df, rejected_df = write_and_parse_csv(spark, tmp_path, lines)
    assert rejected_df.isEmpty()
    day = datetime.date(2025, 4, 7)
    assert valid_df.select(
        "store_id", "dt", "sale_amount", "hours_stock_status"
    ).orderBy("store_id").collect() == [
        (None, None, None, None),
        (2, day, 2.5, [1, 0]),
        (4, None, 2.5, []),
        (2**63 - 1, day, -3.0, [1, -1, 0]),
    ]


def test_malformed_lines_are_rejected_with_file_name_and_bad_fields(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    bad_fields_by_line = {
        "": ["field_count"],
        make_csv_line() + ",recount": ["field_count"],
        make_csv_line(discount='"12,5"'): ["field_count"],
        "scanner stalled; " * 5000: ["field_count"],
        make_csv_line(dt="2025-02-30"): ["dt"],
        make_csv_line(dt="17/04/2025"): ["dt"],
        make_csv_line(dt="2025-4-7"): ["dt"],
        make_csv_line(sale_amount="NaN", precpt="1.5d"): ["sale_amount", "precpt"],
        make_csv_line(store_id="1.0"): ["store_id"],
        make_csv_line(store_id=" 2"): ["store_id"],
        make_csv_line(store_id='"2'): ["store_id"],
        make_csv_line(hours_sale=str(2**31)): ["hours_sale"],
        make_csv_line(hours_stock_status="[1 ... 0]"): ["hours_stock_status"],
        make_csv_line(hours_stock_status="[1-1]"): ["hours_stock_status"],
        make_csv_line(hours_stock_status="1 0"): ["hours_stock_status"],
        make_csv_line(hours_stock_status=f"[1 {2**31}]"): ["hours_stock_status"],
        ",".join(DAILY.names): DAILY.names,
    }
    valid_df, rejected_df = write_and_parse_csv(spark, tmp_path, bad_fields_by_line)
    assert valid_df.isEmpty()
    assert (
        dict(rejected_df.select("line_text", "bad_fields").collect())
        == bad_fields_by_line
    )
    assert {Path(name).name for name in column(rejected_df, "file_name")} == {
        "eval.csv"
    }


def test_long_vector_is_not_truncated(spark, tmp_path):
    valid_df, _ = write_and_parse_csv(
        spark, tmp_path, [make_csv_line(hours_stock_status="[" + "1 0 " * 20_000 + "]")]
    )
    assert valid_df.first().hours_stock_status == [1, 0] * 20_000


def test_hourly_files_are_parsed_with_hourly_schema(spark, tmp_path):
    valid_df, _ = write_and_parse_csv(
        spark,
        tmp_path,
        [make_csv_line(dt="2025-03-30 02:00:00", hours_stock_status="0")],
        HOURLY,
    )
    assert valid_df.select("dt", "hours_stock_status").collect() == [
        (datetime.datetime(2025, 3, 30, 2), 0)
    ]


def test_strict_mode_raises_only_on_invalid_dates(spark, tmp_path):
    assert (
        write_and_parse_csv(
            spark,
            tmp_path,
            [
                make_csv_line(),
                make_csv_line(sale_amount="pending"),
                make_csv_line(dt=""),
            ],
            strict=True,
        ).rows.count()
        == 2
    )
    with pytest.raises(ValueError, match="Unreadable date.*2025-02-30"):
        write_and_parse_csv(
            spark, tmp_path, [make_csv_line(dt="2025-02-30")], strict=True
        )


def test_header_is_skipped_once_per_file_across_input_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\r\n".join(
                make_csv_line(store_id=str(store_id)) for store_id in range(300)
            )
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        valid_df, _ = parse_lines(read_csv_lines(spark, str(tmp_path)), DAILY)
    assert column(valid_df, "store_id", "store_id") == sorted([*range(1, 300)] * 2)


def test_csv_load_matches_archived_lines_and_row_counts_reconcile(
    spark, medium_data, tmp_path, caplog
):
    lines_pdf = pd.read_parquet(f"{medium_data}/daily_eval_lines.parquet").sort_values(
        "line_no"
    )
    (tmp_path / "daily_eval").mkdir()
    for name, file_lines in lines_pdf.groupby("file_name").line_text:
        (tmp_path / "daily_eval" / name).write_text(
            "\n".join(file_lines) + "\n", "utf-8"
        )
    shutil.copyfile(
        f"{medium_data}/daily_train.parquet", tmp_path / "daily_train.parquet"
    )

    with caplog.at_level(logging.INFO, "shelfcast"):
        loaded_df = loading.load_splits(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(loaded_df, loading.load_splits(spark, medium_data))
    n_accepted = loaded_df.where("split = 'eval'").count()
    n_rejected = (
        VersionedTable(spark, str(tmp_path / "out" / "rejected")).read().count()
    )
    assert n_rejected > 0
    assert n_accepted + n_rejected + lines_pdf.file_name.nunique() == len(lines_pdf)
    assert f"Loaded {n_accepted} eval rows" in caplog.text


def test_versioned_table_reads_only_latest_committed_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="cut short"):
        table.replace(spark.range(9).where("id < 8 OR raise_error('cut short')"))
    assert column(table.read(), "id", "id") == [0, 1]


def test_upserts_replace_by_key_ignore_replays_and_are_compacted(spark, tmp_path):
    def make_batch(value):
        return spark.sql(
            f"SELECT explode(array({value}, NULL)) AS key, {value} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), make_batch(0).schema, ["key"])
    for batch_id in range(17):
        table.upsert(make_batch(batch_id), batch_id)
    table.upsert(make_batch(99), 16)
    assert table.read().orderBy("key").collect() == [
        (None, 16),
        *((batch_id, batch_id) for batch_id in range(17)),
    ]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3


@pytest.mark.parametrize("lost", [0, 1])
def test_keyed_table_read_raises_on_missing_batch(spark, tmp_path, lost):
    table = KeyedTable(spark, str(tmp_path), spark.range(1).schema, ["id"])
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    sorted(tmp_path.glob("*/_SUCCESS"))[lost].unlink()
    with pytest.raises(FileNotFoundError, match=f"lost its batch {lost}"):
        table.read()


def test_output_dir_is_logged_and_defaults_to_warehouse_unless_configured(
    spark, caplog
):
    output_dir = resolve_output_dir(spark, "models")
    assert output_dir in caplog.text and output_dir.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    with session_settings(spark, {OUTPUT_DIR_KEY: "/results"}):
        assert resolve_output_dir(spark, "models").startswith("/results/models-")


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.setting.that.is.unset")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.get_scratch_dir(spark)
