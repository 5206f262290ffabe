"""Tests for experiment artifacts, resumable comparisons and the CLI."""

import json
import logging
from dataclasses import replace

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.models import load_model
from shelfcast.plans import discover_jobs
from shelfcast.plans.features import leak_free_feature_table
from tests.support import column, hour


def test_cli_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    cli.main(
        [
            "run",
            "sample_fixed_size",
            small_data,
            "--options",
            '{"size": 3}',
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_cli_trains_from_config_file_and_scores(spark, planted_data, tmp_path, capsys):
    train_path, eval_path = (
        f"{planted_data}/hourly_{split}.parquet" for split in ("train", "eval")
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"train_path": train_path, "model": "naive", "name": "weekly"})
    )
    options = [
        "--eval",
        eval_path,
        "--output-dir",
        str(tmp_path),
        "--settings",
        '{"strategy": "drift"}',
    ]
    cli.main(
        [
            "experiment",
            "--config",
            str(tmp_path / "settings.json"),
            "--name",
            "nightly",
            *options,
        ]
    )
    assert "nightly_" in capsys.readouterr().out

    [model_path] = map(str, (tmp_path / "models").iterdir())
    assert load_model(spark, model_path).settings["strategy"] == "drift"
    cli.main(["score", model_path, eval_path, "--save-to", str(tmp_path / "scored")])
    assert (
        spark.read.parquet(str(tmp_path / "scored")).count()
        == spark.read.parquet(eval_path).count()
    )
