"""Tests that the CLI exposes every report and forwards its options."""

import inspect
import json

import pytest

from shelfcast.llm import cli, jobs
from tests.llm.corpus import write_data_dir, documents


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    job_names = [
        name
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    ]
    assert {name for name in job_names if not name.startswith("_")} <= set(
        capsys.readouterr().out.split()
    )


def test_runs_report_with_options_and_saves_output(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, documents=documents(spark, ["one", "one two three", None])
    )
    output_path = str(tmp_path / "report")
    options = json.dumps({"context_tokens": 2})
    cli.main(["token_report", data_dir, "--options", options, "--save-to", output_path])
    assert sorted(spark.read.parquet(output_path).collect()) == [
        (0, 3, 1, False),
        (1, 13, 3, True),
        (2, 0, 0, False),
    ]
