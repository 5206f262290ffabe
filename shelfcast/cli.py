"""Command-line interface for running built-in jobs, reports and experiments, and scoring with saved models."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics.reports import write_business_report
from shelfcast.experiments.feature_sets import FEATURE_SETS, score_new_rows
from shelfcast.experiments.leaderboard import leaderboard
from shelfcast.experiments.runner import EXPERIMENT_MODELS
from shelfcast.experiments.settings import ExperimentSettings
from shelfcast.experiments.store import RunStore
from shelfcast.models import model_names
from shelfcast.plans import discover_jobs
from shelfcast.session import build_session
from shelfcast.sources.database import import_postings


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result_df = args.handler(build_session(f"shelfcast {args.command}"), args)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=False)


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_jobs()[args.job](spark, args.data_dir, **args.options)


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return write_business_report(spark, args.table, args.output_dir)


def _run_experiment_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = _settings(args)
    settings.run(spark)
    return leaderboard(RunStore(spark, settings.output_dir).records())


def _run_compare_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _settings(args).compare(
        spark, {name: args.settings.get(name, {}) for name in args.models}
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_df = spark.read.parquet(args.rows)
    scored_df = score_new_rows(
        args.model_path,
        input_df,
        spark.read.parquet(args.history) if args.history else None,
    )
    return scored_df.select(
        *(name for name in input_df.columns if name in scored_df.columns), "prediction"
    )


def _run_import_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return import_postings(
        spark, args.url, args.table, args.catalog_table, args.location, args.options
    )


def _settings(args: argparse.Namespace) -> ExperimentSettings:
    """Build experiment settings from the config, with explicit command-line options taking precedence."""
    options = {
        field.name: getattr(args, field.name, None)
        for field in fields(ExperimentSettings)
    }
    try:
        return ExperimentSettings(
            **args.config
            | {name: x for name, x in options.items() if x not in (None, {})}
        )
    except TypeError as error:
        raise SystemExit(f"Incomplete or unknown settings: {error}") from error


def _parse_json_arg(text: str) -> dict[str, Any]:
    """Parse a JSON object from an inline string or a file path."""
    return json.loads(
        text if text.lstrip().startswith("{") else Path(text).read_text("utf-8")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")
    json_opts = {"type": _parse_json_arg, "default": {}, "metavar": "JSON_OR_FILE"}

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder rather than show its start",
        )
        sub.set_defaults(handler=handler)
        return sub

    run = add_command("run", _run_job_command, "run a ready-made job on a data folder")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "data_dir", help="a data folder or, for a business job, catalog:<table>"
    )
    run.add_argument(
        "--options", help="the job's keyword arguments, such as output_dir", **json_opts
    )

    report = add_command(
        "report",
        _run_report_command,
        "store every business view and answer, and show their control totals",
    )
    report.add_argument("table", help="the catalog table of till postings")
    report.add_argument("output_dir")

    experiment = add_command(
        "experiment",
        _run_experiment_command,
        "fit, score and save one model, and rank the folder's runs",
    )
    experiment.add_argument("--model", choices=model_names(), help="linear by default")
    experiment.add_argument(
        "--settings",
        dest="model_settings",
        help="changes to the model's defaults",
        **json_opts,
    )
    compare = add_command(
        "compare",
        _run_compare_command,
        "run several models on the same features, resuming after a stop",
    )
    compare.add_argument(
        "--models", nargs="+", choices=model_names(), default=EXPERIMENT_MODELS
    )
    compare.add_argument(
        "--settings", help="changes to the defaults, by model name", **json_opts
    )
    for sub in (experiment, compare):
        sub.add_argument(
            "--config",
            help="any fields of ExperimentSettings; other options override them",
            **json_opts,
        )
        sub.add_argument(
            "--train", dest="train_path", help="the training split, as Parquet"
        )
        sub.add_argument(
            "--eval",
            dest="eval_path",
            help="the evaluation split, as Parquet or (with --daily) CSV",
        )
        sub.add_argument(
            "--daily",
            action="store_true",
            default=None,
            help="the rows are days with stock vectors",
        )
        sub.add_argument(
            "--target", help="what the files call the amount, if not sale_amount"
        )
        sub.add_argument(
            "--time", help="what the files call the date or hour, if not dt"
        )
        sub.add_argument("--output-dir", help="where models and run records are kept")
        sub.add_argument("--name", help="what the runs' names start with")
        sub.add_argument(
            "--sample-fraction",
            type=float,
            help="fit on this share of the training rows",
        )
        sub.add_argument(
            "--sample-size", type=int, help="fit on this many randomly drawn rows"
        )
        sub.add_argument("--features", choices=FEATURE_SETS, help="full by default")
        sub.add_argument(
            "--feature-options", help="lags and windows of the feature set", **json_opts
        )

    score = add_command(
        "score",
        _score,
        "build a saved model's features for new rows, and forecast them",
    )
    score.add_argument("model_path")
    score.add_argument("rows", help="the fact rows to forecast, as Parquet")
    score.add_argument(
        "--history", help="the earlier rows, which a model on next_hour features needs"
    )

    load = add_command(
        "import",
        _run_import_command,
        "copy the fact table from a database into the catalog",
    )
    load.add_argument("url", help="the JDBC address")
    load.add_argument("table", help="the table in the database")
    load.add_argument("catalog_table")
    load.add_argument("--location", help="where the catalog table's files go")
    load.add_argument(
        "--options",
        help="JDBC options; give a file to keep credentials off the command line",
        **json_opts,
    )
    return parser
