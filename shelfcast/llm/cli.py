"""Run a ready-made corpus report on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from shelfcast.llm import jobs
from shelfcast.session import build_session

REPORT_JOBS = (
    jobs.benchmark_leaks,
    jobs.language_report,
    jobs.license_report,
    jobs.quality_report,
    jobs.repeated_passages,
    jobs.secret_report,
    jobs.simhash_groups,
    jobs.source_mix,
    jobs.token_report,
    jobs.toxicity_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    report_df = args.job(
        build_session(f"shelfcast {args.report}"), args.data_dir, **args.options
    )
    if args.save_to:
        report_df.write.parquet(args.save_to)
    else:
        report_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="report")
    for job in REPORT_JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--options",
            type=json.loads,
            default={},
            metavar="JSON",
            help="keyword arguments",
        )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder rather than show its start",
        )
        subparser.set_defaults(job=job)
    return parser
