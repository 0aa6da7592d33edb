"""Command-line job runner: `python -m panelcast JOB --input DIR [--output DIR] [--set NAME=VALUE]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from panelcast.catalog import Job, discover_jobs
from panelcast.session import build_session
from panelcast.sources.sinks import OutputWriter

RESULT_TABLE = "result"


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Forecast and evaluate panels of power prices."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters.values()
        options = (
            ", ".join(
                param.name for param in parameters if param.kind == param.KEYWORD_ONLY
            )
            or "see above"
        )
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for the result and the job's tables; else the result is shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--set",
            type=_parse_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"an option of the job, with a JSON or plain-text value ({options})",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    signature = inspect.signature(job)
    if args.output and "output_dir" in signature.parameters:
        options["output_dir"] = args.output
    try:
        signature.bind(None, args.input, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    spark = build_session(args.master)
    result_df = job(spark, args.input, **options)
    if args.output:
        OutputWriter(spark, args.output).table(RESULT_TABLE, result_df)
    else:
        result_df.show(truncate=False)
