"""Command-line interface (`python -m tillsight`) to list, describe and run jobs, and import CSV files."""

from __future__ import annotations

import argparse
import inspect
import json
import shlex
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tillsight.plans.catalog import all_jobs
from tillsight.session import build_session
from tillsight.sources.outputs import write_table
from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.tables import import_csv

Job = Callable[..., DataFrame]


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in options.jobs.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    print(inspect.getdoc(options.jobs[options.job]), end="\n\n")
    for name, value in _get_default_settings(options.jobs[options.job]).items():
        print("--set", shlex.quote(f"{name}={json.dumps(value)}"))


def _run_job(options: argparse.Namespace) -> None:
    job = options.jobs[options.job]
    settings = dict(options.set)
    if unknown_settings := sorted(set(settings) - set(_get_default_settings(job))):
        raise SystemExit(
            f"{options.job} has no setting {', '.join(unknown_settings)}; see `describe {options.job}`"
        )
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = options.out
    write_table(
        job(build_session(options.job), options.data, **settings),
        f"{options.out}/result",
    )


def _import_table(options: argparse.Namespace) -> None:
    import_csv(
        build_session("import"),
        options.csv,
        options.data,
        options.table,
        options.separator,
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the given `jobs`, defaulting to all jobs in `plans`."""
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Customer and product analytics on Spark."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all jobs").set_defaults(action=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and which settings it has"
    )
    describe_parser.add_argument("job", choices=jobs, metavar="job")
    describe_parser.set_defaults(action=_describe_job)

    run_parser = subparsers.add_parser(
        "run", help="run a job and write its result to OUT/result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--out", required=True, help="the folder for the result, reports and models"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="JSON or text",
    )
    run_parser.set_defaults(action=_run_job)

    import_parser = subparsers.add_parser(
        "import", help="add CSV files to an input table"
    )
    import_parser.add_argument("table", choices=SCHEMAS)
    import_parser.add_argument(
        "--csv", required=True, help="a file or folder, headed by the table's columns"
    )
    import_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    import_parser.add_argument("--separator", default=",")
    import_parser.set_defaults(action=_import_table)

    options = parser.parse_args(argv)
    options.action(options)
