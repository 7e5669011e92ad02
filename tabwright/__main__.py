"""Command-line interface: ``python -m tabwright JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from tabwright.catalogue import Job, jobs
from tabwright.errors import ConvergenceError, InputError, SettingsError
from tabwright.session import build_session


def main(
    argv: Sequence[str] | None = None, catalogue: dict[str, Job] | None = None
) -> int:
    catalogue = catalogue or jobs()
    parser = _build_parser(catalogue)
    args = parser.parse_args(argv)
    job = catalogue[args.job]
    settings = dict(args.set) | (
        {"output_dir": args.output_dir} if args.output_dir else {}
    )
    try:
        inspect.signature(job).bind("spark", args.data_dir, **settings)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.data_dir, **settings)
    except (ConvergenceError, InputError, SettingsError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.show, truncate=60)
    return 0


def _build_parser(catalogue: dict[str, Job]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in catalogue.items()
    )
    parser = argparse.ArgumentParser(
        prog="tabwright",
        description="Run one job on a folder of tables.",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=catalogue, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with one <table>.parquet per table",
    )
    parser.add_argument(
        "--output-dir",
        help="where the job keeps its tables and models; reuse it to resume",
    )
    parser.add_argument(
        "--result",
        help="a new Parquet folder for the result, which is otherwise only shown",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, as in seed=7",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (e.g. a number or boolean) and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    sys.exit(main())
