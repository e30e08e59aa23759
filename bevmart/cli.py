"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException

from bevmart.jobs import JOBS
from bevmart.session import create_session
from bevmart.sources.database import Database
from bevmart.sources.schemas import SCHEMAS
from bevmart.sources.tables import Source, SourceError, override_tables
from bevmart.streaming.runner import TriggerConfig

_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or preview its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    parameters = {name: getattr(args, name) for name in _get_job_parameters(job)}
    try:
        result_df = job(create_session(args.master), _build_source(args), **parameters)
    except (SourceError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", metavar="FOLDER", help="holds <table>.parquet for each table"
    )
    common.add_argument(
        "--table",
        metavar="NAME=LOCATION",
        type=_parse_table_location,
        action="append",
        default=[],
        help="take one table from a Parquet, .xml, .txt, .xls or .xlsx path, or a jdbc: address",
    )
    common.add_argument(
        "--jdbc-properties", metavar="FILE", help="key=value lines, such as user="
    )
    common.add_argument(
        "--connections",
        metavar="N",
        type=int,
        default=8,
        help="parallel reads of a database",
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to preview"
    )
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )

    parser = argparse.ArgumentParser(
        prog="bevmart", description="Run a job of the sales mart."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for parameter, default in _get_job_parameters(job).items():
            _add_option(subparser, parameter, default)
    return parser


def _get_job_parameters(job: Callable) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "output":
        parser.add_argument(
            flag, metavar="FOLDER", required=True, help="for the job's tables"
        )
    elif name == "pace":
        parser.add_argument(
            "--every",
            dest=name,
            metavar="INTERVAL",
            type=lambda interval: TriggerConfig(interval=interval),
            default=default,
            help="keep running and look for new files this often, as in '5 minutes'",
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help="default: %(default)s"
        )
    else:
        converter = _CONVERTERS[type(default)]
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(SCHEMAS)}"
        )
    return name, location


def _build_source(args: argparse.Namespace) -> Source:
    text = Path(args.jdbc_properties).read_text() if args.jdbc_properties else ""
    properties = dict(line.split("=", 1) for line in text.splitlines() if "=" in line)
    make_database = partial(
        Database, properties=properties, connections=args.connections
    )
    locations = {
        name: make_database(location) if location.startswith("jdbc:") else location
        for name, location in args.table
    }
    return override_tables(args.source or {}, **locations)
