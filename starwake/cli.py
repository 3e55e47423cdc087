"""Command-line interface with one subcommand per job and report, plus `sql` for ad hoc queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starwake.catalog import EntryPoint, entry_points
from starwake.plans.models.views import publish_views
from starwake.session import build_session

_DURATION_UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration string such as 90m, 60h or 7d."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


_ARGUMENT_PARSERS = {
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH:MM]"),
    timedelta: (duration, "N{m,h,d}"),
}


def sql(spark: SparkSession, source: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables in `source` and the published models."""
    publish_views(spark, source)
    return spark.sql(query)


def _add_options(subparser: argparse.ArgumentParser, function: EntryPoint) -> None:
    hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        arg_type = (get_args(hints[name]) or (hints[name],))[0]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        # A scheduled job must never default to a scratch directory or an example date.
        required = (
            name == "target"
            or default is parameter.empty
            or isinstance(default, datetime)
        )
        converter, metavar = _ARGUMENT_PARSERS.get(arg_type, (arg_type, None))
        help_text = None if required or default is None else f"default: {default}"
        subparser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            required=required,
            default=default,
            help=help_text,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the starwake CLI."""
    return build_entry_point_parser({**entry_points(), "sql": sql}, "starwake", __doc__)


def build_entry_point_parser(
    functions: Mapping[str, EntryPoint], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands and options are derived from entry point signatures."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in functions.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "source", help="a warehouse, or a folder of TABLE.parquet datasets"
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the starwake CLI."""
    run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run a subcommand from `build_entry_point_parser`, then save or preview its result."""
    options = vars(parser.parse_args(argv))
    function, output_path, num_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    result_df = function(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)
