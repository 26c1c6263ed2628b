"""Command-line interface with one subcommand per warehouse job, plus `query` for the predefined queries."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from skyledger.commands import STREAMS, Commands
from skyledger.config import LoadRun
from skyledger.plans.build import register_models
from skyledger.ready_made import discover_queries
from skyledger.session import build_session
from skyledger.storage.warehouse import Warehouse

# Maps each command parameter to its argparse argument name and options.
_ARGUMENTS = {
    "data": ("data", {"help": "the folder with the input tables"}),
    "location": ("location", {"help": "the folder of the export or archive"}),
    "names": ("names", {"nargs": "*", "help": "all by default"}),
    "city": ("city", {}),
    "compared": ("compared", {"nargs": 2, "metavar": "city"}),
    "statement": ("statement", {"help": "a query with ? for each value"}),
    "values": ("values", {"nargs": "*"}),
    "stream": ("stream", {"choices": STREAMS}),
    "every": ("--every", {"help": "a trigger interval such as '5 minutes'"}),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "work off a backlog in steps of this size"},
    ),
    "force": (
        "--force",
        {"action": "store_true", "help": "rebuild current models too"},
    ),
    "cutoff_year": (
        "--cutoff-year",
        {"type": int, "required": True, "help": "the first year that is not archived"},
    ),
}


def _get_parameter_names(command: Callable) -> list[str]:
    return list(signature(command).parameters)[1:]


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="in UTC; now by default. Give a stopped run's time again to finish that run",
    )
    parser.add_argument("--horizon-years", type=int, default=LoadRun.horizon_years)


def _add_query_arguments(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.set_defaults(command=None)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of printing it",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:32}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "skyledger",
        description="Compare the weather of public holidays and regular days.",
    )
    parser.add_argument(
        "--warehouse", help="the warehouse's folder; every command but `query` needs it"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="put before the schema names, if warehouses share a catalog",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of a table to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, command in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in _get_parameter_names(command):
            if parameter == "run":
                _add_run_arguments(subparser)
            else:
                flag, options = _ARGUMENTS[parameter]
                subparser.add_argument(flag, **options)

    _add_query_arguments(
        subparsers.add_parser("query", help="Run a ready-made query on a data folder.")
    )
    return parser


def _run_query(spark: SparkSession, given: Namespace) -> None:
    result = discover_queries()[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.rows, truncate=False)


def _run_command(spark: SparkSession, given: Namespace) -> bool | None:
    command_args = (
        (
            LoadRun(given.run_time, given.horizon_years)
            if parameter == "run"
            else getattr(given, parameter)
        )
        for parameter in _get_parameter_names(given.command)
    )
    return given.command(
        Commands(
            register_models(Warehouse(spark, given.warehouse, given.prefix)), given.rows
        ),
        *command_args,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command and not args.warehouse:
        parser.error("this command needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = (_run_command if args.command else _run_query)(
        build_session(args.master), args
    )
    return 1 if result is False else 0
