"""Command-line interface. Each command's arguments are derived from its function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from meterlake import commands
from meterlake.session import build_session
from meterlake.sources.store import Store, WriteConflict
from meterlake.sources.text_files import CSV_OPTIONS

QUERY_PACKAGES = (
    "sources",
    "plans.ingest",
    "plans.configuration",
    "plans.maintenance",
    "plans.billing",
    "plans.dashboards",
    "plans.quality",
    "plans.operations",
    "plans.insights",
    "streaming",
)

# Argument parsers by parameter type. Parameters of unsupported types are not exposed on the CLI.
_ARGUMENT_PARSERS = {
    str: str,
    Store: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _iter_public_functions(module: ModuleType) -> Iterator[Callable]:
    for name, function in vars(module).items():
        is_module_function = (
            inspect.isfunction(function) and function.__module__ == module.__name__
        )
        if is_module_function and not name.startswith("_"):
            yield function


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, kwargs = parameter.annotation, {}
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is list:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif param_type in _ARGUMENT_PARSERS:
        kwargs["type"] = _ARGUMENT_PARSERS[param_type]
    else:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(option, default=parameter.default, **kwargs)


def _add_command(subparsers: Any, name: str, function: Callable) -> None:
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for parameter in inspect.signature(function).parameters.values():
        _add_argument(parser, parameter)
    parser.add_argument("--output", help="write the whole result into this new folder")
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job and, under ``query``, one per query."""
    parser = argparse.ArgumentParser(prog="meterlake", description=commands.__doc__)
    job_subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _iter_public_functions(commands):
        _add_command(job_subparsers, function.__name__.replace("_", "-"), function)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a query; the store stays as it is."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for package in QUERY_PACKAGES:
        for function in _iter_public_functions(
            import_module(f"meterlake.{package}.queries")
        ):
            _add_command(query_subparsers, function.__name__, function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command, and write its result or show the first rows."""

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name, parameter.default)
        return Store.open(spark, value) if parameter.annotation is Store else value

    parameters = inspect.signature(args.function).parameters.values()
    result = args.function(*map(resolve_argument, parameters))
    if result is not None and args.output:
        result.write.format(args.format).options(**CSV_OPTIONS).save(args.output)
    elif result is not None:
        result.show(truncate=60)
    return result


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command. Entry point for ``python -m meterlake``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        run(spark or build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError, WriteConflict) as exc:
        parser.error(str(exc))
