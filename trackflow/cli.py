"""CLI that exposes each job and query as a subcommand, with options derived from its function signature."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from trackflow import plans, streaming
from trackflow.plans import JobResult
from trackflow.session import build_session
from trackflow.sources.datasets import write_dataset
from trackflow.streaming.runner import StreamOptions

SHOWN_ROWS = 20


def get_commands() -> dict[str, Callable]:
    """Return all recommender and monitoring jobs and queries, keyed by command name."""
    packages = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_commands(
        *(
            importlib.import_module(module.name)
            for package in packages
            for module in package
        )
    )


def discover_commands(*modules: ModuleType) -> dict[str, Callable]:
    """Return the jobs and queries defined in the given modules, keyed by command name."""
    commands = {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and (is_job(function) or is_query(function))
    }
    return dict(sorted(commands.items()))


def is_job(function: Callable) -> bool:
    """Check whether a function is a job: named ``run_*`` and annotated to return a ``JobResult``."""
    return (
        function.__name__.startswith("run_")
        and inspect.signature(function).return_annotation is JobResult
    )


def is_query(function: Callable) -> bool:
    """Check whether a function is a query: public, accepting ``data_dir`` and annotated to return a DataFrame."""
    signature = inspect.signature(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and signature.return_annotation is DataFrame
        and "data_dir" in signature.parameters
    )


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = next(
                member for member in get_args(param_type) if member is not NoneType
            )
        if param_type is StreamOptions:
            _add_options(parser, StreamOptions)
        elif name != "spark":
            required = parameter.default is parameter.empty
            option_kwargs: dict[str, Any] = {
                "type": _instant if param_type is datetime else param_type
            }
            if param_type is bool:
                option_kwargs = {"action": "store_true"}
            elif get_origin(param_type) is Sequence:
                option_kwargs = {"nargs": "*"}
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **option_kwargs,
            )


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and query."""
    parser = argparse.ArgumentParser(
        prog="trackflow", description="Run a job or a query."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, else local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in (available or get_commands()).items():
        description = inspect.getdoc(function)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to a .csv, .json or .parquet",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run a command and either save or preview its result. For jobs, also print the metrics."""
    arguments = vars(build_parser(available).parse_args(argv))
    function, master, result_path = (
        arguments.pop(name) for name in ("function", "master", "save_result")
    )
    if "options" in inspect.signature(function).parameters:
        stream_kwargs = {
            field.name: arguments.pop(field.name)
            for field in dataclasses.fields(StreamOptions)
        }
        arguments["options"] = StreamOptions(**stream_kwargs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackflow").setLevel(logging.INFO)

    try:
        result = function(build_session(master), **arguments)
        result_df = result.table if isinstance(result, JobResult) else result
        if result_path:
            write_dataset(result_df, result_path)
        else:
            result_df.show(SHOWN_ROWS)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"trackflow: {error}") from error
    if isinstance(result, JobResult):
        print(json.dumps(result.figures, indent=2, ensure_ascii=False))
