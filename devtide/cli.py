"""Command-line interface. Each function in `commands` becomes a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from devtide.commands import COMMANDS
from devtide.session import build_session


def build_parser(commands: Sequence[Callable[..., None]]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(
        prog="devtide", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=option_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=option_type,
                default=parameter.default,
                help=f"default: {parameter.default}",
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Sequence[Callable[..., None]] = COMMANDS,
) -> int:
    """Run a subcommand and return its exit code. Spark errors are reported as a JSON object on stderr."""
    options = vars(build_parser(commands).parse_args(argv))
    command = options.pop("command")
    try:
        command(spark or build_session(f"devtide {command.__name__}"), **options)
    except (PySparkException, Py4JJavaError) as error:
        print(json.dumps({"error": str(error)}), file=sys.stderr)
        return 1
    return 0
