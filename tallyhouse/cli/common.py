"""Shared CLI helpers for subcommand registration and argument parsing."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after `handler`, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"expected a positive number, not {text}")
    return int(text)


def settings_file(path: str) -> dict[str, str]:
    """Read connection settings from a JSON file to keep passwords off the command line."""
    return {
        key: str(value) for key, value in json.loads(Path(path).read_text()).items()
    }
