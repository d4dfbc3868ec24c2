"""Command-line interface with one subcommand for each function in ``barloom.commands``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from barloom.commands import COMMANDS
from barloom.functions.dates import as_date
from barloom.jobs.uploads import register_stored_tables
from barloom.session import build_session


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each keyword-only parameter of ``command``, using its type and default."""
    for parameter in inspect.signature(command).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        param_type = parameter.annotation
        if param_type is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Literal:
            arg_kwargs = {"choices": get_args(param_type)}
        else:
            param_type = (get_args(param_type) or [param_type])[0]
            arg_kwargs = {"type": as_date if param_type is dt.date else param_type}
        if parameter.default is parameter.empty:
            arg_kwargs["required"] = True
        else:
            arg_kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **arg_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "barloom", description="Jobs over daily market bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
        subparser.add_argument(
            "--with-uploads",
            metavar="STORE",
            help="let table:<name> reach this store's uploads",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session()
    if store := options.pop("with_uploads"):
        register_stored_tables(spark, store)
    return command(spark, **options) or 0
