"""Command-line interface with one subcommand per job, for manual or scheduled runs. Failed jobs exit non-zero."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flightstate.cli import batch, streams
from flightstate.cli.arguments import ARGUMENTS
from flightstate.cluster import build_session
from flightstate.queries import catalog

COMMANDS = streams.commands | batch.commands


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for `list` and all `COMMANDS`, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="flightstate", description="Analytics for aircraft state reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for argument in command.arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightstate").setLevel(logging.INFO)
    COMMANDS[args.command].run(
        SparkSession.getActiveSession() or build_session(f"flightstate {args.command}"),
        args,
    )
