"""Helpers for declaring a domain's CLI commands and arguments."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from sparklane.sources.folders import WatchedFolder
from sparklane.streaming.batches import DEFAULT_BATCH_SECONDS, UNTIL_CAUGHT_UP

Argument = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], Any]


def argument(name: str, help_text: str, **options: Any) -> Argument:
    """Define a CLI argument. `options` are passed through to `add_argument`."""
    return name, {"help": help_text, **options}


OUTPUT_ARG = argument("output", "the folder for the job's tables")
PRENUMBERED_ARG = argument(
    "--prenumbered", "lines start with their number and a tab", action="store_true"
)
STREAM_ARGS = (
    argument("folder", "the watched folder"),
    OUTPUT_ARG,
    argument(
        "--batch-seconds",
        "the length of a batch",
        type=int,
        default=DEFAULT_BATCH_SECONDS,
    ),
    argument(
        "--once",
        "stop when caught up",
        dest="batch_seconds",
        action="store_const",
        const=UNTIL_CAUGHT_UP,
    ),
    argument("--files-per-batch", "the most files that one batch takes", type=int),
)


def build_watched_folder(args: Namespace, file_format: str) -> WatchedFolder:
    """Build a `WatchedFolder` from the parsed `STREAM_ARGS`."""
    return WatchedFolder(args.folder, file_format, args.files_per_batch)


class CommandGroup:
    """Registry of a domain's commands. Command names and help text come from function names and docstrings."""

    def __init__(self) -> None:
        self._arguments: dict[Command, tuple[Argument, ...]] = {}

    def add(self, *arguments: Argument) -> Callable[[Command], Command]:
        """Return a decorator that registers a function as a command with the given arguments."""

        def register(command: Command) -> Command:
            self._arguments[command] = arguments
            return command

        return register

    def add_to(self, parser: ArgumentParser) -> None:
        """Add the registered commands to `parser` as subcommands."""
        subparsers = parser.add_subparsers(required=True, metavar="job")
        for command, arguments in self._arguments.items():
            job_parser = subparsers.add_parser(
                command.__name__.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
                formatter_class=ArgumentDefaultsHelpFormatter,
            )
            job_parser.set_defaults(run=command)
            for name, options in arguments:
                job_parser.add_argument(name, **options)
