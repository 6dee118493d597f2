"""Predefined queries over archived tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparklane.cli.commands import OUTPUT_ARG, CommandGroup, argument
from sparklane.plans import click_models, clicks, communities, graph, listing, weblog
from sparklane.storage.sinks import write_table

commands = CommandGroup()

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": query_fn
        for module in (weblog, listing, graph, communities, clicks, click_models)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(query_fn) is module
        and query_fn.__annotations__ == _QUERY_SIGNATURE
        and name[0] != "_"
    }


@commands.add()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in _discover_queries().items():
        print(f"{name}\n    {query_fn.__doc__}")


@commands.add(
    argument(
        "query",
        "one of those that `queries` lists",
        choices=_discover_queries(),
        metavar="query",
    ),
    argument("data", "the folder of archived tables"),
    OUTPUT_ARG,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a query and write the result to a table with the same name."""
    write_table(
        _discover_queries()[args.query](spark, args.data), f"{args.output}/{args.query}"
    )
