"""Command-line interface: `sparklane <domain> <job> ...`. Every job writes its tables under an output directory."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from sparklane.cli import archive, clicks, graph, listing, weblog
from sparklane.session import create_session
from sparklane.storage.workspace import scratch_scope

_DOMAINS = {
    "weblog": weblog,
    "listing": listing,
    "graph": graph,
    "clicks": clicks,
    "archive": archive,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all domains and their jobs."""
    parser = argparse.ArgumentParser("sparklane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="domain")
    for name, module in _DOMAINS.items():
        module.commands.add_to(subparsers.add_parser(name, help=module.__doc__))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and clean up its intermediate data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sparklane").setLevel(logging.INFO)
    spark = create_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
        for query in result if isinstance(result, list) else [result]:
            if isinstance(query, StreamingQuery):
                query.awaitTermination()
