"""Load edge lists and detect communities."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparklane.cli.commands import (
    OUTPUT_ARG,
    PRENUMBERED_ARG,
    STREAM_ARGS,
    CommandGroup,
    argument,
    build_watched_folder,
)
from sparklane.jobs.communities import divide_graph, update_communities
from sparklane.jobs.graph import load_edges
from sparklane.jobs.louvain import (
    LevelStore,
    detect_communities,
    write_final_report,
    write_membership,
)
from sparklane.operators.graph.components import connected_components
from sparklane.operators.graph.edges import (
    EdgeFormat,
    parse_edge_lines,
    summarise_lines,
)
from sparklane.operators.graph.louvain import StopRule
from sparklane.sources.text_files import read_lines, read_numbered_lines
from sparklane.storage.sinks import write_table
from sparklane.streaming.graph import track_graph

commands = CommandGroup()

_EDGES_ARG = argument("edges", "an edge file or a folder of them")
_FORMAT_ARGS = (
    argument(
        "--delimiter", "the text between a line's tokens", default=EdgeFormat.delimiter
    ),
    argument("--addresses", "ids are dotted IPv4 addresses", action="store_true"),
    argument(
        "--strict", "reject lines with the wrong number of tokens", action="store_true"
    ),
)
_LOAD_ARGS = (
    _EDGES_ARG,
    OUTPUT_ARG,
    *_FORMAT_ARGS,
    PRENUMBERED_ARG,
    argument("--partitions", "if not by the graph's size", type=int),
)


@commands.add(_EDGES_ARG, *_FORMAT_ARGS)
def summary(spark: SparkSession, args: Namespace) -> None:
    """Show size, weight and data quality statistics for an edge file."""
    summarise_lines(
        parse_edge_lines(read_lines(spark, args.edges), _build_edge_format(args))
    ).show(vertical=True)


@commands.add(*_LOAD_ARGS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Merge parallel edges and quarantine invalid lines."""
    _load_edges_from_args(spark, args, args.output)


@commands.add(*_LOAD_ARGS)
def components(spark: SparkSession, args: Namespace) -> None:
    """Find the connected components."""
    write_table(
        connected_components(_load_edges_from_args(spark, args, args.output)),
        f"{args.output}/components",
    )


@commands.add(
    *_LOAD_ARGS,
    argument(
        "--min-progress",
        "the fall in moves that avoids a strike",
        type=int,
        default=StopRule.min_progress,
    ),
    argument(
        "--progress-counter",
        "the strikes that a level survives",
        type=int,
        default=StopRule.progress_counter,
    ),
)
def louvain(spark: SparkSession, args: Namespace) -> None:
    """Run multilevel Louvain community detection on a directed graph, or resume an interrupted run."""
    is_resuming = bool(LevelStore(spark, args.output).levels)
    lines_df = (
        read_lines(spark, args.edges)
        if is_resuming
        else read_numbered_lines(spark, args.edges, args.prenumbered)
    )
    stop_rule = StopRule(args.min_progress, args.progress_counter)
    write_report = partial(write_final_report, args.output)
    detect_communities(
        lines_df,
        args.output,
        _build_edge_format(args),
        stop_rule,
        args.partitions,
        on_finish=write_report,
    )
    write_membership(spark, args.output)


@commands.add(
    *_LOAD_ARGS,
    argument(
        "--update", "an earlier output that the edges are added to", metavar="EARLIER"
    ),
)
def communities(spark: SparkSession, args: Namespace) -> None:
    """Detect communities in an undirected graph, or update those from a previous run."""
    edges_df = _load_edges_from_args(spark, args, f"{args.output}/input")
    if args.update:
        update_communities(edges_df, args.update, args.output)
    else:
        divide_graph(edges_df, args.output)


@commands.add(*STREAM_ARGS, *_FORMAT_ARGS)
def degrees(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update merged edges and vertex degrees as edge files arrive."""
    return track_graph(
        build_watched_folder(args, "text").lines(spark),
        args.output,
        args.batch_seconds,
        _build_edge_format(args),
    )


def _build_edge_format(args: Namespace) -> EdgeFormat:
    return EdgeFormat(args.delimiter, args.addresses, args.strict)


def _load_edges_from_args(
    spark: SparkSession, args: Namespace, output: str
) -> DataFrame:
    return load_edges(
        read_numbered_lines(spark, args.edges, args.prenumbered),
        output,
        _build_edge_format(args),
        args.partitions,
    )
