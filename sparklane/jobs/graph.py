"""Load and compress graphs."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.graph.edges import (
    NUMERIC_IDS,
    EdgeFormat,
    merge_edges,
    parse_edge_lines,
)
from sparklane.operators.graph.levels import Graph, to_community_edges
from sparklane.operators.graph.louvain import STATE_COLUMNS, initial_state
from sparklane.session import run_concurrently
from sparklane.storage.sinks import write_table
from sparklane.storage.workspace import store_with_metrics

logger = logging.getLogger(__name__)


def load_edges(
    lines_df: DataFrame,
    output: str,
    edge_format: EdgeFormat = NUMERIC_IDS,
    partitions: int | None = None,
    table_name: str = "edges",
) -> DataFrame:
    """Parse numbered lines, write merged edges to `table_name` and invalid lines to `rejects`, and return the edges."""
    parsed_df = parse_edge_lines(lines_df, edge_format)
    merged_df = (
        merge_edges(parsed_df).repartition(partitions, "src", "dst")
        if partitions
        else merge_edges(parsed_df)
    )
    write_edges = partial(write_table, path=f"{output}/{table_name}")
    (edges_df, metrics), _ = run_concurrently(
        lines_df.sparkSession,
        lambda: store_with_metrics(
            write_edges,
            merged_df,
            edges=F.count("*"),
            lines=F.zeroifnull(F.sum("line_count")),
        ),
        lambda: write_table(
            parsed_df.filter("rejected").select(lines_df.columns), f"{output}/rejects"
        ),
    )
    logger.info(
        "loaded %d edges, %d after merging parallel ones", metrics.lines, metrics.edges
    )
    return edges_df


def write_compressed(
    labelled_edges_df: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single vertex and write the resulting `vertices` and `edges` tables."""
    graph = Graph.undirected(to_community_edges(labelled_edges_df))
    vertices_df, edges_df = run_concurrently(
        labelled_edges_df.sparkSession,
        lambda: write_table(
            initial_state(graph.vertices).select(*STATE_COLUMNS), f"{output}/vertices"
        ),
        lambda: write_table(graph.edges, f"{output}/edges"),
    )
    return vertices_df, edges_df
