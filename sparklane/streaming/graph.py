"""Incremental graph updates from a stream of edge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklane.operators.graph.edges import (
    NUMERIC_IDS,
    EdgeFormat,
    explode_endpoints,
    parse_edge_lines,
)
from sparklane.session import run_concurrently
from sparklane.storage.merge_table import MergeTable, sums
from sparklane.storage.sinks import write_batch
from sparklane.storage.workspace import stage
from sparklane.streaming.batches import DEFAULT_BATCH_SECONDS, for_each_batch


def track_graph(
    lines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
    edge_format: EdgeFormat = NUMERIC_IDS,
) -> StreamingQuery:
    """Merge a stream of text lines into the `edges` and `vertices` tables, writing invalid lines to `rejects`.

    Both tables hold only additive aggregates, so a batch never needs to read existing data.
    """
    edges_table = MergeTable(
        lines.sparkSession,
        f"{output}/edges",
        "src",
        "dst",
        **sums("weight", "line_count"),
    )
    vertices_table = MergeTable(
        lines.sparkSession,
        f"{output}/vertices",
        "vertex_id",
        **sums("in_weight", "out_weight"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stage(
            batch_df.withColumn("line", F.when(F.col("rejected"), F.col("line")))
        )
        valid_df = parsed_df.filter("NOT rejected").selectExpr(
            "src", "dst", "weight", "1L AS line_count"
        )
        weight_exprs = (
            "IF(outgoing, 0, weight) AS in_weight",
            "IF(outgoing, weight, 0) AS out_weight",
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: edges_table.merge(valid_df, batch_id),
            lambda: vertices_table.merge(
                explode_endpoints(valid_df).selectExpr("vertex_id", *weight_exprs),
                batch_id,
            ),
            lambda: write_batch(
                parsed_df.filter("rejected").select("file_name", "line"),
                f"{output}/rejects",
                batch_id,
            ),
        )

    source_df = lines.select("_metadata.file_name", "line")
    return for_each_batch(
        parse_edge_lines(source_df, edge_format), process_batch, output, batch_seconds
    )


def read_degrees(spark: SparkSession, output: str) -> DataFrame:
    """Read the vertices written by `track_graph`, with their weights and degrees (`in_edges` and `out_edges`).

    Degrees are computed at read time because duplicate (src, dst) pairs are only detected when edges are merged.
    """
    endpoints_df = explode_endpoints(
        MergeTable(spark, f"{output}/edges").read().select("src", "dst")
    )
    degrees_df = endpoints_df.groupBy("vertex_id").agg(
        F.expr("count_if(NOT outgoing) AS in_edges"),
        F.expr("count_if(outgoing) AS out_edges"),
    )
    return MergeTable(spark, f"{output}/vertices").read().join(degrees_df, "vertex_id")
