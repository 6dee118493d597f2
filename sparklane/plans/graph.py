"""Queries that load the graphs in `edge_lines` and `ip_edge_lines` and compute their metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.functions.ipv4 import number_to_address, subnet
from sparklane.jobs import graph as jobs
from sparklane.operators.graph import components, edges, quality
from sparklane.operators.sizing import repartition_if_small
from sparklane.sources import replay
from sparklane.sources.tables import read_table
from sparklane.sources.text_files import read_numbered_lines
from sparklane.storage.workspace import make_scratch_path
from sparklane.streaming.batches import catch_up
from sparklane.streaming.graph import read_degrees, track_graph


def loaded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge file as a weighted directed graph, merging parallel edges and quarantining invalid lines."""
    return jobs.load_edges(
        read_edge_file(spark, data_dir, "edge_lines"), make_scratch_path(spark, "graph")
    )


def loaded_address_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the connection list as a graph with numeric host IDs and their dotted IPv4 addresses."""
    lines = edge_lines(spark, data_dir, "ip_edge_lines")
    host_edges = jobs.load_edges(
        lines, make_scratch_path(spark, "graph"), edges.ADDRESS_IDS
    )
    address_columns = (
        number_to_address(endpoint).alias(f"{endpoint}_address")
        for endpoint in ("src", "dst")
    )
    return host_edges.select("src", "dst", *address_columns, "weight", "line_count")


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the edge file's size, total weight and data quality for review before community detection."""
    return edges.summarise_lines(edges.parse_edge_lines(edge_lines(spark, data_dir)))


def subnet_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the host graph's standard and clamped modularity terms, treating /24 subnets as communities."""
    return quality.compute_modularity_terms(_read_subnet_edges(spark, data_dir))


def compressed_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the host graph to one vertex per /24 subnet and return its vertices and edges, tagged by `kind`."""
    vertices, subnet_edges = jobs.write_compressed(
        _read_subnet_edges(spark, data_dir), make_scratch_path(spark, "subnets")
    )
    vertex_rows = vertices.selectExpr(
        "'vertex' AS kind",
        "vertex_id AS src",
        "vertex_id AS dst",
        "internal_weight AS weight",
        "node_weight",
        "sigma_tot",
    )
    return vertex_rows.unionByName(
        subnet_edges.withColumn("kind", F.lit("edge")), allowMissingColumns=True
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component and its size. A community cannot span components."""
    return components.connected_components(
        parse_accepted_edges(edge_lines(spark, data_dir))
    )


def streamed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edge files as a stream and return each vertex's weighted degrees and edge counts."""
    folder = replay.replay_to_watched_folder(
        read_table(spark, data_dir, "edge_lines"), F.col("line_no"), "text"
    )
    return read_degrees(spark, catch_up(spark, track_graph, folder.lines(spark)))


def edge_lines(
    spark: SparkSession, data_dir: str, table: str = "edge_lines"
) -> DataFrame:
    """Read the numbered lines of an archived edge list."""
    return repartition_if_small(read_table(spark, data_dir, table), "line_no")


def read_edge_file(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write an archived edge list to text files and read it back as numbered lines."""
    return read_numbered_lines(
        spark, replay.write_tsv_files(edge_lines(spark, data_dir, table)), True
    )


def parse_accepted_edges(
    lines: DataFrame, edge_format: edges.EdgeFormat = edges.NUMERIC_IDS
) -> DataFrame:
    """Return one edge per accepted line, leaving parallel edges to be aggregated downstream."""
    return (
        edges.parse_edge_lines(lines, edge_format)
        .filter("NOT rejected")
        .select("src", "dst", "weight")
    )


def _read_subnet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    connections = parse_accepted_edges(
        edge_lines(spark, data_dir, "ip_edge_lines"), edges.ADDRESS_IDS
    )
    return connections.withColumns(
        {"src_community": subnet("src"), "dst_community": subnet("dst")}
    )
