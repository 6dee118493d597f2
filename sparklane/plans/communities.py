"""Community detection queries over edge lists, pages, stores, advertisers and keywords."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.functions.ipv4 import number_to_address
from sparklane.jobs.communities import divide_graph, update_communities
from sparklane.jobs.louvain import (
    LevelStore,
    detect_communities,
    write_final_report,
    write_membership,
)
from sparklane.operators.clicks import ad_log, markets
from sparklane.operators.graph import components, edges, louvain, quality
from sparklane.operators.graph.cooccurrence import GroupNetwork
from sparklane.operators.graph.levels import Graph, label_edges, compute_vertex_weights
from sparklane.operators.graph.undirected import EdgeNetwork, find_communities
from sparklane.operators.ordering import split_in_order
from sparklane.operators.weblog import reports, visits
from sparklane.plans.graph import parse_accepted_edges, read_edge_file, edge_lines
from sparklane.plans.listing import sightings
from sparklane.plans.weblog import read_distinct_page_views, read_page_views
from sparklane.sources.tables import read_table
from sparklane.storage.workspace import make_scratch_path, stage


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's weighted degrees and initial Louvain state."""
    state = louvain.initial_state(
        compute_vertex_weights(
            parse_accepted_edges(edge_lines(spark, data_dir)), fold_loops=False
        )
    )
    return state.select(
        "vertex_id", "in_weight", "out_weight", *louvain.STATE_COLUMNS[1:]
    )


def first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex states after each cycle (downward and upward) of the first Louvain pass."""
    return louvain.run_first_pass(_graph(spark, data_dir))


def local_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Louvain passes without graph compression until the move count has twice failed to decrease."""
    result = louvain.run_local_phase(
        _graph(spark, data_dir), louvain.StopRule(min_progress=1, progress_counter=1)
    )
    metric_columns = {"passes": F.lit(len(result.moves)), "q": F.lit(result.q)}
    return result.vertices.select("vertex_id", "community", "sigma_tot").withColumns(
        metric_columns
    )


def levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Louvain on the edge file and return the final vertex states at every level."""
    return detect_communities(
        read_edge_file(spark, data_dir, "edge_lines"),
        make_scratch_path(spark, "levels"),
    ).all_vertices()


def modularity_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modularity and community count at each level."""
    return _run_community_detection(spark, data_dir).trace()


def membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original vertex's community at every level and the size of its final community."""
    return write_membership(spark, _run_community_detection(spark, data_dir).output)


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final community's size, internal and cut weights, conductance and best-connected member."""
    level_store = _run_community_detection(spark, data_dir)
    return quality.build_community_profiles(
        label_edges(level_store.edges(0), level_store.final_labels()),
        level_store.levels[0].total_weight,
    )


def bridge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that link final communities, each with its most strongly connected external community."""
    level_store = _run_community_detection(spark, data_dir)
    return quality.find_bridge_vertices(
        label_edges(level_store.edges(0), level_store.final_labels())
    )


def split_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internally disconnected communities at every level and their connected components."""
    level_store = _run_community_detection(spark, data_dir)
    return components.find_disconnected_communities(
        level_store.edges(0), level_store.final_labels()
    )


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a run's last accepted and last computed community assignments by size and standard modularity."""
    output_path = make_scratch_path(spark, "levels")
    detect_communities(
        edge_lines(spark, data_dir),
        output_path,
        on_finish=partial(write_final_report, output_path),
    )
    return spark.read.parquet(f"{output_path}/report")


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host communities in the connection file, returning both numeric IDs and dotted IPv4 addresses."""
    lines = read_edge_file(spark, data_dir, "ip_edge_lines")
    level_store = detect_communities(
        lines, make_scratch_path(spark, "levels"), edges.ADDRESS_IDS
    )
    return write_membership(spark, level_store.output).select(
        "vertex_id",
        number_to_address("vertex_id").alias("address"),
        "community",
        number_to_address("community").alias("community_address"),
        "community_size",
        F.lit(len(level_store.levels)).alias("levels"),
    )


def views_by_host_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views by the host community of the client IP address."""
    return reports.count_views_by_host_community(
        read_page_views(spark, data_dir), host_communities(spark, data_dir)
    )


def undirected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by optimising standard modularity, treating edges as undirected."""
    return divide_graph(
        parse_accepted_edges(edge_lines(spark, data_dir)),
        make_scratch_path(spark, "communities"),
    ).table()


def updated_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the first 90% of the edge lines, then update them incrementally with the rest."""
    old_lines, new_lines = split_in_order(
        edge_lines(spark, data_dir), "line_no", lambda count: count * 9 // 10
    )
    previous_path = make_scratch_path(spark, "communities")
    divide_graph(parse_accepted_edges(old_lines), previous_path)
    result = update_communities(
        parse_accepted_edges(new_lines),
        previous_path,
        make_scratch_path(spark, "communities"),
    )
    return result.table().select(
        "vertex_id",
        F.isnull("old_community").alias("is_new"),
        "old_community",
        "community",
        F.lit(result.start_modularity).alias("start_modularity"),
        "modularity",
    )


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of site pages from visitors' page transitions."""
    network = EdgeNetwork.undirected(
        visits.count_page_transitions(read_distinct_page_views(spark, data_dir))
    )
    return find_communities(network).table().withColumnRenamed("vertex_id", "page")


def store_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of competing stores from their co-occurrence on search pages."""
    network = GroupNetwork.of(
        sightings(spark, data_dir), group="page_id", member="store_id"
    )
    return find_communities(network).table().withColumnRenamed("vertex_id", "store_id")


def keyword_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ad markets as communities in the advertiser-keyword graph, weighted by impressions."""
    return markets.detect_keyword_markets(
        ad_log.filter_valid_rows(read_table(spark, data_dir, "ad_log"))
    )


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(
        stage(edges.merge_edges(edges.parse_edge_lines(edge_lines(spark, data_dir))))
    )


def _run_community_detection(spark: SparkSession, data_dir: str) -> LevelStore:
    return detect_communities(
        edge_lines(spark, data_dir), make_scratch_path(spark, "levels")
    )
