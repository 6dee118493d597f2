"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration labels every vertex with the lowest-hash vertex among itself and its neighbours, then contracts each
group into one vertex of a smaller graph. Any graph, even a long chain, converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.graph.edges import explode_endpoints
from sparklane.operators.graph.levels import (
    build_community_paths,
    label_edges,
    compute_vertex_weights,
)
from sparklane.operators.sizing import create_loop_session
from sparklane.operators.skew import join_lookups
from sparklane.session import in_session
from sparklane.storage.workspace import checkpoint, store_with_metrics, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's `component` (its smallest member id) and `component_size`, ignoring edge direction."""
    levels = []
    remaining_edges, metrics = store_with_metrics(
        checkpoint, edges.select("src", "dst").distinct(), edge_count=F.count("*")
    )
    while metrics.edge_count or not levels:
        remaining_edges = in_session(
            create_loop_session(edges.sparkSession, metrics.edge_count), remaining_edges
        )
        level_labels = stage(
            _merge_with_min_neighbour(remaining_edges, seed=len(levels))
        )
        remaining_edges, metrics = store_with_metrics(
            checkpoint,
            _contract_edges(remaining_edges, level_labels),
            edge_count=F.count("*"),
        )
        levels.append(in_session(edges.sparkSession, level_labels))
    labels = build_community_paths(levels)
    components = labels.groupBy("community").agg(
        F.min("vertex_id").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookups(labels, components, spread_by="vertex_id").select(
        "vertex_id", "component", "component_size"
    )


def find_disconnected_communities(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the connected components of every internally disconnected community at each `level_no`.

    `paths` holds each vertex's `community_path` across levels. A component (`piece`) is identified by its smallest
    member. Edges that are intra-community at every level are processed once, contracting their vertices into cores.
    Only edges between cores are replicated, once per level at which they are intra-community, and all replicas are
    processed in a single connected components run.
    """
    labelled_edges = label_edges(
        edges, paths.selectExpr("vertex_id", "community_path AS community")
    )
    same_community_sql = "zip_with(src_community, dst_community, (one, other) -> (one = other) IS TRUE) AS inside"
    internal_edges = stage(
        labelled_edges.selectExpr("src", "dst", same_community_sql).filter(
            "array_max(inside)"
        )
    )
    core_labels = connected_components(
        internal_edges.filter("array_min(inside)")
    ).select("vertex_id", "component")
    weighted_vertices = paths.join(
        compute_vertex_weights(edges, fold_loops=False), "vertex_id"
    ).join(core_labels, "vertex_id", "left")
    core = F.coalesce("component", "vertex_id").alias("core")
    members = stage(
        weighted_vertices.select("vertex_id", "node_weight", "community_path", core)
    )

    core_components = _label_core_components(
        internal_edges.filter("NOT array_min(inside)"), members
    )
    cores = members.groupBy("core", "community_path").agg(
        F.expr("count(*) AS size"), F.expr("sum(node_weight) AS k")
    )
    cores_by_level = cores.selectExpr(
        "core", "size", "k", "posexplode(community_path) AS (level_no, community)"
    )
    labelled_cores = cores_by_level.join(core_components, ["level_no", "core"], "left")
    by_component = labelled_cores.groupBy(
        "level_no", "community", F.coalesce("piece", "core").alias("piece")
    )
    components = stage(
        by_component.agg(
            F.sum("size").alias("piece_size"), F.sum("k").alias("piece_weight")
        )
    )
    size_aggs = F.count("*").alias("piece_count"), F.sum("piece_size").alias(
        "community_size"
    )
    disconnected_df = stage(
        components.groupBy("level_no", "community")
        .agg(*size_aggs)
        .filter("piece_count > 1")
    )
    return join_lookups(components, disconnected_df, spread_by="piece").select(
        *components.columns, "piece_count", "community_size"
    )


def _label_core_components(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each core's component (`piece`) at every level where it has an intra-community edge to another core."""
    endpoints_sql = "src_community, dst_community"
    labelled_edges = label_edges(
        edges, members.selectExpr("vertex_id", "core AS community")
    )
    core_edges = labelled_edges.selectExpr(
        f"least({endpoints_sql}) AS src", f"greatest({endpoints_sql}) AS dst", "inside"
    ).distinct()
    edges_by_level = core_edges.selectExpr(
        "src", "dst", "posexplode(inside) AS (level_no, is_inside)"
    ).filter("is_inside")
    id_exprs = (
        f"struct(level_no, {endpoint} AS core) AS {endpoint}"
        for endpoint in ("src", "dst")
    )
    return connected_components(edges_by_level.selectExpr(*id_exprs)).selectExpr(
        "vertex_id.*", "component.core AS piece"
    )


def _merge_with_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "*",
        f"IF(xxhash64(src, '{seed}') < xxhash64(dst, '{seed}'), src, dst) AS lower_end",
    )
    min_hash_vertex = F.expr(
        f"min_by(lower_end, xxhash64(lower_end, '{seed}')) AS community"
    )
    return explode_endpoints(candidates).groupBy("vertex_id").agg(min_hash_vertex)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoints_sql = "src_community, dst_community"
    pairs = label_edges(edges, labels).selectExpr(
        f"least({endpoints_sql}) AS src", f"greatest({endpoints_sql}) AS dst"
    )
    return pairs.filter("src <> dst").distinct()
