"""Graph coarsening: each vertex of a level represents a community of the level below."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.operators.graph.edges import explode_endpoints, merge_directions
from sparklane.operators.sizing import will_broadcast
from sparklane.operators.skew import join_lookups
from sparklane.session import in_session
from sparklane.storage.workspace import store_with_metrics, stage


def compute_vertex_weights(edges: DataFrame, fold_loops: bool) -> DataFrame:
    """Compute each vertex's `in_weight`, `out_weight`, `node_weight` (their sum), `out_edges` and `internal_weight`.

    A self-loop counts towards both in-weight and out-weight or, with `fold_loops`, twice as internal weight instead.
    """
    endpoints = explode_endpoints(edges).withColumn(
        "folded", F.lit(fold_loops) & (F.col("src") == F.col("dst"))
    )
    return endpoints.groupBy("vertex_id").agg(
        F.expr("sum(IF(NOT outgoing AND NOT folded, weight, 0)) AS in_weight"),
        F.expr("sum(IF(outgoing AND NOT folded, weight, 0)) AS out_weight"),
        F.expr("sum(IF(folded, 0, weight)) AS node_weight"),
        F.expr("sum(IF(folded, weight, 0)) AS internal_weight"),
        F.expr("count_if(outgoing AND NOT folded) AS out_edges"),
    )


def label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to both endpoints, adding `src_community` and `dst_community`."""
    endpoint_labels = (
        labels.selectExpr(
            f"vertex_id AS {endpoint}", f"community AS {endpoint}_community"
        )
        for endpoint in ("src", "dst")
    )
    return join_lookups(edges, *endpoint_labels, spread_by=F.struct("src", "dst"))


def to_community_edges(labelled_edges: DataFrame) -> DataFrame:
    """Convert `label_edges` output to edges between communities, without merging duplicates."""
    return labelled_edges.selectExpr(
        "src_community AS src", "dst_community AS dst", "weight"
    )


@dataclass(frozen=True)
class Graph:
    """Materialised `edges` and weighted `vertices`, with the statistics used to plan community detection.

    `modularity` is the standard modularity with every vertex in a singleton community. For a compressed graph, this
    equals the modularity of the communities that were compressed.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int
    total_weight: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame, fold_loops: bool = False) -> Self:
        """Build a graph from merged, materialised edges by computing its vertex weights."""
        vertices, metrics = stage_vertices(
            compute_vertex_weights(edges, fold_loops), edge_count="sum(out_edges)"
        )
        graph_edges = edges.filter("src <> dst") if fold_loops else edges
        return cls(vertices, graph_edges.select("src", "dst", "weight"), **metrics)

    @classmethod
    def undirected(cls, edges: DataFrame) -> Self:
        """Build an undirected graph, merging both edge directions and counting self-loops as internal weight."""
        return cls.of(stage(merge_directions(edges)), fold_loops=True)

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy of this graph bound to the given Spark session."""
        return replace(
            self,
            vertices=in_session(spark, self.vertices),
            edges=in_session(spark, self.edges),
        )


def gain_type(total_weight: int) -> str:
    """Return the SQL type for exact integer arithmetic on gains scaled by the total weight M (at most 2 * M^2)."""
    return "bigint" if 2 * total_weight**2 < 2**63 else "decimal(19,0)"


def stage_vertices(vertices: DataFrame, **extra_metrics: str) -> tuple[DataFrame, dict]:
    """Stage weighted vertices, collecting `vertex_count`, `total_weight` and `modularity` in the same pass."""
    weight_sql = "(node_weight + internal_weight)"
    metric_exprs = {
        "vertex_count": "count(*)",
        "total_weight": f"sum{weight_sql}",
        "modularity": f"sum(internal_weight) / sum{weight_sql} - sum(pow({weight_sql}, 2)) / pow(sum{weight_sql}, 2)",
        **extra_metrics,
    }
    staged_df, metrics = store_with_metrics(
        stage,
        vertices,
        **{name: F.zeroifnull(F.expr(sql)) for name, sql in metric_exprs.items()},
    )
    return staged_df, vars(metrics)


def compress(edges: DataFrame, vertices: DataFrame) -> Graph:
    """Contract each `community` into a single vertex, preserving its members' `internal_weight`."""
    self_loops = vertices.filter("internal_weight > 0").selectExpr(
        "community", "community", "internal_weight DIV 2"
    )
    return Graph.undirected(
        to_community_edges(label_edges(edges, vertices)).union(self_loops)
    )


def build_community_paths(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the first level's labels with their `community_path` across all levels and their final `community`.

    A path ends when the next level has no label for its community. Levels too large to broadcast are joined to each
    other first, so that each is shuffled only once. The result is staged.
    """
    paths, *upper_levels = (
        labels.withColumn("community_path", F.array("community")) for labels in levels
    )
    if len(upper_levels) > 1 and not will_broadcast(upper_levels[0]):
        upper_levels = [build_community_paths(levels[1:])]
    keep_cols = levels[0].drop("community").columns
    for labels in upper_levels:
        parent_labels = labels.selectExpr(
            "vertex_id AS community",
            "community AS last",
            "community_path AS onward_path",
        )
        paths = join_lookups(
            paths, parent_labels, spread_by="vertex_id", how="left"
        ).selectExpr(
            *keep_cols,
            "coalesce(last, community) AS community",
            "concat(community_path, coalesce(onward_path, array())) AS community_path",
        )
    return stage(paths)
