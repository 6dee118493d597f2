"""Community quality metrics. These functions take the output of `label_edges`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.graph.edges import explode_endpoints
from sparklane.operators.graph.neighbourhood import with_community_total
from sparklane.storage.workspace import store_with_metrics, stage


def compute_modularity_terms(labelled_edges: DataFrame) -> DataFrame:
    """Compute each community's size, weights and contribution to the standard and the clamped modularity.

    Clamped modularity is the metric reported by directed community detection: it considers only out-edges and
    clamps each vertex's contribution to a minimum of 0.
    """
    weights = (
        _explode_labelled_endpoints(labelled_edges)
        .groupBy("vertex_id", "community")
        .agg(
            F.expr("sum(weight) AS k"),
            F.expr("bool_or(outgoing) AS sender"),
            F.expr("sum(IF(outgoing AND other = community, weight, 0)) AS sent_inside"),
        )
    )
    vertices, metrics = store_with_metrics(
        stage, weights, vertex_count=F.count("*"), total=F.zeroifnull(F.sum("k"))
    )
    total = F.lit(float(metrics.total))
    with_sigma = with_community_total(
        vertices, "sender_sigma", F.expr("IF(sender, k, 0)"), metrics.vertex_count
    )
    term = F.col("sent_inside") / total - (F.col("sender_sigma") / total) * (
        F.col("k") / total
    )
    return with_sigma.groupBy("community").agg(
        F.count("*").alias("members"),
        F.sum("k").alias("degree_sum"),
        F.sum("sent_inside").alias("inside_weight"),
        (2 * F.sum("sent_inside") / total - (F.sum("k") / total) ** 2).alias(
            "standard_term"
        ),
        F.sum(F.greatest(term, F.lit(0.0))).alias("clamped_term"),
    )


def build_community_profiles(labelled_edges: DataFrame, total_weight: int) -> DataFrame:
    """Compute each community's size, internal and cut weight, neighbour count, conductance and best-connected member."""
    groupings = [["community", "vertex_id"], ["community", "other"]]
    weights = (
        _explode_labelled_endpoints(labelled_edges)
        .groupingSets(groupings, "community", "vertex_id", "other")
        .sum("weight")
    )
    profiles = (
        weights.withColumnRenamed("sum(weight)", "weight")
        .groupBy("community")
        .agg(
            F.expr("count(vertex_id) AS members"),
            F.expr("sum(IF(other = community, weight, 0)) DIV 2 AS inside_weight"),
            F.expr("sum(IF(other <> community, weight, 0)) AS cut_weight"),
            F.expr("count_if(other <> community) AS neighbour_count"),
            F.expr(
                "min_by(vertex_id, struct(-weight, vertex_id)) FILTER (WHERE other IS NULL) AS leader_id"
            ),
        )
    )
    volume = 2 * F.col("inside_weight") + F.col("cut_weight")
    conductance = F.try_divide(
        "cut_weight", F.least(volume, total_weight - volume)
    ).alias("conductance")
    return profiles.select(
        *profiles.drop("leader_id").columns, conductance, "leader_id"
    )


def find_bridge_vertices(labelled_edges: DataFrame) -> DataFrame:
    """Return vertices with inter-community edges, with their internal and external weight and top external community."""
    endpoints = _explode_labelled_endpoints(labelled_edges.filter("src <> dst"))
    weights = endpoints.groupBy("vertex_id", "community", "other").agg(
        F.sum("weight").alias("weight")
    )
    vertices = weights.groupBy("vertex_id", "community").agg(
        F.expr("sum(IF(other = community, weight, 0)) AS own_weight"),
        F.expr("sum(IF(other <> community, weight, 0)) AS outside_weight"),
        F.expr("count_if(other <> community) AS other_communities"),
        F.expr(
            "max_by(other, struct(weight, other)) FILTER (WHERE other <> community) AS top_community"
        ),
        F.expr("max(weight) FILTER (WHERE other <> community) AS top_weight"),
    )
    return vertices.filter("other_communities > 0")


def _explode_labelled_endpoints(labelled_edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, with its `community` and that of the `other` endpoint."""
    return explode_endpoints(labelled_edges).selectExpr(
        "vertex_id",
        "outgoing",
        "weight",
        "IF(outgoing, src_community, dst_community) AS community",
        "IF(outgoing, dst_community, src_community) AS other",
    )
