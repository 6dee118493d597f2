"""Ad markets: communities of advertisers and the keywords they buy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.graph.edges import explode_endpoints
from sparklane.operators.graph.undirected import EdgeNetwork, find_communities
from sparklane.storage.workspace import stage


def detect_keyword_markets(valid_df: DataFrame) -> DataFrame:
    """Return the `market`, impressions (`node_weight`) and clicks of each advertiser and keyword in valid log rows."""
    pair_stats = valid_df.groupBy("advertiser_id", "keyword_id").agg(
        F.sum("impression").alias("weight"), F.sum("click").alias("clicked")
    )
    endpoint_kinds = {"src": "advertiser", "dst": "keyword"}
    id_exprs = (
        f"struct('{kind}' AS kind, {kind}_id AS member_id) AS {endpoint}"
        for endpoint, kind in endpoint_kinds.items()
    )
    edges = stage(pair_stats.selectExpr(*id_exprs, "weight", "clicked"))
    clicks = (
        explode_endpoints(edges)
        .groupBy("vertex_id")
        .agg(F.sum("clicked").alias("clicked"))
    )
    members = find_communities(EdgeNetwork.of(edges)).table().join(clicks, "vertex_id")
    market = F.concat_ws(":", "community.kind", "community.member_id").alias("market")
    return members.select("vertex_id.*", "node_weight", "clicked", market, "modularity")
