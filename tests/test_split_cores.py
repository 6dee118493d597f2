"""Tests for the number of edges processed when finding disconnected communities."""

from sparklane.operators.graph import components
from tests.support.compare import collect_sorted_rows


def test_intra_community_edges_are_not_duplicated_per_level(spark, monkeypatch):
    # Three 10-vertex cliques, with the first two connected. All share one community from the second level on.
    pairs_df = spark.range(900).selectExpr(
        "id DIV 30 AS src", "id % 30 AS dst", "1L AS weight"
    )
    edges_df = pairs_df.filter(
        "src < dst AND (src DIV 10 = dst DIV 10 OR (src < 10 AND dst = src + 10))"
    )
    paths_df = spark.range(30).selectExpr(
        "id AS vertex_id", "array(id DIV 10, 7L, 7L) AS community_path"
    )
    edge_counts = []
    original_fn = components.connected_components
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda df: edge_counts.append(df.count()) or original_fn(df),
    )
    expected_components = [(0, 20, 200), (20, 10, 90)]
    expected = [
        (level_no, 7, *component, 2, 30)
        for level_no in (1, 2)
        for component in expected_components
    ]
    assert (
        collect_sorted_rows(
            components.find_disconnected_communities(edges_df, paths_df)
        )
        == expected
    )
    assert sum(edge_counts) <= edges_df.count()
