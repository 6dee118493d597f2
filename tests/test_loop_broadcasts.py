"""Tests for broadcast join thresholds in iterative algorithms."""

from sparklane.operators.graph.levels import label_edges
from sparklane.operators.sizing import create_loop_session, will_broadcast
from sparklane.session import in_session
from sparklane.storage.workspace import stage
from tests.support.plans import get_physical_plan


def test_loop_session_broadcasts_only_small_label_tables(spark):
    edges = stage(
        spark.range(200_000).selectExpr(
            "xxhash64(id) AS src", "xxhash64(id + 1) AS dst"
        )
    )
    loop_session = create_loop_session(spark, 200_000)
    for row_count, expect_broadcast in ((100, True), (200_000, False)):
        labels = stage(
            spark.range(row_count).selectExpr(
                "xxhash64(id) AS vertex_id", "id AS community"
            )
        )
        assert will_broadcast(labels)
        labelled_edges = label_edges(
            in_session(loop_session, edges), in_session(loop_session, labels)
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(labelled_edges)
        ) == expect_broadcast


def test_loop_session_preserves_stricter_broadcast_threshold(spark, no_broadcast):
    assert not will_broadcast(create_loop_session(spark, 1).range(1))
