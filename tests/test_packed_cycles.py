"""Tests for directed Louvain passes on a packed graph, checked against a reference implementation."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from sparklane.operators.graph import louvain
from sparklane.operators.graph.levels import Graph
from sparklane.operators.graph.louvain import StopRule, run_local_phase
from sparklane.operators.graph.packed.cycles import PackedLevel
from sparklane.storage.workspace import stage
from tests.support.compare import assert_rows
from tests.support.edge_lists import make_clustered_edges
from tests.support.graphs import DirectedLevel
from tests.support.plans import record_checkpoints
from tests.support.tables import make_dataframe

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def assert_matches_reference(spark, edges, partitions):
    reference = DirectedLevel.of(edges)
    graph = Graph.of(
        stage(
            make_dataframe(
                spark,
                [(*pair, weight) for pair, weight in reference.edges.items()],
                EDGE_SCHEMA,
            )
        )
    )
    labelling = run_local_phase(graph, StopRule(), partitions)
    reference.run(2000, 2)
    assert_rows(labelling.vertices, reference.state())
    assert (labelling.moves, labelling.q) == (
        reference.moves,
        pytest.approx(reference.q()),
    )
    assert labelling.community_count == len(set(reference.community.values()))


def test_large_graph_with_hub_and_large_weights_avoids_per_cycle_joins(
    spark, no_broadcast, monkeypatch
):
    join_checkpoints = record_checkpoints(monkeypatch, louvain)
    edges = [
        (src, dst, weight * 10**11 + 1)
        for src, dst, weight in make_clustered_edges(16_000, 100, 40, hub=7)
    ]
    assert_matches_reference(spark, edges, partitions=3)
    assert not join_checkpoints


def test_pass_shuffles_no_data_for_converged_vertices(spark, monkeypatch):
    edges_df = stage(
        spark.range(20_000).selectExpr("id AS src", "id ^ 1 AS dst", "1L AS weight")
    )
    level = PackedLevel(Graph.of(edges_df), partitions=3)
    assert level.run_pass() == 10_000
    shuffled = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: shuffled.append(rdd.collect())
        or original_partition_by(rdd, *args),
    )
    assert level.run_pass() == 0
    assert shuffled and len(pickle.dumps(shuffled)) < 100
    level.close()
