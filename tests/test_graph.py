"""Tests for graph loading, metrics and streaming."""

from collections import Counter

import pytest

from sparklane.jobs.graph import load_edges
from sparklane.operators.graph.components import connected_components
from sparklane.operators.graph.edges import EdgeFormat
from sparklane.plans import graph as plans
from sparklane.plans import graph_sql as sql
from sparklane.plans.communities import initial_state
from sparklane.sources.text_files import read_numbered_lines
from tests.support.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.support.edge_lists import EDGE_CASE_ADDRESS_LINES, EDGE_CASE_LINES
from tests.support.graphs import components
from tests.support.tables import make_dataframe, number_lines, write_tables


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    tables = {
        "edge_lines": number_lines(EDGE_CASE_LINES),
        "ip_edge_lines": number_lines(EDGE_CASE_ADDRESS_LINES),
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


EXACT_QUERIES = {
    plans.loaded_edges: sql.MERGED_EDGES,
    plans.loaded_address_edges: sql.MERGED_ADDRESS_EDGES,
    plans.summary: sql.SUMMARY,
    plans.subnet_modularity: sql.SUBNET_MODULARITY,
    plans.compressed_subnets: sql.COMPRESSED_SUBNETS,
    plans.streamed_degrees: sql.DEGREES,
    initial_state: sql.INITIAL_STATE,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXACT_QUERIES[query])


def expected_components(edges):
    component = components(edges)
    sizes = Counter(component.values())
    return [(vertex, label, sizes[label]) for vertex, label in component.items()]


def test_connected_components_match_depth_first_search(spark, data_dir):
    edges = [row[:3] for row in fetch_sql_rows(data_dir, sql.MERGED_EDGES)]
    assert_rows(plans.connected_components(spark, data_dir), expected_components(edges))


def test_connected_components_on_long_chain_and_hub(spark, no_broadcast):
    edges = [(vertex + 1, vertex, 1) for vertex in range(300)] + [
        (-leaf, -1, 1) for leaf in range(2, 300)
    ]
    actual = connected_components(
        make_dataframe(spark, edges, "src bigint, dst bigint, weight bigint")
    )
    assert_rows(actual, expected_components(edges))


def test_load_edges_uses_custom_delimiter_and_records_rejected_line_numbers(
    spark, tmp_path
):
    (tmp_path / "edges.txt").write_text("1||2\n1|| 2 ||5||||\nx||2\n1 2\n")
    lines = read_numbered_lines(spark, str(tmp_path / "edges.txt"))
    edges = load_edges(lines, str(tmp_path), EdgeFormat(delimiter="||"), partitions=2)
    assert_rows(edges, [(0, 0, 1, 1), (1, 2, 6, 2)])
    assert_rows(spark.read.parquet(str(tmp_path / "rejects")), [(3, "x||2")])
    assert_rows(
        load_edges(lines, str(tmp_path), EdgeFormat(delimiter="||", strict=True)),
        [(1, 2, 6, 2)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")), [(3, "x||2"), (4, "1 2")]
    )


@pytest.mark.parametrize("partitions", [2, 7])
def test_load_edges_writes_requested_partition_count(spark, tmp_path, partitions):
    lines = spark.range(200).selectExpr("id AS line_no", "concat(id, ' 0') AS line")
    assert (
        len(load_edges(lines, str(tmp_path), partitions=partitions).inputFiles())
        == partitions
    )


def test_input_directory_named_like_output_table_is_not_overwritten(spark, tmp_path):
    (tmp_path / "edges").mkdir()
    (tmp_path / "edges/1.txt").write_text("1 2\n")
    with pytest.raises(FileExistsError):
        load_edges(read_numbered_lines(spark, str(tmp_path / "edges")), str(tmp_path))
    assert (tmp_path / "edges/1.txt").exists()
