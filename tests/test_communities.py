"""Tests for undirected community detection, using sequential Louvain as the baseline."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from sparklane.plans import clicks_sql, graph_sql, listing_sql, weblog_sql
from sparklane.plans import communities as plans
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.edge_lists import EDGE_CASE_LINES, format_edge_lines
from tests.support.graphs import (
    assert_valid_community_rows,
    assert_valid_labels,
    modularity,
)
from tests.support.tables import number_lines, write_tables

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"

GRAPH_TOPOLOGIES = {
    "one self-loop": [(1, 1, 3)],
    "separate pairs": [(0, 1, 1), (2, 3, 1), (4, 5, 1)],
    "star": [(0, leaf, 1) for leaf in range(1, 40)],
    "chain": [(vertex, vertex + 1, 1) for vertex in range(120)],
    "two dense halves": [
        (a, b, 3 if a % 2 == b % 2 else 1) for a, b in combinations(range(150), 2)
    ],
}

# Small graphs where poor initial moves lead to much lower modularity than sequential Louvain.
ADVERSARIAL_GRAPHS = [
    [(1, 4), (1, 5), (3, 6), (3, 7), (3, 8), (4, 7), (5, 6), (5, 7), (6, 9), (8, 9)],
    [(1, 2), (1, 4), (1, 6), (2, 3), (2, 6), (3, 4), (3, 5), (5, 6)] * 10,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), edge_lines=number_lines(EDGE_CASE_LINES[::-1])
    )


@pytest.fixture(params=["sample_dir", "empty_dir"])
def full_or_empty_dir(request):
    return request.getfixturevalue(request.param)


def query_edges(data_dir, condition="true"):
    window_columns = (
        "row_number() OVER (ORDER BY line_no) AS place, count(*) OVER () AS n"
    )
    lines_sql = f"(SELECT *, {window_columns} FROM ({graph_sql.PARSED_LINES}))"
    return fetch_sql_rows(
        data_dir,
        f"SELECT src, dst, weight FROM {lines_sql} WHERE NOT rejected AND {condition}",
    )


def build_cooccurrence_edges(memberships):
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    return [
        (*pair, 1) for members in groups.values() for pair in combinations(members, 2)
    ]


def test_undirected_communities(spark, data_dir):
    assert_valid_community_rows(
        query_edges(data_dir),
        collect_sorted_rows(plans.undirected_communities(spark, data_dir)),
    )


@pytest.mark.parametrize("pairs", ADVERSARIAL_GRAPHS)
def test_adversarial_graphs_with_cold_and_warm_start(spark, tmp_path, pairs):
    edges = [(*pair, 1) for pair in pairs]
    data_dir = write_tables(tmp_path, edge_lines=number_lines(format_edge_lines(edges)))
    assert_valid_community_rows(
        edges, collect_sorted_rows(plans.undirected_communities(spark, data_dir))
    )
    assert_valid_labels(
        edges,
        dict(
            collect_sorted_rows(
                plans.updated_communities(spark, data_dir), "vertex_id", "community"
            )
        ),
    )


def test_updated_communities(spark, data_dir):
    old_edges = query_edges(data_dir, "place <= n * 9 // 10")
    edges = query_edges(data_dir)
    rows = collect_sorted_rows(plans.updated_communities(spark, data_dir))
    old_labels = {vertex: label for vertex, is_new, label, *_ in rows if not is_new}
    new_labels = {vertex: label for vertex, _, _, label, *_ in rows}
    assert_valid_labels(old_edges, old_labels)
    assert_valid_labels(edges, new_labels)
    expected = [
        modularity(edges, {v: old_labels.get(v, v) for v in new_labels}),
        modularity(edges, new_labels),
    ]
    for _, is_new, old_community, _, *modularities in rows:
        assert is_new == (old_community is None)
        assert (
            modularities == pytest.approx(expected, abs=1e-9)
            and modularities[0] <= modularities[1]
        )


def test_page_communities(spark, full_or_empty_dir):
    edges = fetch_sql_rows(full_or_empty_dir, weblog_sql.PAGE_TRANSITIONS)
    assert_valid_community_rows(
        edges, collect_sorted_rows(plans.page_communities(spark, full_or_empty_dir))
    )


def test_store_communities(spark, full_or_empty_dir):
    edges = build_cooccurrence_edges(
        fetch_sql_rows(full_or_empty_dir, listing_sql.STORE_APPEARANCES)
    )
    assert_valid_community_rows(
        edges, collect_sorted_rows(plans.store_communities(spark, full_or_empty_dir))
    )


def test_keyword_markets(spark, full_or_empty_dir):
    edges, clicks_by_vertex = [], Counter()
    for advertiser, keyword, impressions, clicks in fetch_sql_rows(
        full_or_empty_dir, clicks_sql.KEYWORD_PURCHASES
    ):
        edges.append((("advertiser", advertiser), ("keyword", keyword), impressions))
        clicks_by_vertex.update(dict.fromkeys(edges[-1][:2], clicks))
    community_rows = []
    for kind, member, node_weight, clicks, market, q in collect_sorted_rows(
        plans.keyword_markets(spark, full_or_empty_dir)
    ):
        market_kind, market_id = market.split(":")
        assert clicks == clicks_by_vertex[kind, member]
        community_rows.append(
            ((kind, member), node_weight, (market_kind, int(market_id)), q)
        )
    assert_valid_community_rows(edges, community_rows)
