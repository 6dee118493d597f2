"""Tests for directed community detection against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from sparklane.jobs.louvain import LevelStore, detect_communities
from sparklane.operators import sizing
from sparklane.operators.graph import louvain
from sparklane.operators.graph.levels import Graph
from sparklane.operators.graph.louvain import StopRule, run_local_phase
from sparklane.plans import communities as plans
from sparklane.plans import graph_sql as sql
from sparklane.sources.tables import SCHEMAS
from sparklane.storage.workspace import stage
from tests.support.compare import assert_rows, fetch_sql_rows
from tests.support.edge_lists import (
    EDGE_CASE_ADDRESS_LINES,
    EDGE_CASE_LINES,
    format_edge_lines,
    make_clustered_edges,
)
from tests.support.graphs import (
    DirectedLevel,
    get_community_paths,
    components,
    compute_directed_levels,
    modularity,
    build_adjacency,
)
from tests.support.plans import (
    get_physical_plan,
    record_checkpoints,
    count_shuffled_rows,
)
from tests.support.tables import make_dataframe, number_lines, write_tables

# Synthetic log lines: two spellings of a known host, one unknown host, and two invalid IPv4 addresses.
VISITS = [
    '10.0.0.1 "" "" "iPhone"',
    "10.0.0.1",
    "010.0.0.1",
    '8.8.8.8 "" "" "Desk"',
    '::1 "" "" "Android"',
    "",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        edge_lines=number_lines(EDGE_CASE_LINES),
        ip_edge_lines=number_lines(EDGE_CASE_ADDRESS_LINES),
        access_log=[(1, "file", 0, line) for line in VISITS],
    )


@pytest.fixture(params=["odd_dir", "empty_dir"])
def small_dir(request):
    return request.getfixturevalue(request.param)


def query_edges(data_dir, edges_sql=sql.MERGED_EDGES):
    return fetch_sql_rows(data_dir, f"SELECT src, dst, weight FROM ({edges_sql})")


def expected_final_communities(edges):
    return {
        vertex: path[-1]
        for vertex, path in get_community_paths(compute_directed_levels(edges)).items()
    }


def collect_level_states(levels):
    return [
        (level_no, *row)
        for level_no, level in enumerate(levels)
        for row in level.state()
    ]


def format_ipv4(address):
    return ".".join(map(str, address.to_bytes(4)))


def test_first_pass(spark, data_dir):
    level = DirectedLevel.of(query_edges(data_dir))
    expected = []
    for cycle_no in (1, 2):
        moved = level.cycle(upward=cycle_no == 2)
        expected += [(cycle_no, *row[:3], row[0] in moved) for row in level.state()]
    assert_rows(plans.first_pass(spark, data_dir), expected)


def test_local_phase(spark, data_dir):
    level = DirectedLevel.of(query_edges(data_dir)).run(
        min_progress=1, progress_counter=1
    )
    metrics = (len(level.moves), level.q())
    assert_rows(
        plans.local_phase(spark, data_dir), [row[:3] + metrics for row in level.state()]
    )


def test_levels(spark, data_dir):
    assert_rows(
        plans.levels(spark, data_dir),
        collect_level_states(compute_directed_levels(query_edges(data_dir))),
    )


def test_modularity_trace(spark, small_dir):
    levels = compute_directed_levels(query_edges(small_dir))
    expected = []
    for level_no, level in enumerate(levels):
        sizes = (
            len(level.k),
            len(level.edges),
            len(set(level.community.values())),
            level.total,
        )
        if level.k:
            expected.append(
                (level_no, len(level.moves), level.q(), *sizes, level is not levels[-1])
            )
    assert_rows(plans.modularity_trace(spark, small_dir), expected)


def test_membership(spark, small_dir):
    paths = get_community_paths(compute_directed_levels(query_edges(small_dir)))
    sizes = Counter(path[-1] for path in paths.values())
    expected = [
        (vertex, path, path[-1], sizes[path[-1]]) for vertex, path in paths.items()
    ]
    assert_rows(plans.membership(spark, small_dir), expected)


def test_community_profiles(spark, small_dir):
    edges = query_edges(small_dir)
    community = expected_final_communities(edges)
    neighbours = build_adjacency(edges)
    community_adjacency = build_adjacency(
        (community[src], community[dst], weight) for src, dst, weight in edges
    )
    total = sum(weights.total() for weights in community_adjacency.values())
    expected = []
    for label, weights in community_adjacency.items():
        members = [vertex for vertex in sorted(community) if community[vertex] == label]
        cut = weights.total() - weights[label]
        min_volume = min(weights.total(), total - weights.total())
        conductance = cut / min_volume if min_volume else None
        hub = max(members, key=lambda vertex: neighbours[vertex].total())
        expected.append(
            (
                label,
                len(members),
                weights[label] // 2,
                cut,
                len(weights.keys() - {label}),
                conductance,
                hub,
            )
        )
    assert_rows(plans.community_profiles(spark, small_dir), expected)


def test_bridge_vertices(spark, small_dir):
    edges = query_edges(small_dir)
    community = expected_final_communities(edges)
    expected = []
    for vertex, neighbours in build_adjacency(
        edge for edge in edges if edge[0] != edge[1]
    ).items():
        weights = defaultdict(int)
        for neighbour, weight in neighbours.items():
            weights[community[neighbour]] += weight
        intra_weight = weights.pop(community[vertex], 0)
        if weights:
            top_weight, top_label = max(
                (weight, label) for label, weight in weights.items()
            )
            expected.append(
                (
                    vertex,
                    community[vertex],
                    intra_weight,
                    sum(weights.values()),
                    len(weights),
                    top_label,
                    top_weight,
                )
            )
    assert_rows(plans.bridge_vertices(spark, small_dir), expected)


def test_finds_disconnected_communities(spark, data_dir):
    edges, expected = query_edges(data_dir), []
    levels = compute_directed_levels(edges)
    neighbours = build_adjacency(edges)
    for level_no in range(len(levels)):
        community = {
            vertex: path[level_no]
            for vertex, path in get_community_paths(levels).items()
        }
        component = components(e for e in edges if community[e[0]] == community[e[1]])
        by_community = defaultdict(dict)
        for vertex, label in community.items():
            by_community[label].setdefault(component.get(vertex, vertex), []).append(
                neighbours[vertex].total()
            )
        for label, by_component in by_community.items():
            totals = len(by_component), sum(map(len, by_component.values()))
            expected += [
                (level_no, label, root, len(k), sum(k), *totals)
                for root, k in by_component.items()
                if len(by_component) > 1
            ]
    assert_rows(plans.split_communities(spark, data_dir), expected)


def test_final_report(spark, small_dir):
    edges = query_edges(small_dir)
    levels = compute_directed_levels(edges)
    paths = {
        vertex: [vertex, *path] for vertex, path in get_community_paths(levels).items()
    }
    labellings = [{vertex: path[i] for vertex, path in paths.items()} for i in (-1, -2)]
    report = [len(levels) - 1, levels[-1].q(), levels[-2].q() if levels[1:] else -1]
    report += [len(set(labels.values())) for labels in labellings] + [
        modularity(edges, labels) for labels in labellings
    ]
    assert_rows(plans.final_report(spark, small_dir), [report] if edges else [])


def test_host_communities(spark, small_dir):
    edges = query_edges(small_dir, sql.MERGED_ADDRESS_EDGES)
    community = expected_final_communities(edges)
    level_count = len(compute_directed_levels(edges))
    sizes = Counter(community.values())
    expected = [
        (host, format_ipv4(host), label, format_ipv4(label), sizes[label], level_count)
        for host, label in community.items()
    ]
    assert_rows(plans.host_communities(spark, small_dir), expected)


def test_views_by_host_community(spark, odd_dir):
    community = expected_final_communities(
        query_edges(odd_dir, sql.MERGED_ADDRESS_EDGES)
    )
    expected = [
        (format_ipv4(community[10 * 2**24 + 1]), 3, 2, 1),
        ("(unknown)", 1, 1, 0),
        ("(invalid)", 2, 2, 1),
    ]
    assert_rows(plans.views_by_host_community(spark, odd_dir), expected)


def test_matches_reference_with_salted_hubs_large_communities_and_huge_weights(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_GROUP_ROWS", 50)
    edges = [
        (src, dst, weight * 10**14 + 1)
        for src, dst, weight in make_clustered_edges(3000, 30, 40, hub=7)
    ]
    level = DirectedLevel.of(edges)
    edges_df = make_dataframe(
        spark,
        [(*pair, w) for pair, w in level.edges.items()],
        "src bigint, dst bigint, weight bigint",
    )
    checkpoint_plans = record_checkpoints(monkeypatch, louvain)
    labelling = run_local_phase(Graph.of(edges_df), StopRule(), partitions=6)
    assert sum(plan.count("Join ") for plan in checkpoint_plans) == 2 * len(
        labelling.moves
    )
    level.run(2000, 2)
    assert_rows(labelling.vertices, level.state())
    assert (labelling.moves, labelling.q) == (level.moves, pytest.approx(level.q()))


def test_cycle_shuffles_vertex_state_but_not_edges(spark, no_broadcast):
    graph = Graph.of(
        stage(
            spark.range(100 * 100).selectExpr(
                "id DIV 100 AS src", "id % 100 AS dst", "1L AS weight"
            )
        )
    )
    level = louvain._Level(graph, partitions=4)
    assert (
        sum(count_shuffled_rows(level.cycle(level.start, "<")))
        <= (4 + 1) * graph.vertex_count
    )


def test_vertex_state_is_not_broadcast_for_medium_graph(spark):
    chain = stage(
        spark.range(60_000).selectExpr("id AS src", "id + 1 AS dst", "1L AS weight")
    )
    level = louvain._Level(Graph.of(chain))
    assert "Broadcast" not in get_physical_plan(level.cycle(level.start, "<"))


def test_interrupted_run_resumes_after_last_saved_level_and_invokes_callbacks(
    spark, tmp_path
):
    edges = make_clustered_edges()
    lines = make_dataframe(
        spark, number_lines(format_edge_lines(edges)), SCHEMAS["edge_lines"]
    )
    expected = compute_directed_levels(edges)
    calls = []

    def check_and_interrupt(level, vertices, level_edges):
        assert_rows(vertices, expected[0].state())
        assert_rows(
            level_edges, [(*pair, weight) for pair, weight in expected[0].edges.items()]
        )
        raise InterruptedError(level.level_no)

    with pytest.raises(InterruptedError):
        detect_communities(lines, str(tmp_path), on_level=check_and_interrupt)
    assert LevelStore(spark, str(tmp_path)).trace().count() == 1
    with pytest.raises(ValueError, match="other settings"):
        detect_communities(lines, str(tmp_path), stop_rule=StopRule(1, 1))
    run = detect_communities(
        lines.limit(0),
        str(tmp_path),
        on_level=lambda level, *_: calls.append(level.level_no),
        on_finish=lambda level, vertices, level_edges, accepted_q: calls.append(
            accepted_q
        ),
    )
    assert calls == [*range(1, len(expected)), pytest.approx(expected[-2].q())]
    assert_rows(run.all_vertices(), collect_level_states(expected))


@pytest.mark.parametrize(
    ("moves", "is_met"),
    [([9], False), ([0], True), ([9, 7], False), ([9, 8], True), ([9, 5, 3, 4], True)],
)
def test_stop_rule_never_resets_stalled_pass_count(moves, is_met):
    assert StopRule(min_progress=1, progress_counter=1).is_met(moves) == is_met
