"""Reference graph algorithms on Python dictionaries, written for clarity. Edges are (src, dst, weight)."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction

import pytest

QUALITY_MARGIN = 0.1


@dataclass
class DirectedLevel:
    """One level of directed community detection, run cycle by cycle with exact fractions."""

    edges: Counter
    internal: dict
    moves: list = field(default_factory=list)

    @classmethod
    def of(cls, edges):
        merged = Counter()
        for src, dst, weight in edges:
            merged[src, dst] += weight
        return cls(merged, {vertex: 0 for pair in merged for vertex in pair})

    def __post_init__(self):
        self.k, self.sigma, self.targets = (
            dict(self.internal),
            dict(self.internal),
            defaultdict(dict),
        )
        for (src, dst), weight in self.edges.items():
            self.k[src] += weight
            self.k[dst] += weight
            self.sigma[dst] += weight
            self.targets[src][dst] = weight
        self.total = sum(self.k.values())
        self.community = {vertex: vertex for vertex in self.k}

    def gain(self, vertex, community, sigma, weight):
        if community == self.community[vertex]:
            weight = weight + self.internal[vertex]
            sigma = sigma - self.k[vertex]
            if sigma == 0:
                return 0
        return weight - Fraction(self.k[vertex] * sigma, self.total)

    def cycle(self, upward):
        moved = {}
        for vertex, targets in self.targets.items():
            candidates = Counter()
            for target, weight in targets.items():
                candidates[self.community[target], self.sigma[target]] += weight
            gain, best = max(
                (self.gain(vertex, *key, weight), key[0])
                for key, weight in candidates.items()
            )
            if (
                gain > 0
                and best != self.community[vertex]
                and (best > self.community[vertex]) == upward
            ):
                moved[vertex] = best
        self.community |= moved
        totals = Counter()
        for vertex in self.targets:
            totals[self.community[vertex]] += self.k[vertex]
        self.sigma |= {
            vertex: totals[self.community[vertex]] for vertex in self.targets
        }
        return moved

    def run(self, min_progress, progress_counter):
        stalled_passes = previous_move_count = 0
        while True:
            move_count = len(self.cycle(upward=False)) + len(self.cycle(upward=True))
            self.moves.append(move_count)
            stalled_passes += move_count >= previous_move_count - min_progress
            previous_move_count = move_count
            if stalled_passes > progress_counter or move_count == 0:
                return self

    def q(self):
        q = 0
        for vertex, targets in self.targets.items():
            intra_weight = sum(
                w
                for target, w in targets.items()
                if self.community[target] == self.community[vertex]
            )
            expected = self.sigma[vertex] * self.k[vertex] / self.total**2
            q += max(0, (intra_weight + self.internal[vertex]) / self.total - expected)
        return q

    def compressed(self):
        edges = Counter()
        internal = dict.fromkeys(self.community.values(), 0)
        for vertex, weight in self.internal.items():
            internal[self.community[vertex]] += weight
        for (src, dst), weight in self.edges.items():
            low, high = sorted((self.community[src], self.community[dst]))
            if low == high:
                internal[low] += 2 * weight
            else:
                edges[low, high] += weight
        return DirectedLevel(edges, internal)

    def state(self):
        return [
            (
                vertex,
                self.community[vertex],
                self.sigma[vertex],
                internal,
                self.k[vertex] - internal,
            )
            for vertex, internal in self.internal.items()
        ]


def compute_directed_levels(edges, min_progress=2000, progress_counter=2):
    levels = [DirectedLevel.of(edges).run(min_progress, progress_counter)]
    previous_q = -1
    while len(levels[-1].moves) > 2 and levels[-1].q() > previous_q + 0.001:
        previous_q = levels[-1].q()
        levels.append(levels[-1].compressed().run(min_progress, progress_counter))
    return levels


def get_community_paths(levels):
    paths = {vertex: [community] for vertex, community in levels[0].community.items()}
    for level in levels[1:]:
        for path in paths.values():
            path.append(level.community[path[-1]])
    return paths


def build_adjacency(edges):
    """Build an undirected weighted adjacency map, counting self-loops twice."""
    neighbours = defaultdict(Counter)
    for src, dst, weight in edges:
        neighbours[src][dst] += weight
        neighbours[dst][src] += weight
    return neighbours


def components(edges):
    """Map each vertex to the smallest vertex ID in its connected component."""
    neighbours, labels = build_adjacency(edges), {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = root
                stack.extend(neighbours[vertex])
    return labels


def modularity(edges, community):
    intra_weight, degrees = 0, Counter()
    for src, dst, weight in edges:
        degrees[community[src]] += weight
        degrees[community[dst]] += weight
        intra_weight += 2 * weight * (community[src] == community[dst])
    total = degrees.total() or 1
    return intra_weight / total - sum(
        (degree / total) ** 2 for degree in degrees.values()
    )


def compute_sequential_modularity(edges):
    """Return the modularity reached by sequential Louvain, visiting vertices in ascending order."""
    neighbours = build_adjacency(edges)
    k = {vertex: neighbours[vertex].total() for vertex in sorted(neighbours)}
    community = {vertex: vertex for vertex in k}
    sigma = dict(k)
    total = sum(k.values())
    previous = None
    while community != previous:
        previous = dict(community)
        for vertex, degree in k.items():
            candidates = Counter({community[vertex]: 0})
            for neighbour, weight in neighbours[vertex].items():
                candidates[community[neighbour]] += weight * (neighbour != vertex)
            sigma[community[vertex]] -= degree
            gains = {
                label: weight * total - degree * sigma[label]
                for label, weight in candidates.items()
            }
            community[vertex] = max(gains, key=gains.get)
            sigma[community[vertex]] += degree
    if len(set(community.values())) == len(community):
        return modularity(edges, community)
    return compute_sequential_modularity(
        [(community[src], community[dst], weight) for src, dst, weight in edges]
    )


def assert_locally_optimal(edges, community):
    """Assert that no vertex can increase modularity by joining a neighbour's community or leaving its own."""
    neighbours = build_adjacency(edges)
    sigma = Counter()
    for vertex, weights in neighbours.items():
        sigma[community[vertex]] += weights.total()
    total = sigma.total()
    for vertex, weights in neighbours.items():
        k, current_label, candidates = weights.total(), community[vertex], Counter()
        for neighbour, weight in weights.items():
            candidates[community[neighbour]] += weight * (neighbour != vertex)
        current_gain = candidates.pop(current_label, 0) * total - k * (
            sigma[current_label] - k
        )
        assert current_gain >= max(
            [0, *(w * total - k * sigma[label] for label, w in candidates.items())]
        )


def assert_valid_labels(edges, community):
    """Assert that the community labels are valid and meet the quality threshold.

    Communities must cover all vertices, be labelled by their smallest member and each lie within one connected
    component. The labelling must be locally optimal on both the original and the compressed graph, with modularity
    at most QUALITY_MARGIN below that of sequential Louvain.
    """
    component = components(edges)
    assert community.keys() == component.keys()
    for vertex, label in community.items():
        assert (
            label <= vertex
            and community[label] == label
            and component[label] == component[vertex]
        )
    assert_locally_optimal(edges, community)
    community_edges = [
        (community[src], community[dst], weight) for src, dst, weight in edges
    ]
    assert_locally_optimal(
        community_edges, {label: label for label in community.values()}
    )
    assert (
        modularity(edges, community)
        >= compute_sequential_modularity(edges) - QUALITY_MARGIN
    )


def assert_valid_community_rows(edges, rows):
    """Assert that (vertex, node weight, community, modularity) rows have valid labels and correct metrics."""
    community = {vertex: label for vertex, _, label, _ in rows}
    neighbours = build_adjacency(edges)
    assert len(rows) == len(community)
    assert_valid_labels(edges, community)
    expected_q = pytest.approx(modularity(edges, community), abs=1e-9)
    for vertex, node_weight, _, actual_q in rows:
        assert (node_weight, actual_q) == (neighbours[vertex].total(), expected_q)
