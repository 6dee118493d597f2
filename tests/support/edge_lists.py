"""Synthetic edge lists with intentionally malformed lines."""

import random

MAX_INT64 = 2**63 - 1


def make_clustered_edges(num_edges=240, groups=6, size=10, hub=None, seed=1):
    """Generate mostly intra-cluster edges. An optional hub is the source of 1/6 and the destination of 1/3 of them."""
    rng, edges = random.Random(seed), []
    for i in range(num_edges):
        src = rng.randrange(groups * size)
        dst = rng.randrange(groups * size)
        if rng.random() < 0.85:
            dst = src // size * size + dst % size
        if hub is not None and i % 3 == 0:
            dst = hub
        elif hub is not None and i % 6 == 1:
            src = hub
        edges.append((src, dst, rng.randint(1, 4)))
    return edges


def format_edge_lines(edges):
    return [f"{src} {dst} {weight}" for src, dst, weight in edges]


EDGE_CASE_LINES = [
    *format_edge_lines(make_clustered_edges(60, groups=4, size=5)),
    *(
        "1 2",
        "1 2",
        "2 1 3",
        "+1 02 +4",
        "1 2   ",
        "\t1 2\r",
        "1\x00 2",
        "7 7 2",
        "30 31",
        "31 32",
        "40 40",
    ),
    *(f"{MAX_INT64} {-MAX_INT64 - 1}", f"{MAX_INT64 + 1} 1", "-5 3"),
    *("", "   ", "1", "1\t2", "1 2 3 4", "# a comment line"),
    *(
        "1  2",
        " 1 2",
        "1 2 \t",
        "a b",
        "1 2 0",
        "1 2 -1",
        "1 2 1.5",
        "1.0 2",
        "1e1 2",
        "１ 2",
    ),
]

EDGE_CASE_ADDRESS_LINES = [
    *(
        f"240.0.{src // 5}.{src} 240.0.{dst // 5}.{dst} {w}"
        for src, dst, w in make_clustered_edges(50, groups=4, size=5)
    ),
    *(
        "10.0.0.1 10.0.1.9",
        "010.000.0.01 10.0.1.009 2",
        "255.255.255.255 9.0.0.1",
        "10.0.7.7 10.0.7.7",
        "10.0.0.1",
    ),
    *(
        "::1 10.0.0.1",
        "host.example 10.0.0.1",
        "10.0.0.1:80 10.0.0.2",
        "10.0.1 10.0.0.2",
        "1 2",
        "256.0.0.1 10.0.0.2",
    ),
    *(
        "10.0.0.0001 10.0.0.2",
        "10.0.0.+1 10.0.0.2",
        "10.0.0.1. 10.0.0.2",
        "10.0.0.1 10.0.0.2 0",
    ),
]
