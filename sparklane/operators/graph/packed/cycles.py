"""Block-based implementation of the directed cycles in `louvain`."""

from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from sparklane.operators.graph.levels import Graph
from sparklane.operators.graph.packed.blocks import Block, Blocks
from sparklane.operators.graph.packed.ties import (
    Gains,
    added_ties,
    best_of_each,
    link_owners,
    reduced,
)
from sparklane.operators.sizing import create_loop_session


class PackedLevel:
    """Runs the passes of one Louvain level. Each iteration applies one cycle's moves and selects those of the next."""

    def __init__(self, graph: Graph, partitions: int | None = None):
        link_count = graph.edge_count + graph.vertex_count
        graph = graph.in_session(
            create_loop_session(graph.edges.sparkSession, link_count, partitions)
        )
        vertices = graph.vertices.selectExpr(
            *(
                "vertex_id",
                "internal_weight",
                "node_weight + internal_weight AS k",
                "out_weight > 0 AS sender",
            ),
            *(
                "IF(sender, k, 0) AS share",
                "in_weight + internal_weight AS first_sigma",
            ),
        )
        self._blocks = Blocks(
            vertices,
            graph.edges,
            link_count,
            "sender",
            "first_sigma",
            partitions=partitions,
        )
        self._total_weight = graph.total_weight
        self._has_started = False

    def run_pass(self) -> int:
        """Run a downward and an upward cycle, and return the number of moves."""
        down, up = (
            partial(_choose_moves, total_weight=self._total_weight, allowed=op)
            for op in (np.less, np.greater)
        )
        if self._has_started:
            move_counts = self._blocks.turn(itemgetter("wanted"), down)
        else:
            move_counts, self._has_started = (
                self._blocks.start(partial(down, is_first=True)),
                True,
            )
        return sum(move_counts + self._blocks.turn(itemgetter("wanted"), up))

    def finish(self) -> tuple[DataFrame, float, int]:
        """Return the state after the last pass, its clamped modularity and its community count."""
        metrics = self._blocks.turn(
            itemgetter("wanted"),
            partial(_compute_block_modularity, total_weight=self._total_weight),
        )
        return self._blocks.labels("sigma_tot"), *map(sum, zip(*metrics))

    def close(self) -> None:
        """Release the resources held for the passes."""
        self._blocks.close()


def _choose_moves(
    block: Block, total_weight: int, allowed: np.ufunc, is_first: bool = False
) -> Block:
    current = block["community"]
    totals = block["seen_total"]
    initial_sigmas = block["seen_first_sigma"]
    sigmas = (
        initial_sigmas
        if is_first
        else np.where(block["seen_sender"], totals, initial_sigmas)
    )
    # A community has at most one sink, and so at most one `sigma_tot` value besides that of its senders.
    keys = 2 * block["seen_community"] + (sigmas != totals)
    owners = link_owners(block["lengths"])
    links, weight = added_ties(owners, keys[block["slots"]], block["weights"])
    owner, slot = owners[links], block["slots"][links]
    community = block["seen_community"][slot]
    sigma = sigmas[slot]
    k = block["k"][owner]
    is_current = community == current[owner]
    gains = Gains.of(
        weight + is_current * block["internal_weight"][owner],
        total_weight,
        sigma - is_current * k,
        k,
    )
    candidates = np.flatnonzero(
        (gains.signs() > 0) & (weight != 0) & ~(is_current & (sigma == k))
    )
    best = candidates[
        best_of_each(*(column[candidates] for column in (owner, *gains, community)))
    ]
    accepted = best[allowed(community[best], current[owner[best]])]
    target = current.copy()
    target[owner[accepted]] = community[accepted]
    return {"wanted": target, "figures": len(accepted)}


def _compute_block_modularity(block: Block, total_weight: int) -> Block:
    owners = link_owners(block["lengths"])
    total = float(total_weight)
    sigma = np.where(
        block["sender"], block["seen_total"][block["own"]], block["first_sigma"]
    )
    is_internal = block["seen_community"][block["slots"]] == block["community"][owners]
    weight = block["internal_weight"] + reduced(
        np.add, owners[is_internal], block["weights"][is_internal], len(sigma)
    )
    terms = np.maximum(
        weight / total - sigma.astype(float) * block["k"] / total**2, 0
    )[block["sender"]]
    return {
        "sigma_tot": sigma,
        "figures": (float(terms.sum()), int(np.count_nonzero(block["size"]))),
    }
