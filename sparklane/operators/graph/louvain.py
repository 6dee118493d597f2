"""One level of Louvain community detection on a directed graph (based on Blondel et al., 2008).

Only senders (vertices with out-edges) move. Each cycle updates them synchronously, using only their out-edges.
To prevent neighbours from oscillating, a pass has two cycles: the first allows only moves to a lower community id,
the second only to a higher one. Gains are compared as integers, so the result is deterministic on any cluster.

A vertex's k is its `node_weight` plus its `internal_weight`, and M is the sum of all k. A sender's `sigma_tot` is
the sum of k over its community's senders. Sinks (vertices without out-edges) keep their initial `sigma_tot`.

The gain of joining the targets that share a community and a `sigma_tot` is the out-weight to them minus
k * sigma_tot / M. For its current community, a vertex adds its internal weight and subtracts its k from `sigma_tot`;
if that leaves 0, the gain is 0. The highest positive gain is selected, with ties broken by the higher community id.
"""

import logging
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.graph.levels import Graph, gain_type
from sparklane.operators.graph.neighbourhood import (
    community_salt_count,
    build_edge_links,
    reader_partition_aggs,
    find_large_communities,
    owner_partition_key,
    reader_partition_columns,
    with_community_total,
)
from sparklane.operators.graph.packed.blocks import worth_packing
from sparklane.operators.graph.packed.cycles import PackedLevel
from sparklane.operators.sizing import create_loop_session
from sparklane.session import in_session
from sparklane.storage.workspace import checkpoint, store_with_metrics

logger = logging.getLogger(__name__)

MAX_PASSES = 50_000
STATE_COLUMNS = (
    "vertex_id",
    "community",
    "sigma_tot",
    "internal_weight",
    "node_weight",
)

# Cycle directions, as the SQL operator that compares the new community id with the current one.
_DOWN, _UP = "<", ">"

# Vertex columns that stay constant across cycles.
_STATIC_COLUMNS = ("vertex_id", "k", "internal_weight", "sender")


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria for a level.

    A pass counts as stalled unless its move count drops by more than `min_progress` from the previous pass. The level
    ends after more than `progress_counter` stalled passes, when no vertex moves, or after `MAX_PASSES`.
    """

    min_progress: int = 2000
    progress_counter: int = 2

    def is_met(self, moves: list[int]) -> bool:
        """Return whether to stop, given the move count of each pass so far."""
        stalled_passes = sum(
            current >= previous - self.min_progress
            for previous, current in zip([0, *moves], moves)
        )
        return (
            stalled_passes > self.progress_counter
            or moves[-1] == 0
            or len(moves) >= MAX_PASSES
        )


class Labelling(NamedTuple):
    """The result of a level: vertices with `STATE_COLUMNS`, the move count per pass, and the clamped modularity `q`."""

    vertices: DataFrame
    moves: list[int]
    q: float
    community_count: int


def initial_state(vertices: DataFrame) -> DataFrame:
    """Assign each weighted vertex to a singleton `community`. The initial `sigma_tot` excludes out-weight."""
    return vertices.selectExpr(
        "*", "vertex_id AS community", "in_weight + internal_weight AS sigma_tot"
    )


def run_first_pass(graph: Graph) -> DataFrame:
    """Run one pass and return each vertex's `community`, `sigma_tot` and `changed` flag after `cycle_no` 1 and 2."""
    level = _Level(graph)
    down_state = checkpoint(level.cycle(level.start, _DOWN))
    up_state = checkpoint(level.cycle(down_state.withColumn("moves", F.lit(0)), _UP))
    output_exprs = ("vertex_id", "community", "sigma_tot", "moves > 0 AS changed")
    cycle_states = down_state.selectExpr("1 AS cycle_no", *output_exprs).union(
        up_state.selectExpr("2 AS cycle_no", *output_exprs)
    )
    return in_session(graph.edges.sparkSession, cycle_states)


def run_local_phase(
    graph: Graph, stop_rule: StopRule, partitions: int | None = None
) -> Labelling:
    """Run local moving passes until `stop_rule` is met."""
    use_packed = worth_packing(
        graph.edges, graph.edge_count + graph.vertex_count, graph.total_weight
    )
    with closing((PackedLevel if use_packed else _Level)(graph, partitions)) as level:
        moves = []
        while not (moves and stop_rule.is_met(moves)):
            moves.append(level.run_pass())
            logger.info("pass %d: %d moves", len(moves), moves[-1])
        state, modularity, community_count = level.finish()
    vertices = state.withColumn("node_weight", F.expr("k - internal_weight")).select(
        *STATE_COLUMNS
    )
    return Labelling(
        in_session(graph.edges.sparkSession, vertices),
        moves,
        modularity,
        community_count,
    )


class _Level:
    """Runs Louvain cycles on one graph, tracking each vertex's `community`, `sigma_tot` and `moves` so far."""

    def __init__(self, graph: Graph, partitions: int | None = None):
        link_count = graph.edge_count + graph.vertex_count
        graph = graph.in_session(
            create_loop_session(graph.edges.sparkSession, link_count, partitions)
        )
        vertices = graph.vertices.selectExpr(
            "*", "node_weight + internal_weight AS k", "out_weight > 0 AS sender"
        )
        self.start = self._state = initial_state(vertices).withColumn("moves", F.lit(0))
        self._graph = graph
        self._links = build_edge_links(
            graph.edges, vertices.select(*_STATIC_COLUMNS), graph.vertex_count
        )

    def run_pass(self) -> int:
        """Run a downward and an upward cycle, and return the number of moves."""
        next_state = self.cycle(
            self.cycle(self._state.withColumn("moves", F.lit(0)), _DOWN), _UP
        )
        self._state, metrics = store_with_metrics(
            checkpoint, next_state, moves=F.expr("zeroifnull(sum(moves))")
        )
        return metrics.moves

    def finish(self) -> tuple[DataFrame, float, int]:
        """Return the final state, its clamped modularity and its community count."""
        return self._state, *self.assess(self._state)

    def close(self) -> None:
        """No-op: checkpoints are released by Spark's context cleaner."""

    def cycle(self, state: DataFrame, direction: str) -> DataFrame:
        """Move each vertex to its best community if `direction` allows it, then recompute the community totals."""
        sender_gain = self._gain(
            "sender_weight + IF(sink_sigma = sender_sigma, sink_weight, 0)",
            "sender_sigma",
        )
        sink_gain = self._gain("sink_weight", "sink_sigma")
        community_weights = self._ties(state)
        best_moves = community_weights.groupBy(
            *_STATIC_COLUMNS, *owner_partition_key(community_weights)
        ).agg(
            F.expr(
                f"max(struct(greatest({sender_gain}, {sink_gain}) AS gain, community)) AS best"
            ),
            F.expr("max(IF(own, community, NULL)) AS community"),
            F.expr("max(IF(own, sink_sigma, NULL)) AS sink_sigma"),
            F.expr("max(moves) AS moves"),
            *reader_partition_aggs(community_weights),
        )
        static_cols = (*_STATIC_COLUMNS, *reader_partition_columns(community_weights))
        vertex_count = self._graph.vertex_count
        should_move = (
            f"(best.gain > 0 AND best.community {direction} community) IS TRUE"
        )
        updated_state = best_moves.selectExpr(
            *static_cols,
            f"IF({should_move}, best.community, community) AS community",
            f"moves + int({should_move}) AS moves",
            "sink_sigma",
        )
        if community_salt_count(vertex_count) > 1:
            updated_state = checkpoint(updated_state)
        large_communities = find_large_communities(updated_state, vertex_count)
        state_with_totals = with_community_total(
            updated_state,
            "sender_sigma",
            F.expr("IF(sender, k, 0)"),
            vertex_count,
            large=large_communities,
        )
        return state_with_totals.selectExpr(
            *static_cols,
            "community",
            "moves",
            "IF(sender, sender_sigma, sink_sigma) AS sigma_tot",
        )

    def assess(self, state: DataFrame) -> tuple[float, int]:
        """Return the modularity, with each sender's term clamped at 0, and the community count."""
        total_weight_sql = f"{self._graph.total_weight}D"
        modularity_term = f"(internal_weight + sender_weight + sink_weight) / {total_weight_sql} - double(sender_sigma) * k / pow({total_weight_sql}, 2)"
        own_community_weights = self._ties(state).filter("own")
        communities = own_community_weights.groupBy("community").agg(
            F.expr(f"sum(IF(sender, greatest({modularity_term}, 0), 0)) AS q")
        )
        return tuple(communities.agg(F.zeroifnull(F.sum("q")), F.count("*")).first())

    def _ties(self, state: DataFrame) -> DataFrame:
        """Aggregate each vertex's out-weight by target community, including its current one (flagged `own`).

        Gains are computed per community and `sigma_tot`. A community's senders share one `sigma_tot` and it contains
        at most one sink, so both cases fit in separate columns of one row.
        """
        target_exprs = (
            "vertex_id AS dst",
            "community",
            "sigma_tot",
            "sender AS to_sender",
            "moves",
            *reader_partition_columns(state),
        )
        joined_df = self._links.meet(state.selectExpr(*target_exprs))
        return joined_df.groupBy(
            *_STATIC_COLUMNS, *owner_partition_key(joined_df), "community"
        ).agg(
            F.expr("bool_or(own) AS own"),
            F.expr("max(IF(own, moves, 0)) AS moves"),
            F.expr("sum(IF(to_sender, weight, 0)) AS sender_weight"),
            F.expr("max(IF(to_sender, sigma_tot, NULL)) AS sender_sigma"),
            F.expr("sum(IF(to_sender, 0, weight)) AS sink_weight"),
            F.expr("max(IF(to_sender, NULL, sigma_tot)) AS sink_sigma"),
            *reader_partition_aggs(joined_df),
        )

    def _gain(self, weight: str, sigma: str) -> str:
        """Return a SQL expression for the modularity gain scaled by M, which is null when the weight is 0."""
        total_weight = self._graph.total_weight
        sql_type = gain_type(self._graph.total_weight)
        observed = f"CAST({weight} + IF(own, internal_weight, 0) AS {sql_type}) * {total_weight}"
        expected = f"CAST({sigma} - IF(own, k, 0) AS {sql_type}) * k"
        return f"CASE WHEN {weight} = 0 THEN NULL WHEN own AND {sigma} = k THEN 0 ELSE {observed} - {expected} END"
