"""Joins between static edges and the vertex state that changes on every iteration of a graph algorithm."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.operators import sizing
from sparklane.operators.placement import (
    PARTITION_ID,
    target_partition_id,
    partition_key,
    assign_partitions,
    repartition_by_id,
)
from sparklane.operators.skew import JoinKey, find_hot_keys, with_group_total
from sparklane.session import get_shuffle_partitions
from sparklane.storage.workspace import checkpoint

# Broadcast state passes through the driver on every iteration, so cap it at about a megabyte.
MAX_BROADCAST_VERTICES = 50_000

# Column names: the partitions with links to a vertex, and whether the links of an owner span several partitions.
READER_PARTITIONS = "_readers"
SPLIT = "_split"

# Expected number of sampled members for a community that is exactly at the per-task row limit.
_SAMPLED_MEMBERS = 100


def state_fits_broadcast(vertices: DataFrame, vertex_count: int) -> bool:
    """Check materialized vertices against the row cap and, as ids may be long strings, the session's broadcast limit."""
    return vertex_count <= MAX_BROADCAST_VERTICES and sizing.will_broadcast(vertices)


class Links:
    """Static links from an `owner` to a vertex `dst`, partitioned once for repeated joins with the state of `dst`.

    If `state_fits_broadcast`, the links are partitioned by owner and never shuffled again. Otherwise they are
    partitioned by `dst`, with hot keys salted, and the state is shuffled to match.
    Use within a session from `create_loop_session`.
    """

    def __init__(
        self, links: DataFrame, owner_key: JoinKey, target_key: JoinKey, broadcast: bool
    ):
        self._owner = owner_key
        self._target = target_key
        self._broadcast = broadcast
        if self._broadcast:
            partitioned = owner_key.salt(links, "dst").repartition(
                *owner_key.salted_columns
            )
        else:
            partitioned = target_key.salt(links, *owner_key.columns).repartition(
                *target_key.salted_columns
            )
        self._rows = checkpoint(partitioned)

    def meet(self, state: DataFrame) -> DataFrame:
        """Join each link with the state of its `dst`, ready for one or more aggregations by owner.

        The result is partitioned by owner so that those aggregations need no shuffle, unless an owner is a hot
        key. In that case each one does a partial aggregation followed by its own shuffle.
        """
        if self._broadcast:
            return self._rows.join(F.broadcast(state), "dst")
        joined = self._target.join_salted(self._rows, state.hint("shuffle_hash"))
        return joined if self._owner.hot else joined.repartition(*self._owner.columns)


class PartitionedLinks:
    """Links that stay partitioned by their owner, `vertex_id`, when the state is too large to broadcast.

    A vertex's state is replicated once to each of its `READER_PARTITIONS`. Its self-link lists them, so state that
    retains that column between iterations needs no lookup join. Use within a session from `create_loop_session`.
    """

    def __init__(self, outgoing: DataFrame, self_links: DataFrame, owner_key: JoinKey):
        self._partitions = num_partitions = get_shuffle_partitions(
            self_links.sparkSession
        )
        keys = ("vertex_id", owner_key.salt_of("dst"))
        link_partitions = outgoing.unionByName(self_links).select(
            "dst", target_partition_id(num_partitions, *keys)
        )
        partition_id = F.col(PARTITION_ID).cast(
            "smallint" if num_partitions < 2**15 else "int"
        )
        self._readers = checkpoint(
            link_partitions.groupBy("dst").agg(
                F.sort_array(F.collect_set(partition_id)).alias(READER_PARTITIONS)
            )
        )
        links = outgoing.unionByName(
            self._with_readers(self_links), allowMissingColumns=True
        )
        self._rows = checkpoint(assign_partitions(links, num_partitions, *keys))
        self._owner = owner_key

    def meet(self, state: DataFrame) -> DataFrame:
        """Join each link with the state of its `dst`.

        Group the result by `owner_partition_key` and owner, and include `reader_partition_aggs` in the aggregation.
        """
        if READER_PARTITIONS not in state.columns:
            state = checkpoint(self._with_readers(state))
        replicated = state.withColumn(
            PARTITION_ID, F.explode(F.col(READER_PARTITIONS).cast("array<int>"))
        ).drop(READER_PARTITIONS)
        joined = self._rows.join(
            repartition_by_id(replicated, self._partitions).hint("shuffle_hash"),
            [PARTITION_ID, "dst"],
        )
        return (
            joined.withColumn(SPLIT, self._owner.is_hot())
            if self._owner.hot
            else joined
        )

    def _with_readers(self, df: DataFrame) -> DataFrame:
        return df.join(self._readers.hint("shuffle_hash"), "dst")


def owner_partition_key(joined: DataFrame) -> list[str]:
    """Return the extra keys that let a grouping by owner avoid a shuffle, or none if any owner spans partitions."""
    return [] if SPLIT in joined.columns else partition_key(joined)


def reader_partition_columns(df: DataFrame) -> list[str]:
    """Return `[READER_PARTITIONS]` if `df` has that column, otherwise an empty list."""
    return [READER_PARTITIONS] if READER_PARTITIONS in df.columns else []


def reader_partition_aggs(joined: DataFrame) -> list[Column]:
    """Return the aggregate expressions that preserve an owner's `reader_partition_columns`."""
    return [
        F.any_value(name, True).alias(name) for name in reader_partition_columns(joined)
    ]


def build_edge_links(
    edges: DataFrame, vertices: DataFrame, vertex_count: int
) -> Links | PartitionedLinks:
    """Convert edges to links that carry the source's `vertex_id` and its other columns from `vertices`.

    Every vertex also gets a zero-weight self-link, flagged `own`. This supplies the vertex's own state in the
    same join as its neighbours', so an iteration needs no second join on the source.
    """
    outgoing = edges.selectExpr("src AS vertex_id", "dst", "weight", "false AS own")
    self_links = vertices.selectExpr(
        "*", "vertex_id AS dst", "0L AS weight", "true AS own"
    )
    (source_key,) = find_hot_keys(outgoing, ["vertex_id"])
    links = source_key.join(outgoing, vertices, spread_by="dst")
    if state_fits_broadcast(vertices, vertex_count):
        return Links(
            links.unionByName(self_links), source_key, JoinKey(["dst"]), broadcast=True
        )
    return PartitionedLinks(links, self_links, source_key)


def community_salt_count(vertex_count: int) -> int:
    """Return the number of salt buckets per community that `with_community_total` uses for a graph of this size."""
    return max(math.ceil(vertex_count / sizing.MAX_GROUP_ROWS), 1)


def find_large_communities(state: DataFrame, vertex_count: int) -> list[int]:
    """Sample a materialized state and return the hashes of communities too large to aggregate in one task."""
    if community_salt_count(vertex_count) == 1:
        return []
    fraction = min(_SAMPLED_MEMBERS / sizing.MAX_GROUP_ROWS, 1.0)
    sizes = state.sample(fraction, seed=0).groupBy(F.xxhash64("community")).count()
    return sorted(
        community
        for community, _ in sizes.filter(
            F.col("count") > fraction * sizing.MAX_GROUP_ROWS
        ).collect()
    )


def with_community_total(
    state: DataFrame,
    output_col: str,
    value: Column,
    vertex_count: int,
    agg_func: Callable[[Column], Column] = F.sum,
    large: Sequence[int] | None = None,
) -> DataFrame:
    """Add a column that aggregates `value` over each vertex's community with `agg_func`, for any community size.

    If `community_salt_count` is greater than one, the state is read twice and should be materialized. Pass the
    result of `find_large_communities` as `large` to skip the salted subtotals for all other communities.
    """
    return with_group_total(
        state,
        output_col,
        agg_func,
        value,
        "community",
        "vertex_id",
        community_salt_count(vertex_count),
        large,
    )
