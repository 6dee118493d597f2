"""Connected components of the near-duplicate graph.

Each iteration splits the edges into partitions of bounded size and finds the components within each partition. A
vertex takes the lowest-ranked root proposed by its partitions, with ranks rehashed on every iteration, and edges
between different roots carry over to the next iteration. Duplicate graphs consist mostly of small, dense clusters,
so this converges in far fewer iterations than propagating labels one hop at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.llm.frames import Batches, map_batches
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import store_with_metrics, stage

EDGES_PER_GROUP = 1_000_000


def find_connected_components(
    edges: DataFrame, group_links: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return each `vertex` of the edges (`src`, `dst`) with the `root` that identifies its connected component."""
    root_mappings = []
    remaining_edges, metrics = store_with_metrics(
        stage, edges.filter("src <> dst").distinct(), links=F.count("*")
    )
    while metrics.links:
        root_mappings.append(
            stage(
                _contract_edges(
                    remaining_edges,
                    math.ceil(metrics.links / group_links),
                    seed=len(root_mappings),
                )
            )
        )
        remaining_edges, metrics = store_with_metrics(
            stage,
            _relabel_edges(remaining_edges, root_mappings[-1]),
            links=F.count("*"),
        )
    roots = (
        root_mappings.pop() if root_mappings else remaining_edges.toDF("vertex", "root")
    )
    for mapping in reversed(root_mappings):
        joined = join_lookups(
            mapping, roots.toDF("root", "later_root"), spread_by="vertex", how="left"
        )
        roots = stage(
            joined.select("vertex", F.coalesce("later_root", "root").alias("root"))
        )
    return roots


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left`, `right` pair in place. `roots` maps each index to the smallest index in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    partitioned_edges = edges.repartition(num_partitions).select("src", "dst", *ranks)
    proposals = map_batches(partitioned_edges, _propose_roots, "vertex long, root long")
    return proposals.groupBy("vertex").agg(
        F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("root")
    )


def _propose_roots(batches: Batches) -> Batches:
    if partition_batches := list(batches):
        src, dst, src_rank, dst_rank = (
            column.to_numpy()
            for column in pa.Table.from_batches(partition_batches).columns
        )
        vertices, first_indices, endpoint_indices = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([src_rank, dst_rank])[first_indices], kind="stable"
        )
        roots = np.arange(len(vertices))
        union_components(
            roots, *np.argsort(rank_order)[endpoint_indices].reshape(2, -1)
        )
        yield pa.record_batch(
            {"vertex": vertices[rank_order], "root": vertices[rank_order][roots]}
        )


def _relabel_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    root_lookups = roots.toDF("src", "src_root"), roots.toDF("dst", "dst_root")
    joined = join_lookups(
        edges, *root_lookups, spread_by=F.xxhash64("src", "dst")
    ).filter("src_root <> dst_root")
    return joined.selectExpr(
        "least(src_root, dst_root) AS src", "greatest(src_root, dst_root) AS dst"
    ).distinct()
