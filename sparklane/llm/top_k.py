"""Exact top-k inner product search using histogram-based selection.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored by matrix
multiplication. The full score matrix is never stored or shuffled. Instead, each query tracks a range known to contain
its k-th highest score. Each pass merges the per-tile histograms over that range and narrows it to one bin, until a
single value remains. A final pass uses that value as the threshold for selecting candidates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.llm.frames import Batches, map_batches
from sparklane.storage.workspace import store_with_metrics, stage

NUM_BINS = 1024
BLOCK_ROWS = 8192
MAX_SCORE = 1 << 61

_DOUBLE_EXACT_LIMIT = 1 << 52
_SCORES_PER_BATCH = 1 << 20
_TILES_PER_TASK = 16


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    bins: int = NUM_BINS,
) -> DataFrame:
    """Return up to `k` top candidates per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A candidate with the same id as the
    query is excluded, and ties go to the smaller `vec_id`. Rows with a null id, vector or component are dropped, and
    ids are deduplicated by keeping the lexicographically smallest vector. Shorter vectors are zero-padded, and scores
    are clamped to [-`MAX_SCORE`, `MAX_SCORE`]. The result is empty if either input is empty.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    query_vecs = _prepare_vectors(queries, block_rows)
    candidate_vecs = _prepare_vectors(candidates, block_rows)
    # By Cauchy-Schwarz, no inner product exceeds the product of the norms.
    bound = math.ceil(
        min(query_vecs.max_norm * candidate_vecs.max_norm * 1.000001, MAX_SCORE)
    )
    grid = _TileGrid(
        stage(_blocks(candidate_vecs.rows, candidate_vecs.block_count, "candidate")),
        candidate_vecs.block_count,
        query_vecs.block_count,
    )

    ranges = query_vecs.rows.select(
        "vec_id",
        F.lit(-bound).cast("long").alias("low"),
        F.lit(k).cast("long").alias("wanted"),
    )
    for step in reversed(
        list(
            takewhile(
                lambda step: step <= 2 * bound, (bins**power for power in count())
            )
        )
    ):
        tiles = grid.tiles(query_vecs.rows.join(ranges, "vec_id"))
        histograms = map_batches(
            tiles,
            partial(_build_tile_histograms, bound, bins, step),
            "vec_id long, bin long, n long",
        )
        ranges = stage(_narrow_score_ranges(ranges, histograms, step))

    tiles = grid.tiles(query_vecs.rows.join(ranges, "vec_id"))
    selected = map_batches(
        tiles,
        partial(_select_from_tiles, bound),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return selected.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _BlockedVectors(NamedTuple):
    rows: DataFrame
    block_count: int
    max_norm: float


class _TileGrid(NamedTuple):
    candidate_blocks: DataFrame
    candidate_block_count: int
    query_block_count: int

    def tiles(self, queries: DataFrame) -> DataFrame:
        """Return one row per (query block, candidate block) pair, distributed evenly across partitions."""
        tile_count = self.query_block_count * self.candidate_block_count
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(tile_count, parallelism), tile_count // _TILES_PER_TASK
        )
        join_keys = ["query_block", "candidate_block"]

        def replicate(blocks: DataFrame, other_key: str, num_copies: int) -> DataFrame:
            block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
            return blocks.withColumn(other_key, block_ids).repartition(
                num_partitions, *join_keys
            )

        query_blocks = replicate(
            _blocks(queries, self.query_block_count, "query"),
            "candidate_block",
            self.candidate_block_count,
        )
        return query_blocks.join(
            replicate(
                self.candidate_blocks, "query_block", self.query_block_count
            ).hint("merge"),
            join_keys,
        )


def _prepare_vectors(df: DataFrame, block_rows: int) -> _BlockedVectors:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = typed.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    staged, metrics = store_with_metrics(
        stage,
        deduplicated.withColumn("square", squared_norm),
        count=F.count("*"),
        square=F.max("square"),
    )
    return _BlockedVectors(
        staged.drop("square"),
        max(1, math.ceil(metrics.count / block_rows)),
        math.sqrt(metrics.square or 0),
    )


def _blocks(df: DataFrame, block_count: int, side: str) -> DataFrame:
    block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(block_count))
        .cast("int")
        .alias(f"{side}_block")
    )
    return df.groupBy(block_id).agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias(f"{side}_rows")
    )


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, step: int
) -> DataFrame:
    """Narrow each range to the bin with its `wanted`-th highest score, subtracting higher bins' counts from `wanted`.

    If there are fewer than `wanted` scores, the lowest non-empty bin is used. Queries with no scores are dropped.
    """
    totals = histograms.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    higher_count = F.sum("n").over(
        Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    ) - F.col("n")
    top_bins = (
        totals.withColumn("higher", higher_count)
        .join(ranges, "vec_id")
        .filter("higher < wanted")
    )
    return top_bins.groupBy("vec_id").agg(
        F.min(F.col("low") + F.col("bin") * step).alias("low"),
        F.min(F.expr("wanted - higher")).alias("wanted"),
    )


def _score_tiles(
    bound: int, batches: Batches
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield (queries, ascending candidate ids, scores) for each tile in chunks. Self-matches score below any range."""
    for batch in batches:
        for query_rows, candidate_rows in zip(
            batch["query_rows"], batch["candidate_rows"]
        ):
            candidate_ids = candidate_rows.values.field("vec_id").to_numpy()
            candidates = _to_matrix(candidate_rows.values.field("vector"))
            chunk_size = max(1, _SCORES_PER_BATCH // len(candidate_ids))
            for start in range(0, len(query_rows), chunk_size):
                query_chunk = query_rows.values[start : start + chunk_size]
                scores = _compute_inner_products(
                    _to_matrix(query_chunk.field("vector")), candidates, bound
                )
                scores[_to_column_vector(query_chunk, "vec_id") == candidate_ids] = (
                    -bound - 1
                )
                yield query_chunk, candidate_ids, scores


def _build_tile_histograms(
    bound: int, bin_count: int, step: int, batches: Batches
) -> Batches:
    """Yield per-query histograms. Bins below a tile's top `wanted` scores can't hold the k-th score and are pruned."""
    for queries, _, scores in _score_tiles(bound, batches):
        score_offsets = scores - _to_column_vector(queries, "low")
        rows, columns = np.nonzero(
            (score_offsets >= 0)
            & (score_offsets <= min(bin_count * step - 1, 2 * bound))
        )
        flat_indices = rows * bin_count + score_offsets[rows, columns] // step
        counts = np.bincount(flat_indices, minlength=len(queries) * bin_count).reshape(
            -1, bin_count
        )
        higher_counts = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (higher_counts < _to_column_vector(queries, "wanted"))
        )
        yield pa.record_batch(
            {
                "vec_id": queries.field("vec_id").take(rows),
                "bin": bins,
                "n": counts[rows, bins],
            }
        )


def _select_from_tiles(bound: int, batches: Batches) -> Batches:
    """Yield candidates above each query's k-th score, plus up to `wanted` ties per tile, preferring smaller ids."""
    for queries, candidate_ids, scores in _score_tiles(bound, batches):
        kth_scores = _to_column_vector(queries, "low")
        ties = scores == kth_scores
        rows, columns = np.nonzero(
            (scores > kth_scores)
            | ties & (ties.cumsum(axis=1) <= _to_column_vector(queries, "wanted"))
        )
        query_ids = queries.field("vec_id").take(rows)
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": candidate_ids[columns],
                "score": scores[rows, columns],
            }
        )


def _compute_inner_products(
    queries: np.ndarray, candidates: np.ndarray, bound: int
) -> np.ndarray:
    shared_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :shared_dims]
    candidates = candidates[:, :shared_dims].T
    float_scores = queries.astype(np.float64) @ candidates.astype(np.float64)
    if bound < _DOUBLE_EXACT_LIMIT:
        return float_scores.astype(np.int64)
    saturated = np.sign(float_scores).astype(np.int64) * MAX_SCORE
    return np.where(
        abs(float_scores) < 2 * MAX_SCORE, queries @ candidates, saturated
    ).clip(-MAX_SCORE, MAX_SCORE)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_column_vector(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy()[:, None]
