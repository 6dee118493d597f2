"""Size-based heuristics for broadcasting and partitioning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.session import create_isolated_session

SMALL_TABLE_BYTES = 1 << 20
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000
MAX_GROUP_ROWS = 200_000

# Below this on-disk size per core, files have too few row groups to give every core an input split.
_SPLITTABLE_BYTES_PER_CORE = 16 << 20


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast join threshold."""
    return estimate_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored configuration table unless it exceeds `SMALL_TABLE_BYTES`."""
    return F.broadcast(df) if estimate_bytes(df) <= SMALL_TABLE_BYTES else df


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    Passing a unique key avoids the sort that Spark needs to make round-robin partitioning deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *unique_key)
        if estimate_bytes(df) < cores * _SPLITTABLE_BYTES_PER_CORE
        else df
    )


def task_count(
    spark: SparkSession, row_count: int, min_task_rows: int = MIN_TASK_ROWS
) -> int:
    """Return the number of tasks to use for `row_count` rows.

    Uses one task per core, or fewer if tasks would be too small, or more if they would exceed `MAX_TASK_ROWS`.
    """
    preferred_tasks = min(
        math.ceil(row_count / min_task_rows), spark.sparkContext.defaultParallelism
    )
    return max(preferred_tasks, math.ceil(row_count / MAX_TASK_ROWS), 1)


def create_loop_session(
    spark: SparkSession, row_count: int, partitions: int | None = None
) -> SparkSession:
    """Create an isolated session tuned for an iterative algorithm over `row_count` rows.

    The shuffle partition count is `partitions`, which defaults to the result of `task_count`.

    Adaptive query execution is disabled because it hides a checkpoint's partitioning, which would cause the large
    loop-invariant table to be reshuffled in every iteration. Callers must therefore salt hot keys themselves.
    Broadcasts are collected again for every join in every iteration, so they are capped at `SMALL_TABLE_BYTES`.
    """
    conf = {
        "spark.sql.shuffle.partitions": partitions or task_count(spark, row_count),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": min(
            spark._jconf.autoBroadcastJoinThreshold(), SMALL_TABLE_BYTES
        ),
        # Iterations have no filters to infer, and constraint propagation takes a large share of planning time.
        "spark.sql.constraintPropagation.enabled": "false",
        # A broadcast may have to wait for an entire upstream step of the same iteration.
        "spark.sql.broadcastTimeout": -1,
    }
    return create_isolated_session(spark, conf)
