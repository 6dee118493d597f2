"""Durable storage for intermediate results, so they survive executor loss.

All data is written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from types import SimpleNamespace

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparklane.session import in_session, create_isolated_session
from sparklane.storage.files import ManagedFolder, ManagedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="sparklane-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data. Falls back to a temporary directory in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    scope = _scratch_scope.get()
    return ManagedFolder(
        spark, scope.path if scope else get_shared_folder(spark), label
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged within this context on exit, invalidating any DataFrames that depend on it."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "sparklane")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage and preserving the partitioning."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_lazily(spark: SparkSession, rdd: RDD) -> None:
    """Mark a persisted RDD for checkpointing. Its lineage is truncated after the first job that computes it."""
    _ensure_checkpoint_dir(spark)
    rdd.checkpoint()


def drop_checkpoint(spark: SparkSession, rdd: RDD | None) -> None:
    """Delete any files written for an RDD by `checkpoint_lazily`. The RDD can't be used afterwards."""
    if rdd and (path := rdd.getCheckpointFile()):
        ManagedPath(spark, path).remove()


def stage(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Materialize `rows` as a Parquet staging table and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics. With
    `release_shuffles`, Spark deletes the shuffle files immediately instead of waiting for garbage collection.
    That write runs in a separate session, so `store_with_metrics` can't observe it.
    """
    path = make_scratch_path(rows.sparkSession, "stage")
    output_df = (
        in_session(
            create_isolated_session(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS), rows
        )
        if release_shuffles
        else rows
    )
    output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Materialize `rows` with `store_fn` (e.g. `stage` or `checkpoint`), collecting named metrics during the write.

    Metrics are observed in the job's final stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    stored_df = store_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, SimpleNamespace(**observation.get)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
