"""Replay archived tables as input for jobs that read raw files or watch a folder, as in a backfill.

Rows are written unchanged to the shared folder in their original source format.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.times import add_seconds, interval_start
from sparklane.operators.sizing import repartition_if_small
from sparklane.sources.folders import WatchedFolder
from sparklane.sources.text_files import write_json_lines, write_tab_separated
from sparklane.storage.files import list_names
from sparklane.storage.workspace import make_scratch_path

REPLAY_BATCHES = 2


def write_tsv_files(df: DataFrame) -> str:
    """Write `df` to a scratch folder as TSV files and return its path."""
    path = make_scratch_path(df.sparkSession, "tsv")
    write_tab_separated(df, path)
    return path


def write_json_files(df: DataFrame) -> str:
    """Write `df` to a scratch folder as JSON Lines and return its path."""
    path = make_scratch_path(df.sparkSession, "json")
    write_json_lines(df, path)
    return path


def split_into_batches(
    df: DataFrame, sort_key: Column, max_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `max_batches` consecutive, similarly sized batches by a non-null numeric `sort_key`."""
    quantiles = [index / max_batches for index in range(1, max_batches + 1)]
    boundaries = sorted(
        set(
            (df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or [])[
                :-1
            ]
        )
    )
    batches = []
    for upper_bound in boundaries:
        batches.append(df.filter(sort_key <= upper_bound))
        df = df.filter(sort_key > upper_bound)
    return [*batches, df]


def replay_to_watched_folder(
    df: DataFrame,
    sort_key: Column,
    file_format: str = "parquet",
    batches: int = REPLAY_BATCHES,
) -> WatchedFolder:
    """Write `df` batch by batch to a watched folder that a stream reads in about `batches` micro-batches.

    The text format writes only the `line` column.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "landing")
    columns = ["line"] if file_format == "text" else df.columns
    for batch_df in split_into_batches(df, sort_key, batches):
        repartition_if_small(batch_df.select(columns)).write.mode("append").format(
            file_format
        ).save(path)
    return WatchedFolder(
        path, file_format, math.ceil(len(list_names(spark, path)) / batches)
    )


def replay_by_period(
    df: DataFrame, time_col: str, period_seconds: int
) -> Iterator[WatchedFolder]:
    """Append `df` to a watched folder one `time_col` period at a time, yielding the folder after each write.

    An empty DataFrame is replayed as a single empty period.
    """
    folder = WatchedFolder(make_scratch_path(df.sparkSession, "landing"), "parquet")
    periods = (
        df.select(interval_start(F.col(time_col), period_seconds).alias("start"))
        .distinct()
        .orderBy("start")
    )
    for (start_str,) in periods.select(F.col("start").cast("string")).collect() or [
        (None,)
    ]:
        start = F.lit(start_str).cast("timestamp_ntz")
        period_df = df.filter(
            (F.col(time_col) >= start)
            & (F.col(time_col) < add_seconds(start, period_seconds))
        )
        period_df.write.mode("append").parquet(folder.path)
        yield folder
