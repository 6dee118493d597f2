"""Access log delivery monitoring and outage detection."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklane.functions.times import add_seconds, interval_start, to_seconds
from sparklane.operators.narrowing import overlapping
from sparklane.operators.weblog import metrics
from sparklane.sources.access_log import stream_log
from sparklane.sources.folders import WatchedFolder
from sparklane.storage.merge_table import MergeTable, sums
from sparklane.storage.workspace import store_with_metrics, stage
from sparklane.streaming.batches import (
    DEFAULT_BATCH_SECONDS,
    UNTIL_CAUGHT_UP,
    for_each_batch,
)

logger = logging.getLogger(__name__)


def log_total(start: datetime, lines: int) -> None:
    """Log an interval's line count, at WARNING level if it is 0."""
    logger.log(
        logging.INFO if lines else logging.WARNING,
        "%d lines landed in the interval from %s",
        lines,
        start,
    )


def track_outages(
    spark: SparkSession,
    folder: WatchedFolder,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
    interval_seconds: int = metrics.BATCH_SECONDS,
    report: Callable[[datetime, int], None] = log_total,
) -> StreamingQuery:
    """Maintain line counts by arrival time in `intervals`, and the gaps between active intervals in `outages`.

    While the query runs, a heartbeat stream triggers `report` with each interval's total when that interval ends.
    A failed log shipper therefore shows up immediately as zero counts, although the outage is only recorded once
    the next file arrives.
    """
    intervals_table = MergeTable(spark, f"{output}/intervals", "start", **sums("pv"))
    outages_table = MergeTable(
        spark, f"{output}/outages", "idle_from", keep="idle_intervals > 0"
    )
    start = F.col("start")

    def update_outages(first_changed: str | None, batch_id: int) -> None:
        earlier_df = intervals_table.read(
            lambda df: df.filter(start < F.lit(first_changed).cast("timestamp_ntz"))
        )
        lower_bound = (
            earlier_df.agg(F.max(start).cast("string")).first()[0] or first_changed
        )
        recent_df = intervals_table.read(
            lambda df: df.filter(start >= F.lit(lower_bound).cast("timestamp_ntz"))
        )
        outages_table.merge(
            metrics.find_idle_gaps(recent_df, interval_seconds), batch_id
        )

    def report_completed_intervals(completed_df: DataFrame) -> None:
        stored_df = intervals_table.read(
            lambda df: df.filter(overlapping(completed_df, start, start, "start"))
        )
        for interval in (
            completed_df.select(start)
            .join(stored_df, "start", "left")
            .orderBy(start)
            .toLocalIterator()
        ):
            report(interval.start, interval.pv or 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(start).agg(
            F.sum("pv").alias("pv"), F.bool_or("ended").alias("ended")
        )
        first_changed = F.min(F.when(F.col("pv") > 0, start)).cast("string")
        updates_df, stats = store_with_metrics(
            stage, totals_df, first_changed=first_changed, ended=F.count_if("ended")
        )
        intervals_table.merge(updates_df.filter("pv > 0").drop("ended"), batch_id)
        update_outages(stats.first_changed, batch_id)
        if stats.ended:
            report_completed_intervals(updates_df.filter("ended"))

    arrival_interval = interval_start(F.col("landed_at"), interval_seconds).alias(
        "start"
    )
    lines_df = stream_log(spark, folder).select(
        arrival_interval, F.lit(1).alias("pv"), F.lit(False).alias("ended")
    )
    heartbeat_df = _stream_completed_intervals(spark, interval_seconds).filter(
        F.lit(batch_seconds is not UNTIL_CAUGHT_UP)
    )
    return for_each_batch(
        lines_df.union(heartbeat_df.select(start, F.lit(0), F.lit(True))),
        process_batch,
        output,
        batch_seconds,
    )


def _stream_completed_intervals(
    spark: SparkSession, interval_seconds: int
) -> DataFrame:
    """Stream the `start` of each interval as it ends, including intervals that end while the job is down."""
    tick_time = F.col("timestamp").cast("timestamp_ntz")
    ticks_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    previous_start = add_seconds(
        interval_start(tick_time, interval_seconds), -interval_seconds
    ).alias("start")
    return ticks_df.filter(to_seconds(tick_time) % interval_seconds == 0).select(
        previous_start
    )
