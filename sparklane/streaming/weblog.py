"""Streaming jobs that consume access logs from `sources.access_log.stream_log`."""

import logging
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklane.functions.times import (
    add_seconds,
    to_utc_instant,
    to_timestamp_ntz,
    interval_start,
)
from sparklane.operators.columns import union_all
from sparklane.operators.narrowing import matching, overlapping
from sparklane.operators.ranking import top_per_group
from sparklane.operators.weblog import metrics, parsing, visits
from sparklane.session import in_session, create_isolated_session
from sparklane.sources.access_log import stream_log
from sparklane.sources.folders import WatchedFolder
from sparklane.storage.merge_table import MergeTable, sums
from sparklane.storage.sinks import write_batch
from sparklane.storage.workspace import store_with_metrics, stage
from sparklane.streaming.batches import DEFAULT_BATCH_SECONDS, for_each_batch

logger = logging.getLogger(__name__)

WINDOW_SECONDS = 10
LATE_AFTER_SECONDS = 60
BURST_SECONDS = 60
BURST_VIEWS = 20


def log_top_items(batch_id: int, top: list[Row]) -> None:
    """Log a batch's `get_top_items` results, one line per metric."""
    for metric, rows in groupby(top, key=lambda row: row.metric):
        logger.info(
            "batch %d, %s: %s",
            batch_id,
            metric,
            ", ".join(f"{row.item!r} {row.pv}" for row in rows),
        )


def count_page_views(
    spark: SparkSession,
    folder: WatchedFolder,
    engines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
    report: Callable[[int, list[Row]], None] = log_top_items,
) -> StreamingQuery:
    """Stream logs from a directory and append each batch's six metrics to `counts`.

    `report` receives the batch's top ten IP addresses and the top ten items of every other metric, by descending views.
    """

    def process_batch(items_df: DataFrame, batch_id: int) -> None:
        counts_df = write_batch(
            metrics.sum_overall_metrics(items_df), f"{output}/counts", batch_id
        )
        report(batch_id, sorted(metrics.get_top_items(counts_df).collect()))

    views_df = parsing.with_search(
        parsing.parse_lines(stream_log(spark, folder)), engines
    )
    return for_each_batch(
        metrics.explode_metric_items(views_df).withColumn("pv", F.lit(1)),
        process_batch,
        output,
        batch_seconds,
    )


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `count_page_views`: `metric`, `item`, `pv` and `batch_id`."""
    return spark.read.schema(
        "metric string, item string, pv bigint, batch_id bigint"
    ).parquet(f"{output}/counts")


def count_windows(
    log: DataFrame,
    engines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Maintain the six metrics per 10-second event-time window in `windows`.

    Late lines and lines without a timestamp are quarantined in `set_aside`. Lateness is based on each line's
    arrival time rather than a watermark, so it is independent of batch boundaries, and clock skew on one server
    can't cause lines from other servers to be marked late.
    """
    windows_table = MergeTable(
        log.sparkSession,
        f"{output}/windows",
        "window_start",
        "metric",
        "item",
        **sums("pv"),
    )
    deadline = add_seconds(F.col("logged_at"), LATE_AFTER_SECONDS)
    is_on_time = F.coalesce(F.col("landed_at") <= deadline, F.lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        views_df = parsing.parse_lines(batch_df)
        write_batch(
            views_df.filter(~is_on_time).select(*log.columns, "logged_at"),
            f"{output}/set_aside",
            batch_id,
        )
        on_time_df = views_df.filter(is_on_time).withColumn(
            "window_start", interval_start(F.col("logged_at"), WINDOW_SECONDS)
        )
        items_df = metrics.explode_metric_items(
            parsing.with_search(on_time_df, engines), ["window_start"]
        )
        windows_table.merge(items_df.withColumn("pv", F.lit(1)), batch_id)

    return for_each_batch(log, process_batch, output, batch_seconds)


def count_closed_windows(
    spark: SparkSession,
    folder: WatchedFolder,
    engines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Append each 10-second event-time window's six metrics to `closed_windows` once, when the watermark closes it.

    The watermark lags the maximum event time by `LATE_AFTER_SECONDS`. Only open windows are kept in state, so late
    lines for closed windows are dropped. Lines whose event time is after their arrival time are ignored, so that
    clock skew can't close windows early.
    """
    # By default, Spark would filter late rows using the previous batch's watermark.
    session = create_isolated_session(
        spark, {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    )
    views_df = parsing.parse_lines(stream_log(session, folder)).filter(
        "logged_at <= landed_at"
    )
    timestamped_df = views_df.withColumn("instant", to_utc_instant(F.col("logged_at")))
    watermarked_df = timestamped_df.withWatermark(
        "instant", f"{LATE_AFTER_SECONDS} seconds"
    )
    enriched_df = parsing.with_search(watermarked_df, in_session(session, engines))
    window = F.window("instant", f"{WINDOW_SECONDS} seconds")
    counts_df = (
        metrics.explode_metric_items(enriched_df, ["instant"])
        .groupBy(window, "metric", "item")
        .agg(F.count("*").alias("pv"))
    )
    closed_df = counts_df.select(
        to_timestamp_ntz(F.col("window.start")).alias("window_start"),
        "metric",
        "item",
        "pv",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{output}/closed_windows", batch_id)

    return for_each_batch(closed_df, process_batch, output, batch_seconds)


def read_closed_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `count_closed_windows`."""
    schema = "window_start timestamp_ntz, metric string, item string, pv bigint"
    return (
        spark.read.schema(schema).parquet(f"{output}/closed_windows").drop("batch_id")
    )


def land_distinct_lines(
    log: DataFrame, output: str, batch_seconds: int | None = DEFAULT_BATCH_SECONDS
) -> StreamingQuery:
    """Append deduplicated log lines to `lines`, dropping duplicates no matter how late they arrive.

    The `seen` table holds each stored line's ID and digest, sorted by ID. Each batch reads only the overlapping ID
    ranges and writes the lines not found there, so replaying the input is idempotent.
    Lines without an ID can't be deduplicated and are quarantined in `set_aside`.
    """
    seen_table = MergeTable(log.sparkSession, f"{output}/seen", "line_id", "digest")
    line_id = F.col("line_id")
    digest = F.unhex(F.sha2("line", 256)).alias("digest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_table.holds(batch_id):
            return
        if not (missing_id_df := batch_df.filter(line_id.isNull())).isEmpty():
            write_batch(missing_id_df, f"{output}/set_aside", batch_id)
        lines_df = parsing.deduplicate_lines(batch_df.filter(line_id.isNotNull()))
        if seen_table.loads:
            seen_df = (
                seen_table.read()
                .filter(overlapping(batch_df, line_id, line_id, "line_id"))
                .withColumn("known", F.lit(True))
            )
            # An outer join isn't pushed below the aggregate, so heavily duplicated lines collapse to one row first.
            lines_df = (
                lines_df.select("*", digest)
                .join(seen_df, ["line_id", "digest"], "left")
                .filter(F.isnull("known"))
            )
        written_df = write_batch(
            lines_df.select(batch_df.columns), f"{output}/lines", batch_id
        )
        seen_table.insert(written_df.select(line_id, digest), batch_id)

    return for_each_batch(log, process_batch, output, batch_seconds)


def track_addresses(
    log: DataFrame,
    engines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Maintain page views, search referrals and first and last event times per IP address in `addresses`."""
    aggs = sums("pv", "search_pv") | {
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
    }
    addresses_table = MergeTable(log.sparkSession, f"{output}/addresses", "ip", **aggs)
    updates_df = parsing.with_search(parsing.parse_lines(log), engines).selectExpr(
        "ip",
        "1L AS pv",
        "IF(engine IS NULL, 0L, 1L) AS search_pv",
        "logged_at AS first_seen",
        "logged_at AS last_seen",
    )
    return for_each_batch(updates_df, addresses_table.merge, output, batch_seconds)


def flag_bursts(
    log: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
    min_views: int = BURST_VIEWS,
) -> StreamingQuery:
    """Upsert a row into `alerts` for each IP address and one-minute sliding window with at least `min_views` views.

    Counts are pre-aggregated into 10-second buckets in `steps`. Each batch recomputes the windows around the buckets
    it updated. A window's count never decreases, so the maximum observed count is the correct one.
    """
    time_aggs = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
    steps_table = MergeTable(
        log.sparkSession,
        f"{output}/steps",
        "step_start",
        "ip",
        pv="sum(pv)",
        **time_aggs,
    )
    alerts_table = MergeTable(
        log.sparkSession,
        f"{output}/alerts",
        "window_start",
        "ip",
        pv="max(pv)",
        **time_aggs,
    )
    time_bounds = [
        add_seconds(F.col("step_start"), offset)
        for offset in (-BURST_SECONDS, BURST_SECONDS)
    ]

    def aggregate_views(df: DataFrame, start_col: str) -> DataFrame:
        agg_exprs = (
            F.expr(expr).alias(name) for name, expr in (sums("pv") | time_aggs).items()
        )
        return df.groupBy(start_col, "ip").agg(*agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, stats = store_with_metrics(
            stage, aggregate_views(batch_df, "step_start"), count=F.count("*")
        )
        steps_table.merge(updates_df, batch_id)
        range_filter = overlapping(updates_df, *time_bounds, "step_start")
        nearby_steps_df = steps_table.read(
            lambda df: matching(
                df.filter(range_filter), updates_df, ["ip"], stats.count
            )
        )
        window = F.window(
            "step_start", f"{BURST_SECONDS} seconds", f"{WINDOW_SECONDS} seconds"
        )
        windows_df = aggregate_views(
            nearby_steps_df.withColumn("window_start", window["start"]), "window_start"
        )
        alerts_table.merge(windows_df.filter(F.col("pv") >= min_views), batch_id)

    views_df = parsing.parse_lines(log).filter("well_formed")
    view_events_df = views_df.select(
        interval_start(F.col("logged_at"), WINDOW_SECONDS).alias("step_start"),
        "ip",
        F.lit(1).alias("pv"),
        F.col("logged_at").alias("first_at"),
        F.col("logged_at").alias("last_at"),
    )
    return for_each_batch(view_events_df, process_batch, output, batch_seconds)


def track_visits(
    log: DataFrame, output: str, batch_seconds: int | None = DEFAULT_BATCH_SECONDS
) -> StreamingQuery:
    """Sessionize log lines into `visits`, including open visits. A late line can extend a stored visit or merge two.

    Each batch reads only the stored visits it could affect and deletes those it supersedes.
    """
    key_cols = ["ended_at", "started_at", "ip"]
    visits_table = MergeTable(
        log.sparkSession, f"{output}/visits", *key_cols, keep="pv IS NOT NULL"
    )
    gap_seconds = visits.VISIT_GAP_SECONDS
    time_bounds = add_seconds(F.col("started_at"), -gap_seconds), add_seconds(
        F.col("ended_at"), gap_seconds
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if visits_table.holds(batch_id):
            return
        fragments_df, stats = store_with_metrics(
            stage,
            visits.build_visit_fragments(parsing.parse_lines(batch_df)),
            count=F.count("*"),
        )
        affected_df = fragments_df.limit(0)
        if visits_table.loads:
            range_filter = overlapping(
                fragments_df, *time_bounds, "started_at", "ended_at"
            )
            affected_df = stage(
                visits_table.read(
                    lambda df: matching(
                        df.filter(range_filter), fragments_df, ["ip"], stats.count
                    )
                )
            )
        merged_df = stage(
            visits.merge_visit_fragments(fragments_df.unionByName(affected_df))
        )
        visits_table.merge(
            union_all(
                merged_df,
                affected_df.select(key_cols).join(merged_df, key_cols, "left_anti"),
            ),
            batch_id,
        )

    return for_each_batch(log.select("line"), process_batch, output, batch_seconds)


def rank_keywords(
    log: DataFrame,
    engines: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Maintain the top ten search keywords per hour in `ranking`, based on exact per-keyword totals in `counts`."""
    counts_table = MergeTable(
        log.sparkSession, f"{output}/counts", "hour_start", "keyword", **sums("pv")
    )
    ranking_table = MergeTable(
        log.sparkSession, f"{output}/ranking", "hour_start", "place"
    )
    hour = F.col("hour_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = stage(
            batch_df.groupBy(hour, "keyword").agg(F.sum("pv").alias("pv"))
        )
        counts_table.merge(updates_df, batch_id)
        hourly_counts_df = counts_table.read().filter(
            overlapping(updates_df, hour, hour, "hour_start")
        )
        ranked_df = top_per_group(
            hourly_counts_df,
            ["hour_start"],
            [F.desc("pv"), "keyword"],
            metrics.TOP_COUNT,
        )
        ranking_table.merge(ranked_df.select(hour, "place", "keyword", "pv"), batch_id)

    searches_df = parsing.filter_search_referrals(
        parsing.parse_lines(log), engines
    ).filter(F.col("keyword") != "")
    search_events_df = metrics.with_log_hour(searches_df).select(
        "hour_start", "keyword", F.lit(1).alias("pv")
    )
    return for_each_batch(search_events_df, process_batch, output, batch_seconds)
