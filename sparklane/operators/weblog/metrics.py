"""The six page-view metrics: total, ip, page, device, engine and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.functions.times import HOUR, add_seconds, interval_start, to_seconds
from sparklane.operators.ordering import number_rows
from sparklane.operators.ranking import top_per_group
from sparklane.operators.weblog.parsing import client_ip
from sparklane.storage.workspace import stage

METRICS = ("total", "ip", "page", "device", "engine", "keyword")
BATCH_SECONDS = 10
TOP_COUNT = 10

_DAY = 24 * HOUR


def explode_metric_items(
    views: DataFrame, id_cols: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot page views from `with_search` into one (`metric`, `item`) row per view and applicable metric."""
    item_exprs = {
        "total": F.lit(""),
        "ip": F.col("ip"),
        "page": F.col("path"),
        "device": F.col("device"),
        "engine": F.col("engine"),
        "keyword": F.nullif("keyword", F.lit("")),
    }
    wide = views.select(
        *id_cols, *(item_exprs[metric].alias(metric) for metric in metrics)
    )
    return wide.unpivot(list(id_cols), list(metrics), "metric", "item").filter(
        F.isnotnull("item")
    )


def count_metrics(views: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count page views (`pv`) per metric and item, computing all six metrics in one scan and one shuffle."""
    return (
        explode_metric_items(views, group_cols)
        .groupBy(*group_cols, "metric", "item")
        .agg(F.count("*").alias("pv"))
    )


def sum_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum partial page-view counts by `group_cols`, metric and item."""
    return counts.groupBy(*group_cols, "metric", "item").agg(F.sum("pv").alias("pv"))


def sum_overall_metrics(counts: DataFrame) -> DataFrame:
    """Sum counts per metric and item across all groups. The 'total' row is included even if it is 0."""
    zero_total = counts.sparkSession.sql(
        "SELECT 'total' AS metric, '' AS item, 0L AS pv"
    )
    return sum_metrics(counts.select(zero_total.columns).union(zero_total))


def get_top_items(counts: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the `top_n` most viewed items per metric, with their rank in `place`."""
    return top_per_group(counts, ["metric"], [F.desc("pv"), "item"], top_n).select(
        "metric", "place", "item", "pv"
    )


def with_log_hour(views: DataFrame) -> DataFrame:
    """Add `hour_start`, the log timestamp truncated to the hour, and drop views without a timestamp."""
    return views.filter(F.isnotnull("logged_at")).withColumn(
        "hour_start", interval_start(F.col("logged_at"), HOUR)
    )


def count_hourly_metrics(views: DataFrame) -> DataFrame:
    """Compute the six metrics per hour of log time."""
    return count_metrics(with_log_hour(views), ["hour_start"])


def compute_batch_totals(
    log: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count lines and files per ingestion-time batch, zero-filling empty batches on days that have data."""
    batch_start = interval_start(F.col("landed_at"), batch_seconds).alias("batch_start")
    agg_exprs = F.count("*").alias("pv"), F.count_distinct("file_name").alias(
        "file_count"
    )
    batch_totals = stage(log.groupBy(batch_start).agg(*agg_exprs))
    days = batch_totals.select(
        F.to_date("batch_start").cast("timestamp_ntz").alias("midnight")
    ).distinct()
    offset_seconds = F.explode(
        F.sequence(F.lit(0), F.lit(_DAY - 1), F.lit(batch_seconds))
    )
    time_spine = days.withColumn("second", offset_seconds).select(
        add_seconds(F.col("midnight"), F.col("second")).alias("batch_start")
    )
    return time_spine.join(batch_totals, "batch_start", "left").fillna(0)


def find_idle_gaps(active_intervals: DataFrame, interval_seconds: int) -> DataFrame:
    """Return the gaps between consecutive active intervals (`start`, `pv`), including zero-length gaps."""
    numbered = number_rows(active_intervals.orderBy("start"), "place").rows
    idle_from = add_seconds(F.col("start"), interval_seconds).alias("idle_from")
    previous = numbered.select(
        F.expr("place + 1 AS place"), idle_from, F.col("pv").alias("pv_before")
    )
    pairs = previous.join(
        numbered.selectExpr("place", "start AS idle_until", "pv AS pv_after"), "place"
    )
    gap_length = F.floor(
        (to_seconds(F.col("idle_until")) - to_seconds(F.col("idle_from")))
        / interval_seconds
    )
    return pairs.select(
        "idle_from",
        "idle_until",
        gap_length.alias("idle_intervals"),
        "pv_before",
        "pv_after",
    )


def get_batch_top_ips(
    log: DataFrame, batch_seconds: int = BATCH_SECONDS, top_n: int = TOP_COUNT
) -> DataFrame:
    """Return the `top_n` IP addresses by page views for each ingestion-time batch."""
    batch_start = interval_start(F.col("landed_at"), batch_seconds).alias("batch_start")
    counts = log.groupBy(batch_start, client_ip().alias("ip")).agg(
        F.count("*").alias("pv")
    )
    ranked = top_per_group(counts, ["batch_start"], [F.desc("pv"), "ip"], top_n)
    return ranked.select("batch_start", "place", "ip", "pv")
