"""Approximate traffic metrics using sketches whose size is bounded regardless of log volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import ALL
from sparklane.functions.times import HOUR, interval_start, to_seconds
from sparklane.operators.columns import compute_once
from sparklane.operators.weblog.metrics import explode_metric_items
from sparklane.operators.weblog.parsing import log_time, strip_query_string

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
VISITOR_SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.002

# The relative rank error of the approximate quantiles is about 1 / accuracy.
_DELAY_ACCURACY = 10_000

# Each metric's per-task sketches are first merged into this many buckets, so no single task reads them all.
_MERGE_BUCKETS = 512


def build_daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """Compute exact view counts and a HyperLogLog `sketch` of IP addresses per `page` and `log_date`."""
    # Hash the IP first: the sketch ignores empty strings, but an empty IP must still count as a visitor.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), VISITOR_SKETCH_BITS)
    grouped = views.filter("well_formed").groupBy(
        strip_query_string("path").alias("page"),
        F.to_date("logged_at").alias("log_date"),
    )
    return grouped.agg(F.count("*").alias("pv"), sketch.alias("sketch"))


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Return views and estimated visitors per page, by day and overall ('(all)'), using only the daily sketches."""
    daily = sketches.select(
        "page", F.col("log_date").cast("string").alias("period"), "pv", "sketch"
    )
    overall = sketches.groupBy("page").agg(
        F.lit(ALL).alias("period"),
        F.sum("pv").alias("pv"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return daily.unionByName(overall).select(
        "page", "period", "pv", F.hll_sketch_estimate("sketch").alias("visitors")
    )


def find_heavy_hitters(
    views: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the IPs, pages and keywords with at least `min_share` of their metric's views.

    The result may include false positives, but none below half of `min_share`.

    Each task emits one frequent-items sketch per metric instead of a count per distinct item. The error of a sketch
    with m counters is less than 3.5 / m of the total, which is kept below a quarter of `min_share`.
    """
    top_k = int(2 / min_share)
    num_counters = int(20 / min_share)
    items = explode_metric_items(views, metrics=("ip", "page", "keyword"))
    partial_sketches = items.groupBy(
        "metric", F.spark_partition_id() % _MERGE_BUCKETS
    ).agg(
        F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
        F.count("*").alias("pv"),
    )
    top_items = partial_sketches.groupBy("metric").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
        ),
        F.sum("pv").alias("metric_total"),
    )
    estimates = top_items.select(
        "metric", F.inline("top").alias("item", "pv"), "metric_total"
    )
    return estimates.filter(F.col("pv") >= F.col("metric_total") * (0.75 * min_share))


def estimate_arrival_delays(log: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of log-to-ingestion delay in seconds, per ingestion hour."""
    timestamped = compute_once(log, logged_at=log_time()).filter(
        F.isnotnull("logged_at")
    )
    delay = to_seconds(F.col("landed_at")) - to_seconds(F.col("logged_at"))
    delays = timestamped.select(
        interval_start(F.col("landed_at"), HOUR).alias("hour_start"),
        delay.alias("delay"),
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], _DELAY_ACCURACY)
    return delays.groupBy("hour_start").agg(
        F.count("*").alias("row_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
        F.max("delay").alias("max_delay"),
    )
