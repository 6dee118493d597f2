"""Sessionisation: group each IP's page views into visits separated by an inactivity timeout.

A single IP may account for a large share of the log, so its views are never sorted in one task. Instead, views are
grouped into time buckets as long as the timeout. An IP's views in one bucket always belong to the same visit and
are aggregated into one fragment. Only the fragments, at most 48 per IP per day, are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.functions.times import add_seconds, to_seconds
from sparklane.operators.ordering import number_rows
from sparklane.operators.weblog.parsing import (
    is_mobile,
    strip_query_string,
    with_search,
)

VISIT_GAP_SECONDS = 1800

_VIEW_ORDER = ("logged_at", "line_id", "line")


def build_visit_fragments(views: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate well-formed views into one visit fragment per IP and time bucket, including any `extra_aggs`."""
    time_bucket = F.floor(to_seconds(F.col("logged_at")) / VISIT_GAP_SECONDS).alias(
        "slot"
    )
    grouped = views.filter("well_formed").groupBy("ip", time_bucket)
    return grouped.agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count("*").alias("pv"),
        F.count_if(is_mobile()).alias("mobile_pv"),
        *extra_aggs,
    ).drop("slot")


def merge_visit_fragments(fragments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge fragments that overlap or fall within the inactivity timeout into visits.

    The resulting visits can be passed back in as fragments.
    """
    ip_window = Window.partitionBy("ip").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "after_silence",
        F.col("started_at") > add_seconds(previous_end, VISIT_GAP_SECONDS),
    )
    numbered = flagged.withColumn(
        "visit_no", F.count_if("after_silence").over(ip_window)
    )
    visits = numbered.groupBy("ip", "visit_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("pv").alias("pv"),
        F.sum("mobile_pv").alias("mobile_pv"),
        *extra_aggs,
    )
    return visits.drop("visit_no")


def summarise_visit_sources(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Aggregate visits, views, bounces and duration by the engine, keyword and device of each visit's first view."""
    enriched = with_search(views, engines).fillna("", subset=["engine", "keyword"])
    first_view = F.min(F.struct(*_VIEW_ORDER, "engine", "keyword", "device")).alias(
        "entry"
    )
    visits = merge_visit_fragments(
        build_visit_fragments(enriched, first_view), F.min("entry").alias("entry")
    )
    return visits.groupBy("entry.engine", "entry.keyword", "entry.device").agg(
        F.count("*").alias("visits"),
        F.sum("pv").alias("pv"),
        F.count_if(F.col("pv") == 1).alias("bounces"),
        F.sum(to_seconds(F.col("ended_at")) - to_seconds(F.col("started_at"))).alias(
            "total_seconds"
        ),
    )


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Count direct transitions (`weight`) from page `src` to a different page `dst` within a visit.

    Views are numbered in a global range-partitioned sort and self-joined on consecutive row numbers. This
    distributes a high-traffic IP across many tasks, whereas `lag` would process it in one.
    """
    page_views = views.filter("well_formed").select(
        "ip", *_VIEW_ORDER, strip_query_string("path").alias("page")
    )
    numbered = number_rows(
        page_views.orderBy("ip", *_VIEW_ORDER).select("ip", "logged_at", "page"), "step"
    ).rows
    src_views = numbered.selectExpr(
        "ip", "step + 1 AS step", "logged_at AS left_at", "page AS src"
    )
    dst_views = numbered.selectExpr("ip", "step", "logged_at", "page AS dst")
    is_same_visit = F.col("logged_at") <= add_seconds(
        F.col("left_at"), VISIT_GAP_SECONDS
    )
    transitions = src_views.join(dst_views, ["ip", "step"]).filter(
        is_same_visit & (F.col("src") != F.col("dst"))
    )
    return transitions.groupBy("src", "dst").agg(F.count("*").alias("weight"))
