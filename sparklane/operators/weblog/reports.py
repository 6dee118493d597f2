"""Exact traffic source reports over the page views produced by `parse_lines`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.functions import urls
from sparklane.functions.ipv4 import address_to_number
from sparklane.functions.text import UNKNOWN, ascii_lower
from sparklane.operators.columns import compute_once
from sparklane.operators.subtotals import cube_with_distinct_counts
from sparklane.operators.weblog.parsing import (
    is_mobile,
    filter_search_referrals,
    with_search,
)


def build_keyword_report(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Report view, visitor and engine counts and the top landing path for each decoded, lower-cased keyword."""
    searches = filter_search_referrals(views, engines).filter(F.col("keyword") != "")
    normalised = searches.withColumn(
        "keyword", ascii_lower(urls.safe_url_decode(F.col("keyword")))
    )
    dimensions = ["ip", "engine", "path"]
    counts = normalised.groupingSets(
        [["keyword", dim] for dim in dimensions], "keyword", *dimensions
    ).count()
    path_sort_key = F.when(F.isnotnull("path"), F.struct(F.negative("count"), "path"))
    return counts.groupBy("keyword").agg(
        F.sum(F.when(F.isnotnull("engine"), F.col("count"))).alias("pv"),
        F.count("ip").alias("visitors"),
        F.count("engine").alias("engines"),
        F.min(path_sort_key)["path"].alias("top_path"),
    )


def find_unlisted_referrers(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Count views per referrer host not in `engines`, and how many have a known engine's keyword parameter."""
    keyword_params = engines.agg(F.collect_set("param")).scalar()
    referrals = compute_once(views, host=urls.extract_host("referrer")).filter(
        F.col("host") != ""
    )
    flagged = referrals.select(
        "host",
        F.arrays_overlap(
            urls.extract_parameter_names("referrer"), keyword_params
        ).alias("search_like"),
    )
    counts = flagged.groupBy("host").agg(
        F.count("*").alias("pv"), F.count_if("search_like").alias("search_like_pv")
    )
    return counts.join(engines, "host", "left_anti")


def traffic_cube(views: DataFrame, engines: DataFrame) -> DataFrame:
    """Count views, distinct visitors and distinct paths by day, engine and device, with all subtotals."""
    enriched = with_search(views.filter("well_formed"), engines).withColumns(
        {
            "log_day": F.to_date("logged_at").cast("string"),
            "engine": F.coalesce("engine", F.lit("(none)")),
        }
    )
    return cube_with_distinct_counts(
        enriched,
        ["log_day", "engine", "device"],
        sums={"pv": F.lit(1)},
        distinct={"visitors": "ip", "paths": "path"},
    )


def count_views_by_host_community(views: DataFrame, hosts: DataFrame) -> DataFrame:
    """Aggregate traffic by network community. `hosts` maps an IP's `vertex_id` to its `community_address`.

    Views are pre-aggregated per IP so that high-traffic addresses don't skew the join.
    """
    ip_counts = views.groupBy("ip").agg(
        F.count("*").alias("pv"), F.count_if(is_mobile()).alias("mobile_pv")
    )
    numeric_ips = ip_counts.withColumn("number", address_to_number(F.col("ip")))
    # Hash invalid IPs to negative join keys, which never match and avoid the skew of a shared null key.
    join_key = F.coalesce("number", F.xxhash64("ip").bitwiseOR(F.lit(-(2**63))))
    joined = numeric_ips.join(hosts, join_key == F.col("vertex_id"), "left")
    host_group = F.when(F.isnull("number"), "(invalid)").otherwise(
        F.coalesce("community_address", F.lit(UNKNOWN))
    )
    return joined.groupBy(host_group.alias("host_group")).agg(
        F.sum("pv").alias("pv"),
        F.count("*").alias("visitors"),
        F.sum("mobile_pv").alias("mobile_pv"),
    )
