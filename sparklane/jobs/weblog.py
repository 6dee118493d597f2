"""Batch jobs over stored access logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.weblog import metrics, parsing, sketches
from sparklane.storage.sinks import rebalance_by, overwrite_partitions


def load_page_views(log_df: DataFrame, output: str) -> DataFrame:
    """Parse a log into `lines/kind=view` and put malformed lines into `lines/kind=quarantine` as they came.

    Both are tables split by log date, and one pass over the log replaces the dates that it covers. Returns all stored
    lines, parsed as far as they can be.
    """
    well_formed = F.col("well_formed")
    classified_df = parsing.parse_lines(log_df).withColumns(
        {
            "line": F.when(~well_formed, F.col("line")),
            "kind": F.when(well_formed, "view").otherwise("quarantine"),
            "log_date": parsing.log_date(),
        }
    )
    return overwrite_partitions(
        classified_df, f"{output}/lines", "kind", "log_date"
    ).drop("line", "kind", "log_date")


def backfill_hourly_report(
    log_df: DataFrame, search_engines: DataFrame, output: str
) -> DataFrame:
    """Write hourly metrics to `hourly`, overwriting the log date partitions in `log_df`. Return the full report."""
    report = metrics.count_hourly_metrics(
        parsing.with_search(parsing.parse_lines(log_df), search_engines)
    )
    rebalanced_df = rebalance_by(
        report.withColumn("log_date", F.to_date("hour_start")), "log_date"
    )
    return overwrite_partitions(rebalanced_df, f"{output}/hourly", "log_date").drop(
        "log_date"
    )


def summarise_visitors(log_df: DataFrame, output: str) -> DataFrame:
    """Write daily visitor `sketches` for the dates in `log_df` and return visitor estimates from all stored days."""
    daily_sketches = sketches.build_daily_visitor_sketches(parsing.parse_lines(log_df))
    return sketches.estimate_visitors(
        overwrite_partitions(daily_sketches, f"{output}/sketches", "log_date")
    )
