"""Queries over `access_log` and `search_engines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.functions.times import HOUR, to_seconds
from sparklane.jobs import weblog as jobs
from sparklane.operators.sizing import repartition_if_small
from sparklane.operators.weblog import metrics, parsing, reports, sketches, visits
from sparklane.sources import replay
from sparklane.sources.access_log import read_log, stream_log
from sparklane.sources.folders import WatchedFolder
from sparklane.sources.tables import read_table
from sparklane.storage.merge_table import MergeTable
from sparklane.storage.workspace import make_scratch_path
from sparklane.streaming import weblog as streams
from sparklane.streaming.batches import UNTIL_CAUGHT_UP, catch_up
from sparklane.streaming.delivery import track_outages

WATERMARK_BATCH_SECONDS = 6 * HOUR


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log shipper's files, quarantine malformed lines, and return every line as typed fields."""
    log = read_log(spark, replay.write_json_files(_read_log(spark, data_dir)), "json")
    return jobs.load_page_views(log, make_scratch_path(spark, "views")).drop(
        "file_name"
    )


def search_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views referred by a known search engine, with the engine's host and the undecoded keyword."""
    views = parsing.parse_lines(read_table(spark, data_dir, "access_log"))
    referrals = parsing.filter_search_referrals(
        views, _read_search_engines(spark, data_dir)
    )
    return referrals.select("line_id", F.col("engine").alias("host"), "keyword")


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour of event time, in total and by IP, page, device, engine and keyword."""
    return jobs.backfill_hourly_report(
        _read_log(spark, data_dir),
        _read_search_engines(spark, data_dir),
        make_scratch_path(spark, "report"),
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total page views and the top ten IPs, pages, devices, engines and keywords across the whole log."""
    views = parsing.with_search(
        read_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
    )
    return metrics.get_top_items(metrics.count_metrics(views))


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and files per 10-second arrival interval, including empty ones, to show load and delivery gaps."""
    return metrics.compute_batch_totals(read_table(spark, data_dir, "access_log"))


def batch_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by page views for each 10-second arrival interval."""
    return metrics.get_batch_top_ips(read_table(spark, data_dir, "access_log"))


def keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, visitor and engine counts and the most common landing path for each decoded search keyword."""
    return reports.build_keyword_report(
        read_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
    )


def unlisted_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrer hosts that aren't known search engines, with their total and search-like page views."""
    return reports.find_unlisted_referrers(
        read_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, visitors and paths by day, engine and device, with all subtotals."""
    return reports.traffic_cube(
        read_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
    )


def visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visit count, depth and duration by the engine, keyword and device of each visit's first view."""
    return visits.summarise_visit_sources(
        read_distinct_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
    )


def estimated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per page, by day and overall, from stored daily sketches."""
    return jobs.summarise_visitors(
        _read_log(spark, data_dir), make_scratch_path(spark, "visitors")
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for the IPs, pages and keywords with at least 0.2% of the traffic."""
    return sketches.find_heavy_hitters(
        parsing.with_search(
            read_page_views(spark, data_dir), _read_search_engines(spark, data_dir)
        )
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the delay between event time and arrival time."""
    return sketches.estimate_arrival_delays(_read_log(spark, data_dir))


def streamed_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six page-view metrics per micro-batch from a watched folder of text logs, then sum them."""
    folder = _replay_to_watched_folder(spark, data_dir, "text")
    output_dir = catch_up(
        spark,
        streams.count_page_views,
        spark,
        folder,
        _read_search_engines(spark, data_dir),
    )
    return metrics.sum_overall_metrics(streams.read_batch_counts(spark, output_dir))


def streamed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per 10-second event-time window, dropping lines that arrived over a minute late."""
    output_dir = catch_up(
        spark,
        streams.count_windows,
        _stream(spark, data_dir),
        _read_search_engines(spark, data_dir),
    )
    return MergeTable(spark, f"{output_dir}/windows").read()


def streamed_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per 10-second event-time window closed by the watermark, in six-hour batches."""
    output_dir = make_scratch_path(spark, "windows")
    engines = _read_search_engines(spark, data_dir)
    log = read_table(spark, data_dir, "access_log")
    for folder in replay.replay_by_period(log, "landed_at", WATERMARK_BATCH_SECONDS):
        streams.count_closed_windows(
            spark, folder, engines, output_dir, UNTIL_CAUGHT_UP
        ).awaitTermination()
    return streams.read_closed_windows(spark, output_dir)


def streamed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of 10-second intervals in which no lines arrived, with the load just before and after each run."""
    output_dir = catch_up(
        spark,
        track_outages,
        spark,
        _replay_to_watched_folder(spark, data_dir, "parquet"),
    )
    return MergeTable(spark, f"{output_dir}/outages").read()


def streamed_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed log with redelivered lines deduplicated."""
    output_dir = catch_up(spark, streams.land_distinct_lines, _stream(spark, data_dir))
    return spark.read.parquet(f"{output_dir}/lines").select(
        "line_id", "line", "file_name", "landed_at"
    )


def streamed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's page views, search referrals and first and last event time, merged across micro-batches."""
    output_dir = catch_up(
        spark,
        streams.track_addresses,
        _stream(spark, data_dir),
        _read_search_engines(spark, data_dir),
    )
    return MergeTable(spark, f"{output_dir}/addresses").read()


def streamed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute sliding windows in which a single IP made at least 20 requests."""
    output_dir = catch_up(spark, streams.flag_bursts, _stream(spark, data_dir))
    return MergeTable(spark, f"{output_dir}/alerts").read()


def streamed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each IP's page views into visits, using a 30-minute inactivity timeout."""
    output_dir = catch_up(spark, streams.track_visits, _stream(spark, data_dir))
    return MergeTable(spark, f"{output_dir}/visits").read()


def streamed_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search keywords per hour, updated on every micro-batch."""
    output_dir = catch_up(
        spark,
        streams.rank_keywords,
        _stream(spark, data_dir),
        _read_search_engines(spark, data_dir),
    )
    return MergeTable(spark, f"{output_dir}/ranking").read()


def read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived log and parse it into page views."""
    return parsing.parse_lines(_read_log(spark, data_dir))


def read_distinct_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived log, deduplicate redelivered lines, and parse it into page views."""
    return parsing.parse_lines(
        parsing.deduplicate_lines(read_table(spark, data_dir, "access_log"))
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "access_log"))


def _read_search_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_engines")


def _replay_to_watched_folder(
    spark: SparkSession, data_dir: str, file_format: str
) -> WatchedFolder:
    log = read_table(spark, data_dir, "access_log")
    return replay.replay_to_watched_folder(
        log, to_seconds(F.col("landed_at")), file_format
    )


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log(spark, _replay_to_watched_folder(spark, data_dir, "parquet"))
