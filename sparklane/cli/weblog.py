"""Page-view analytics over access logs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparklane.cli.commands import (
    OUTPUT_ARG,
    STREAM_ARGS,
    CommandGroup,
    argument,
    build_watched_folder,
)
from sparklane.jobs import weblog as jobs
from sparklane.operators.weblog.metrics import BATCH_SECONDS
from sparklane.operators.weblog.parsing import filter_by_log_dates
from sparklane.sources.access_log import read_log, read_search_engines, stream_log
from sparklane.streaming import weblog as streams
from sparklane.streaming.delivery import track_outages

commands = CommandGroup()

_FORMAT_ARG = argument(
    "--format",
    "the log files' format",
    choices=("text", "json", "parquet"),
    default="text",
)
_ENGINES_ARG = argument(
    "--engines", "a Parquet table of search engines, in place of the built-in five"
)
_BATCH_ARGS = (
    argument("logs", "a log file or a folder of them"),
    OUTPUT_ARG,
    _FORMAT_ARG,
    argument(
        "--dates",
        "the log dates to replace, if not all that occur",
        nargs="+",
        type=date.fromisoformat,
    ),
)


@commands.add(*_BATCH_ARGS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Parse stored logs into a date-partitioned table and quarantine malformed lines."""
    jobs.load_page_views(_read_logs_for_dates(spark, args), args.output)


@commands.add(*_BATCH_ARGS, _ENGINES_ARG)
def hourly(spark: SparkSession, args: Namespace) -> None:
    """Backfill the six page-view metrics for every hour."""
    jobs.backfill_hourly_report(
        _read_logs_for_dates(spark, args),
        read_search_engines(spark, args.engines),
        args.output,
    )


@commands.add(*_BATCH_ARGS)
def visitors(spark: SparkSession, args: Namespace) -> None:
    """Write a distinct-visitor sketch per page and day."""
    jobs.summarise_visitors(_read_logs_for_dates(spark, args), args.output)


@commands.add(*STREAM_ARGS, _FORMAT_ARG, _ENGINES_ARG)
def count(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count page views per micro-batch, in total and by IP address, search engine, keyword, device and page."""
    folder = build_watched_folder(args, args.format)
    engines = read_search_engines(spark, args.engines)
    return streams.count_page_views(
        spark, folder, engines, args.output, args.batch_seconds
    )


@commands.add(*STREAM_ARGS, _FORMAT_ARG, _ENGINES_ARG)
def windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the six metrics per 10-second event-time window and record late lines separately."""
    engines = read_search_engines(spark, args.engines)
    return streams.count_windows(
        _stream(spark, args), engines, args.output, args.batch_seconds
    )


@commands.add(*STREAM_ARGS, _FORMAT_ARG, _ENGINES_ARG)
def closed_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append the six metrics for each 10-second event-time window once the watermark closes it."""
    folder = build_watched_folder(args, args.format)
    engines = read_search_engines(spark, args.engines)
    return streams.count_closed_windows(
        spark, folder, engines, args.output, args.batch_seconds
    )


@commands.add(
    *STREAM_ARGS,
    _FORMAT_ARG,
    argument(
        "--interval-seconds", "an interval's length", type=int, default=BATCH_SECONDS
    )
)
def outages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Report the lines received per interval, including empty intervals, and maintain an outage table."""
    folder = build_watched_folder(args, args.format)
    return track_outages(
        spark, folder, args.output, args.batch_seconds, args.interval_seconds
    )


@commands.add(
    *STREAM_ARGS,
    argument(
        "--format", "the shipper's format", choices=("json", "parquet"), default="json"
    )
)
def deduplicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate lines from the log shipper so that each is written exactly once."""
    return streams.land_distinct_lines(
        _stream(spark, args), args.output, args.batch_seconds
    )


@commands.add(*STREAM_ARGS, _FORMAT_ARG, _ENGINES_ARG)
def addresses(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track page views, search referrals and first and last event times per IP address."""
    engines = read_search_engines(spark, args.engines)
    return streams.track_addresses(
        _stream(spark, args), engines, args.output, args.batch_seconds
    )


@commands.add(
    *STREAM_ARGS,
    _FORMAT_ARG,
    argument("--min-views", "views in a minute", type=int, default=streams.BURST_VIEWS)
)
def bursts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Flag IP addresses with unusually high request rates."""
    return streams.flag_bursts(
        _stream(spark, args), args.output, args.batch_seconds, args.min_views
    )


@commands.add(*STREAM_ARGS, _FORMAT_ARG)
def visits(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Sessionize page views into visits per IP address."""
    return streams.track_visits(_stream(spark, args), args.output, args.batch_seconds)


@commands.add(*STREAM_ARGS, _FORMAT_ARG, _ENGINES_ARG)
def keywords(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the top ten search keywords per hour."""
    engines = read_search_engines(spark, args.engines)
    return streams.rank_keywords(
        _stream(spark, args), engines, args.output, args.batch_seconds
    )


def _read_logs_for_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    log_df = read_log(spark, args.logs, args.format)
    return filter_by_log_dates(log_df, args.dates) if args.dates else log_df


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_log(spark, build_watched_folder(args, args.format))
