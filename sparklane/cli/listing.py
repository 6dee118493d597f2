"""Generate search URLs for a shop crawl and build tables from the captured pages."""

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
from sparklane.jobs import listing as jobs
from sparklane.operators.listing.frontier import DEFAULT_PAGE_COUNT, SEARCH_URL
from sparklane.operators.listing.pages import filter_by_crawl_dates
from sparklane.sources.listing_pages import (
    read_pages,
    find_skipped_captures,
    stream_pages,
)
from sparklane.sources.text_files import read_numbered_lines
from sparklane.streaming.listing import record_skipped, track_stores

commands = CommandGroup()

_CATEGORIES_ARG = argument("categories", "the tab-separated category file")
_SEARCH_ARGS = (
    argument(
        "--page-count",
        "result pages per category",
        type=int,
        default=DEFAULT_PAGE_COUNT,
    ),
    argument(
        "--search-url",
        "the address that the search text is appended to",
        default=SEARCH_URL,
    ),
)
_PAGE_ARGS = (
    argument("pages", "the captured pages"),
    OUTPUT_ARG,
    argument(
        "--format",
        "the captures' format",
        choices=("json", "parquet", "html"),
        default="json",
    ),
)
_DATES_ARG = argument(
    "--dates",
    "the crawl dates to replace, if not all that occur",
    nargs="+",
    type=date.fromisoformat,
)


@commands.add(
    _CATEGORIES_ARG,
    OUTPUT_ARG,
    *_SEARCH_ARGS,
    argument("--line-no", "only the category on this line", type=int)
)
def frontier(spark: SparkSession, args: Namespace) -> None:
    """List the search URLs to fetch."""
    lines_df = read_numbered_lines(spark, args.categories)
    jobs.build_frontier(
        lines_df, args.output, args.page_count, args.line_no, args.search_url
    )


@commands.add(_CATEGORIES_ARG, *_PAGE_ARGS, *_SEARCH_ARGS)
def resume(spark: SparkSession, args: Namespace) -> None:
    """List the search URLs that still have no usable capture."""
    lines_df = read_numbered_lines(spark, args.categories)
    jobs.resume_frontier(
        lines_df,
        _read_input_pages(spark, args),
        args.output,
        args.page_count,
        args.search_url,
    )


@commands.add(*_PAGE_ARGS)
def payloads(spark: SparkSession, args: Namespace) -> None:
    """Extract payloads from valid pages and quarantine invalid pages."""
    jobs.extract_payloads(_read_input_pages(spark, args), args.output)


@commands.add(*_PAGE_ARGS, _DATES_ARG)
def records(spark: SparkSession, args: Namespace) -> None:
    """Write goods, store and credit records, truncating each page at its first invalid item."""
    jobs.write_records(_read_pages_for_dates(spark, args), args.output)


@commands.add(argument("lines", "text files of records"), OUTPUT_ARG)
def reload(spark: SparkSession, args: Namespace) -> None:
    """Load record lines back into typed tables."""
    jobs.reload_records(spark, args.lines, args.output)


@commands.add(*_PAGE_ARGS, _DATES_ARG)
def items(spark: SparkSession, args: Namespace) -> None:
    """Write all complete items, and record incomplete items with their missing fields."""
    pages_df = _read_pages_for_dates(spark, args)
    jobs.load_items(pages_df, args.output)
    jobs.reject_items(pages_df, args.output)


@commands.add(*_PAGE_ARGS, _DATES_ARG)
def sales(spark: SparkSession, args: Namespace) -> None:
    """Write each product's daily price and shipping fee."""
    jobs.load_daily_sales(_read_pages_for_dates(spark, args), args.output)


@commands.add(*_PAGE_ARGS)
def credit(spark: SparkSession, args: Namespace) -> None:
    """Write each store's credit history."""
    jobs.load_credit_history(_read_input_pages(spark, args), args.output)


@commands.add(*_PAGE_ARGS)
def goods(spark: SparkSession, args: Namespace) -> None:
    """Upsert goods from a batch of pages into the current goods table."""
    jobs.merge_goods(_read_input_pages(spark, args), args.output)


@commands.add(
    *STREAM_ARGS,
    argument(
        "--format", "the captures' format", choices=("json", "parquet"), default="json"
    )
)
def stores(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Update each store's current details as pages arrive."""
    skipped_df = find_skipped_captures(spark, args.folder, args.format, stream=True)
    return [
        track_stores(
            stream_pages(spark, build_watched_folder(args, args.format)),
            args.output,
            args.batch_seconds,
        ),
        record_skipped(skipped_df, args.output, args.batch_seconds),
    ]


def _read_input_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    jobs.record_skipped(
        find_skipped_captures(spark, args.pages, args.format), args.output
    )
    return read_pages(spark, args.pages, args.format)


def _read_pages_for_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    pages_df = _read_input_pages(spark, args)
    return filter_by_crawl_dates(pages_df, args.dates) if args.dates else pages_df
