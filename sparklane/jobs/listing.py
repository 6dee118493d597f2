"""Batch jobs for an e-commerce crawl: build the URL frontier and load tables from the fetched pages."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.operators.listing import frontier, goods, items, records, stores
from sparklane.operators.listing.pages import USABLE, page_status, parse_pages
from sparklane.operators.narrowing import overlapping
from sparklane.session import run_concurrently
from sparklane.sources.text_files import LINE_FEED, read_lines
from sparklane.storage.merge_table import MergeTable, latest_by, sums
from sparklane.storage.sinks import (
    rebalance_by,
    create_partition_writer,
    overwrite_partitions,
    write_table,
)
from sparklane.storage.workspace import stage

logger = logging.getLogger(__name__)


def build_frontier(
    category_lines: DataFrame,
    output: str,
    page_count: int = frontier.DEFAULT_PAGE_COUNT,
    line_no: int | None = None,
    search_url: str = frontier.SEARCH_URL,
) -> DataFrame:
    """Write the search `urls` for all categories, or only the one on `line_no`. Incomplete lines go to `rejects`."""
    selected_lines = (
        category_lines
        if line_no is None
        else category_lines.filter(F.col("line_no") == line_no)
    )
    categories = frontier.parse_categories(selected_lines)
    urls = frontier.build_search_urls(
        categories.filter("accepted"), page_count, search_url
    )
    written_urls, _ = run_concurrently(
        selected_lines.sparkSession,
        lambda: write_table(urls, f"{output}/urls"),
        lambda: write_table(
            categories.filter("NOT accepted").select("line_no", "line"),
            f"{output}/rejects",
        ),
    )
    return written_urls


def resume_frontier(
    category_lines: DataFrame,
    pages: DataFrame,
    output: str,
    page_count: int = frontier.DEFAULT_PAGE_COUNT,
    search_url: str = frontier.SEARCH_URL,
) -> DataFrame:
    """Write the URLs that have no usable capture in `pages` to `remaining_urls`."""
    categories = frontier.parse_categories(category_lines).filter("accepted")
    remaining_urls = frontier.find_remaining_urls(
        categories, parse_pages(pages), page_count, search_url
    )
    return write_table(remaining_urls, f"{output}/remaining_urls")


def record_skipped(skipped: DataFrame, output: str) -> DataFrame:
    """Append the result of `sources.listing_pages.find_skipped_captures` to `skipped` and warn once per fault type."""
    staged_df = stage(skipped)
    staged_df.write.mode("append").parquet(f"{output}/skipped")
    for fault, count in staged_df.groupBy("fault").count().collect():
        logger.warning("%d times %s, see %s/skipped", count, fault, output)
    return staged_df


def extract_payloads(pages: DataFrame, output: str) -> DataFrame:
    """Write usable pages to `payloads` and the rest to `quarantine`. Return their union, including the status."""
    validated_pages = stage(page_status(parse_pages(pages)))
    is_usable = F.col("status") == USABLE
    payloads, quarantine = run_concurrently(
        pages.sparkSession,
        lambda: write_table(validated_pages.filter(is_usable), f"{output}/payloads"),
        lambda: write_table(validated_pages.filter(~is_usable), f"{output}/quarantine"),
    )
    return payloads.union(quarantine)


def load_items(pages: DataFrame, output: str) -> DataFrame:
    """Write complete items to `items`, overwriting the crawl date partitions in `pages`. Return the full table."""
    items_df = items.with_crawl_date(items.extract_complete_items(parse_pages(pages)))
    return _overwrite_date_partitions(items_df, f"{output}/items").drop("crawl_date")


def reject_items(pages: DataFrame, output: str) -> DataFrame:
    """Write the incomplete items to `item_rejects`."""
    return write_table(
        items.find_rejected_items(parse_pages(pages)), f"{output}/item_rejects"
    )


def write_records(pages: DataFrame, output: str) -> DataFrame:
    """Write each page's records up to its first invalid item, overwriting their crawl date partitions.

    Records are written to `lines` as text and to one typed table per tag. Returns the text records.
    """
    items_df = stage(items.extract_items_through_first_bad(parse_pages(pages)))
    text_records = records.build_text_records(items_df)
    lines = rebalance_by(
        text_records.select(records.record_line(), "crawl_date"), "crawl_date"
    )
    tables = {
        kind.tag: records.build_typed_records(items_df, kind)
        for kind in records.RECORD_KINDS
    }
    run_concurrently(
        pages.sparkSession,
        lambda: create_partition_writer(lines, "crawl_date").text(
            f"{output}/lines", lineSep=LINE_FEED
        ),
        *(
            partial(_overwrite_date_partitions, df, f"{output}/{tag}")
            for tag, df in tables.items()
        ),
    )
    return text_records.drop("crawl_date")


def reload_records(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Load record lines into one typed table per tag and invalid lines into `quarantine`. Return the valid records."""
    parsed_df = stage(records.parse_record_lines(read_lines(spark, lines_path)))
    tables = {
        kind.tag: records.cast_parsed_records(parsed_df, kind)
        for kind in records.RECORD_KINDS
    }
    tables["quarantine"] = parsed_df.filter(F.isnull("record_values")).select(
        "line", "copies"
    )
    run_concurrently(
        spark,
        *(partial(write_table, df, f"{output}/{name}") for name, df in tables.items()),
    )
    return parsed_df.filter(F.isnotnull("record_values")).select(
        "tag", "crawl_date", "record_values", "store_id", "copies"
    )


def load_daily_sales(pages: DataFrame, output: str) -> DataFrame:
    """Write `goods_sale_info`, overwriting the crawl date partitions in `pages`. Return the full table."""
    return _overwrite_date_partitions(
        goods.build_daily_sales(items.extract_complete_items(parse_pages(pages))),
        f"{output}/goods_sale_info",
    )


def load_credit_history(pages: DataFrame, output: str) -> DataFrame:
    """Write the `credit_history` table for all stores."""
    return write_table(
        stores.build_credit_history(items.extract_complete_items(parse_pages(pages))),
        f"{output}/credit_history",
    )


def merge_goods(pages: DataFrame, output: str) -> DataFrame:
    """Upsert the goods found in `pages` into the `goods` table and return that table.

    Pages already recorded in `merged_pages` are skipped, so loads are idempotent and may overlap or arrive out of
    order. A load records its pages first, but they only count as merged once it is also committed to `goods`.
    """
    merge_exprs = latest_by(items.OBSERVATION_ORDER, *goods.GOODS_DETAILS) | sums(
        "sightings"
    )
    goods_table = MergeTable(
        pages.sparkSession,
        f"{output}/goods",
        "goods_id",
        **merge_exprs,
        first_seen="min(first_seen)",
    )
    merged_pages = MergeTable(
        pages.sparkSession, f"{output}/merged_pages", "page_id", "load_no"
    )
    load_no = 1 + max((last for _, last in merged_pages.loads), default=0)
    if goods_table.loads:
        committed_filter = " OR ".join(
            f"load_no BETWEEN {first} AND {last}" for first, last in goods_table.loads
        )
        range_filter = overlapping(pages, F.col("page_id"), F.col("page_id"), "page_id")
        pages = pages.join(
            merged_pages.read().filter(committed_filter).filter(range_filter),
            "page_id",
            "left_anti",
        )
    merged_pages.insert(
        pages.select("page_id", F.lit(load_no).alias("load_no")).distinct(), load_no
    )
    goods_table.merge(
        goods.to_goods_observations(items.extract_complete_items(parse_pages(pages))),
        load_no,
    )
    tracking_exprs = ("first_seen", "fetched_at AS last_seen", "sightings")
    return goods_table.read().selectExpr(
        "goods_id", *goods.GOODS_DETAILS, *tracking_exprs
    )


def _overwrite_date_partitions(rows: DataFrame, path: str) -> DataFrame:
    return overwrite_partitions(rebalance_by(rows, "crawl_date"), path, "crawl_date")
