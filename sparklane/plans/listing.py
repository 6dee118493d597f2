"""Queries over `category_lines` and `listing_pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.jobs import listing as jobs
from sparklane.operators.listing import goods, items, rankings, stores
from sparklane.operators.listing.pages import parse_pages
from sparklane.operators.sizing import repartition_if_small
from sparklane.sources import replay
from sparklane.sources.listing_pages import read_pages, stream_pages
from sparklane.sources.tables import read_table
from sparklane.sources.text_files import read_numbered_lines
from sparklane.storage.workspace import make_scratch_path
from sparklane.streaming import listing as streams
from sparklane.streaming.batches import catch_up


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URLs of the first three result pages for each line of the category file."""
    category_file = replay.write_tsv_files(
        read_table(spark, data_dir, "category_lines")
    )
    lines = read_numbered_lines(spark, category_file, prenumbered=True)
    return jobs.build_frontier(lines, make_scratch_path(spark, "frontier"))


def remaining_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search URLs that have no valid capture yet, with their fetch attempt counts."""
    lines = read_table(spark, data_dir, "category_lines")
    return jobs.resume_frontier(
        lines,
        read_captured_pages(spark, data_dir),
        make_scratch_path(spark, "frontier"),
    )


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured page's validation status, payload size and item count."""
    validated_pages = jobs.extract_payloads(
        read_captured_pages(spark, data_dir), make_scratch_path(spark, "payloads")
    )
    return validated_pages.select("page_id", "status", "payload_chars", "item_count")


def typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per complete item on each valid page."""
    return jobs.load_items(
        read_captured_pages(spark, data_dir), make_scratch_path(spark, "items")
    )


def item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incomplete item with its first missing field and the number of later items on its page."""
    return jobs.reject_items(
        read_captured_pages(spark, data_dir), make_scratch_path(spark, "rejects")
    )


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages and items were fetched and dropped per crawl date and top-level category."""
    return items.compute_crawl_yield(parse_pages(read_captured_pages(spark, data_dir)))


def tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product, store and credit records from the capture files, stopping at each page's first invalid item."""
    pages = read_pages(
        spark, replay.write_json_files(read_captured_pages(spark, data_dir))
    )
    return jobs.write_records(pages, make_scratch_path(spark, "records"))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, shipping fee and detail URL per product and crawl date."""
    return jobs.load_daily_sales(
        read_captured_pages(spark, data_dir), make_scratch_path(spark, "sales")
    )


def merged_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured products into the goods table batch by batch and return the final table."""
    output_path = make_scratch_path(spark, "goods")
    *earlier_batches, last_batch = replay.split_into_batches(
        read_captured_pages(spark, data_dir), F.col("page_id")
    )
    for batch in earlier_batches:
        jobs.merge_goods(batch, output_path)
    return jobs.merge_goods(last_batch, output_path)


def streamed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured pages as a stream and return each store's latest details and credit."""
    folder = replay.replay_to_watched_folder(
        read_table(spark, data_dir, "listing_pages"), F.col("page_id")
    )
    return streams.read_stores(
        spark, catch_up(spark, streams.track_stores, stream_pages(spark, folder))
    )


def credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's credit history as SCD Type 2 versions with validity date ranges."""
    return jobs.load_credit_history(
        read_captured_pages(spark, data_dir), make_scratch_path(spark, "credit")
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price changes between consecutive crawl dates."""
    return goods.find_price_changes(goods.build_daily_sales(sightings(spark, data_dir)))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts, store counts and prices at every level of the category hierarchy."""
    return goods.category_rollup(sightings(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores in each category by distinct product count."""
    return stores.get_top_stores(sightings(spark, data_dir))


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store counts, product counts and mean ratings by city and Tmall membership."""
    return stores.build_city_report(
        items.extract_items_through_first_bad(
            parse_pages(read_captured_pages(spark, data_dir))
        )
    )


def crawl_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that entered, left or changed rank in each search's results since its previous crawl."""
    return rankings.diff_crawl_snapshots(
        parse_pages(read_captured_pages(spark, data_dir))
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of listed prices per top-level category and crawl date."""
    return goods.estimate_price_quantiles(sightings(spark, data_dir))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete items from the archived pages."""
    return items.extract_complete_items(
        parse_pages(read_captured_pages(spark, data_dir))
    )


def read_captured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived listing pages."""
    return repartition_if_small(read_table(spark, data_dir, "listing_pages"), "page_id")
