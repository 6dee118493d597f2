"""Streaming jobs that consume captured search pages from `sources.listing_pages.stream_pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparklane.operators.listing import stores
from sparklane.operators.listing.items import OBSERVATION_ORDER, extract_complete_items
from sparklane.operators.listing.pages import parse_pages
from sparklane.storage.merge_table import MergeTable, latest_by
from sparklane.storage.sinks import write_batch
from sparklane.streaming.batches import DEFAULT_BATCH_SECONDS, for_each_batch


def track_stores(
    pages: DataFrame, output: str, batch_seconds: int | None = DEFAULT_BATCH_SECONDS
) -> StreamingQuery:
    """Upsert each store's latest details and credit into `stores`, ignoring invalid pages and items."""
    detail_aggs = latest_by(OBSERVATION_ORDER, *stores.STORE_DETAILS)
    stores_table = MergeTable(
        pages.sparkSession,
        f"{output}/stores",
        "store_id",
        **detail_aggs,
        first_seen="min(first_seen)",
    )
    observations_df = stores.to_store_observations(
        extract_complete_items(parse_pages(pages))
    )
    return for_each_batch(observations_df, stores_table.merge, output, batch_seconds)


def record_skipped(
    skipped_df: DataFrame,
    output: str,
    batch_seconds: int | None = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Append the stream from `sources.listing_pages.find_skipped_captures` to the `skipped` table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{output}/skipped", batch_id)

    return for_each_batch(
        skipped_df, process_batch, f"{output}/skipped_progress", batch_seconds
    )


def read_stores(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `track_stores`: each store's details and its first-seen and last-seen timestamps."""
    stores_df = MergeTable(spark, f"{output}/stores").read()
    return stores_df.selectExpr(
        "store_id", *stores.STORE_DETAILS, "first_seen", "fetched_at AS last_seen"
    )
