"""Changes in search result rankings between consecutive crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklane.operators.columns import union_all
from sparklane.operators.listing.frontier import ITEMS_PER_PAGE
from sparklane.operators.listing.items import complete_goods_ids, with_crawl_date
from sparklane.operators.listing.pages import CLASS_COLUMNS, USABLE
from sparklane.operators.ranking import latest_per_group
from sparklane.storage.workspace import stage


def diff_crawl_snapshots(parsed_pages: DataFrame) -> DataFrame:
    """Return the goods that 'entered' or 'left' a search's results, or moved 'up' or 'down', since `previous_date`.

    A search's daily snapshot is the latest usable page for each page number. Two snapshots are compared only on the
    pages they have in common, so a failed fetch isn't reported as goods leaving. Pages are deduplicated into
    snapshots first, so frequently fetched searches don't cause skew.
    """
    usable = (
        with_crawl_date(parsed_pages)
        .filter(F.col("status") == USABLE)
        .withColumn("listed", complete_goods_ids())
    )
    latest = latest_per_group(
        usable,
        [*CLASS_COLUMNS, "crawl_date", "page_no"],
        ["fetched_at", "page_id"],
        ["listed"],
    )
    numbered = latest.withColumn(
        "crawl_no",
        F.dense_rank().over(Window.partitionBy(*CLASS_COLUMNS).orderBy("crawl_date")),
    )
    page_window = Window.partitionBy(*CLASS_COLUMNS, "page_no").orderBy("crawl_no")
    with_previous = numbered.withColumn(
        "old", F.lag(F.struct("crawl_no", "crawl_date", "listed")).over(page_window)
    )
    common_pages = stage(
        with_previous.filter("old.crawl_no = crawl_no - 1").withColumn(
            "previous_date", F.col("old.crawl_date")
        )
    )

    def explode_ranks(ids_col: str, rank_col: str) -> DataFrame:
        goods = common_pages.select(
            "*", F.posexplode(ids_col).alias("item_pos", "goods_id")
        ).filter("goods_id IS NOT NULL")
        return goods.withColumn(
            rank_col, F.expr(f"{ITEMS_PER_PAGE}L * page_no + item_pos + 1")
        )

    all_ranks = union_all(
        explode_ranks("old.listed", "old_rank"), explode_ranks("listed", "new_rank")
    )
    best_ranks = all_ranks.groupBy(
        *CLASS_COLUMNS, "crawl_date", "goods_id", "previous_date"
    ).agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
    movement = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .when(F.expr("new_rank < old_rank"), "up")
        .when(F.expr("new_rank > old_rank"), "down")
    )
    return best_ranks.withColumn("movement", movement).filter(F.isnotnull("movement"))
