"""Goods tables and reports, built from the item observations returned by `extract_complete_items`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklane.functions.text import ALL
from sparklane.operators.listing.items import OBSERVATION_ORDER, with_crawl_date
from sparklane.operators.listing.pages import CLASS_COLUMNS
from sparklane.operators.ranking import latest_per_group

CATEGORY_TREE = CLASS_COLUMNS[:3]
GOODS_DETAILS = ("goods_name", "store_id", *CATEGORY_TREE, "price")

# The relative rank error of the approximate quantiles is about 1 / accuracy.
_PRICE_ACCURACY = 2_000


def build_daily_sales(items: DataFrame) -> DataFrame:
    """Return each product's latest store, prices and URL per crawl date, with the observation count as `sightings`."""
    offer_cols = ("store_id", "price", "express_price", "detail_url")
    daily_latest = latest_per_group(
        with_crawl_date(items),
        ["goods_id", "crawl_date"],
        OBSERVATION_ORDER,
        offer_cols,
        sightings=F.count("*"),
    )
    return daily_latest.drop(*OBSERVATION_ORDER)


def find_price_changes(sales: DataFrame) -> DataFrame:
    """Find the dates in the output of `build_daily_sales` on which a price differs from the last known one.

    The input has one row per product and date, so window partitions stay small even for frequently observed products.
    """
    window = Window.partitionBy("goods_id").orderBy("crawl_date")
    with_previous = sales.filter(F.isnotnull("price")).select(
        "goods_id",
        "crawl_date",
        "store_id",
        F.lag("crawl_date").over(window).alias("previous_date"),
        F.lag("price").over(window).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    ratio = F.expr("try_divide(double(new_price - old_price), double(old_price))")
    return with_previous.filter("new_price <> old_price").withColumn(
        "change_ratio", ratio
    )


def to_goods_observations(items: DataFrame) -> DataFrame:
    """Project each observation to the schema of the current goods table."""
    tracking_exprs = ("fetched_at AS first_seen", "1L AS sightings")
    return items.selectExpr(
        "goods_id", *OBSERVATION_ORDER, *GOODS_DETAILS, *tracking_exprs
    )


def category_rollup(items: DataFrame) -> DataFrame:
    """Roll up goods, stores and prices at every category `tree_depth`. Each product counts in its latest category."""
    goods = latest_per_group(
        items,
        ["goods_id"],
        OBSERVATION_ORDER,
        [*CATEGORY_TREE, "store_id", "is_tmall", "price"],
    )
    groups = goods.rollup(*CATEGORY_TREE).agg(
        (len(CATEGORY_TREE) - F.bit_count(F.grouping_id())).alias("tree_depth"),
        F.count("*").alias("goods_count"),
        F.count_distinct("store_id").alias("store_count"),
        F.sum("is_tmall").alias("tmall_goods"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias(
            "mean_price"
        ),
    )
    labelled = groups.fillna(ALL, subset=list(CATEGORY_TREE))
    return labelled.select("tree_depth", *labelled.drop("tree_depth").columns)


def estimate_price_quantiles(items: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of listed prices per top-level category and crawl date."""
    # Use integer cents so that the quantile sketch returns prices without loss of precision.
    cents = F.percentile_approx(
        (F.col("price") * 100).cast("bigint"), [0.1, 0.5, 0.9], _PRICE_ACCURACY
    )
    quantile_cols = (
        (cents[index].cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias(name)
        for index, name in enumerate(("p10", "p50", "p90"))
    )
    priced_items = with_crawl_date(items).filter(F.isnotnull("price"))
    return priced_items.groupBy("class_one", "crawl_date").agg(
        F.count("*").alias("row_count"), *quantile_cols
    )
