"""Store tables and reports, built from the item observations returned by `extract_complete_items`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklane.operators.listing.items import (
    CREDIT_COLUMNS,
    OBSERVATION_ORDER,
    with_crawl_date,
)
from sparklane.operators.listing.records import RECORD_KINDS, gives
from sparklane.operators.ranking import latest_per_group, top_per_group
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import stage

STORE_DETAILS = ("store_name", "is_tmall", "location_city", *CREDIT_COLUMNS)
TOP_STORES = 10


def to_store_observations(items: DataFrame) -> DataFrame:
    """Project each observation to the schema of the current stores table."""
    return items.selectExpr(
        "store_id", *OBSERVATION_ORDER, *STORE_DETAILS, "fetched_at AS first_seen"
    )


def build_credit_history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each store's credit, with `valid_from`, an exclusive `valid_to` and `days_seen`.

    Observations are first deduplicated to one per store and date, so window partitions stay small for large stores.
    """
    daily_latest = latest_per_group(
        with_crawl_date(items),
        ["store_id", "crawl_date"],
        OBSERVATION_ORDER,
        CREDIT_COLUMNS,
    )
    window = Window.partitionBy("store_id").orderBy("crawl_date")
    credit = F.struct(*CREDIT_COLUMNS)
    flagged = daily_latest.withColumns(
        {
            "starts_version": ~credit.eqNullSafe(F.lag(credit).over(window)),
            "days_left": F.count("*").over(Window.partitionBy("store_id"))
            - F.row_number().over(window)
            + 1,
        }
    )
    return flagged.filter("starts_version").select(
        "store_id",
        F.col("crawl_date").alias("valid_from"),
        F.lead("crawl_date").over(window).alias("valid_to"),
        *CREDIT_COLUMNS,
        (F.col("days_left") - F.lead("days_left", default=0).over(window))
        .cast("int")
        .alias("days_seen"),
    )


def get_top_stores(items: DataFrame, top_n: int = TOP_STORES) -> DataFrame:
    """Return the stores with the most distinct goods in each category, with their latest name and credit.

    `share` is the fraction of the category's distinct goods that the store offers.
    """
    category_cols = ["class_one", "class_two"]
    detail_cols = ["store_name", "seller_credit"]
    observations = stage(
        items.select(
            *category_cols, "store_id", "goods_id", *OBSERVATION_ORDER, *detail_cols
        )
    )
    stores = latest_per_group(
        observations, ["store_id"], OBSERVATION_ORDER, detail_cols
    ).drop(*OBSERVATION_ORDER)
    goods_per_store = observations.groupBy(*category_cols, "store_id").agg(
        F.count_distinct("goods_id").alias("goods_count")
    )
    category_sizes = observations.groupBy(*category_cols).agg(
        F.count_distinct("goods_id").alias("category_goods")
    )
    enriched = join_lookups(goods_per_store, stores, spread_by=F.struct(*category_cols))
    ranked = top_per_group(
        enriched,
        category_cols,
        [F.desc("goods_count"), F.desc("seller_credit"), "store_id"],
        top_n,
    )
    share = (F.col("goods_count") / F.col("category_goods")).alias("share")
    return ranked.join(category_sizes, category_cols).select(
        *category_cols, "place", "store_id", *detail_cols, "goods_count", share
    )


def build_city_report(items: DataFrame) -> DataFrame:
    """Aggregate store counts, goods counts and mean ratings by city and Tmall status.

    Takes the output of `extract_items_through_first_bad`. Each store counts once, using its latest store record and
    its latest credit record, if any. All three record kinds are aggregated together to avoid joins.
    """
    has_goods, has_store, has_credit = map(gives, RECORD_KINDS)
    store_goods = items.groupBy(
        "store_id", F.when(has_goods, F.col("goods_id")).alias("goods_id")
    ).agg(
        F.max(
            F.when(has_store, F.struct(*OBSERVATION_ORDER, "location_city", "is_tmall"))
        ).alias("store"),
        F.max(F.when(has_credit, F.struct(*OBSERVATION_ORDER, *CREDIT_COLUMNS))).alias(
            "credit"
        ),
    )
    stores = store_goods.groupBy("store_id").agg(
        F.count("goods_id").alias("goods"),
        F.max("store").alias("store"),
        F.max("credit").alias("credit"),
    )
    by_city = stores.filter(F.isnotnull("store")).groupBy(
        "store.location_city", "store.is_tmall"
    )
    return by_city.agg(
        F.count("*").alias("store_count"),
        F.sum("goods").alias("goods_count"),
        F.count("credit").alias("rated_stores"),
        *(
            F.avg(f"credit.{name}").alias(f"mean_{name.partition('_')[2]}")
            for name in CREDIT_COLUMNS
        ),
    )
