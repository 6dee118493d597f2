"""Extract and validate the items on parsed search pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import strict_cast
from sparklane.operators.listing.pages import CLASS_COLUMNS

# The required fields of a complete item, in validation order, mapped to the SQL expressions that extract them.
REQUIRED_VALUES = {
    "detail_url": "item.detail_url",
    "nid": "item.nid",
    "raw_title": "item.raw_title",
    "user_id": "item.user_id",
    "nick": "item.nick",
    "isTmall": "item.shopcard.isTmall",
    "item_loc": "item.item_loc",
    "shopLink": "item.shopLink",
    "sellerCredit": "item.shopcard.sellerCredit",
    "description": "get(item.shopcard.description, 0)",
    "service": "get(item.shopcard.service, 0)",
    "delivery": "get(item.shopcard.delivery, 0)",
    "view_price": "item.view_price",
    "view_fee": "item.view_fee",
}

# Sort key that orders observations from earliest to latest.
OBSERVATION_ORDER = ("fetched_at", "page_id", "item_pos")
CREDIT_COLUMNS = (
    "seller_credit",
    "score_description",
    "score_service",
    "score_delivery",
)

_PAGE_COLUMNS = ("page_id", "fetched_at", *CLASS_COLUMNS)
_NULL_CHECKS = " ".join(
    f"WHEN {expr} IS NULL THEN '{name}'" for name, expr in REQUIRED_VALUES.items()
)
_MISSING_FIELD = f"CASE {_NULL_CHECKS} END"

# 1-based position of the first incomplete item, or 0 if all items on the page are complete.
_FIRST_BAD_ITEM = (
    f"array_position(transform(items, item -> {_MISSING_FIELD} IS NOT NULL), true)"
)


def with_crawl_date(df: DataFrame) -> DataFrame:
    """Add the `crawl_date` on which a page was fetched."""
    return df.withColumn("crawl_date", F.to_date("fetched_at"))


def extract_complete_items(parsed_pages: DataFrame) -> DataFrame:
    """Return one typed row per complete item, even if other items on its page are incomplete."""
    items = _flatten(
        parsed_pages.select(*_PAGE_COLUMNS, _explode_items("items")).filter(
            f"{_MISSING_FIELD} IS NULL"
        )
    )
    return items.withColumns(
        {name: F.col(name).try_cast("int") for name in CREDIT_COLUMNS}
    ).drop("missing_field")


def complete_goods_ids() -> Column:
    """Return an array of a parsed page's goods ids by position, with null for incomplete items."""
    return F.expr(
        f"transform(items, item -> IF({_MISSING_FIELD} IS NULL, item.nid, NULL))"
    )


def extract_items_through_first_bad(parsed_pages: DataFrame) -> DataFrame:
    """Return each page's items, with their `crawl_date`, up to and including the first incomplete one.

    Only that incomplete item has a non-null `missing_field`.
    """
    truncated_items = F.expr(
        f"slice(items, 1, coalesce(nullif({_FIRST_BAD_ITEM}, 0), array_size(items)))"
    )
    return with_crawl_date(
        _flatten(parsed_pages.select(*_PAGE_COLUMNS, _explode_items(truncated_items)))
    )


def find_rejected_items(parsed_pages: DataFrame) -> DataFrame:
    """Return each incomplete item with its first missing field, whether it truncates its page and how many follow it."""
    pages = parsed_pages.selectExpr(
        "page_id",
        "items",
        f"{_FIRST_BAD_ITEM} AS first_bad",
        "array_size(items) AS item_count",
    )
    checked_items = pages.select(
        "page_id", "first_bad", "item_count", _explode_items("items")
    ).selectExpr(
        "page_id",
        "item_pos",
        "item.nid AS goods_id",
        f"{_MISSING_FIELD} AS missing_field",
        "item_pos + 1 = first_bad AS ends_page",
        "item_count - item_pos - 1 AS items_after",
    )
    return checked_items.filter(F.isnotnull("missing_field"))


def compute_crawl_yield(parsed_pages: DataFrame) -> DataFrame:
    """Count pages, usable pages and items by outcome, per crawl date and top-level category.

    `items_cut_off` counts complete items that produce no records because they follow an incomplete item.
    """
    pages = with_crawl_date(parsed_pages).selectExpr(
        "crawl_date",
        "class_one",
        "array_size(items) AS item_count",
        f"array_size(filter(items, item -> {_MISSING_FIELD} IS NULL)) AS complete",
        f"{_FIRST_BAD_ITEM} AS first_bad",
    )
    return pages.groupBy("crawl_date", "class_one").agg(
        F.expr("count(*) AS pages"),
        F.expr("count(item_count) AS usable_pages"),
        F.expr("zeroifnull(sum(complete)) AS complete_items"),
        F.expr("zeroifnull(sum(item_count - complete)) AS bad_items"),
        F.expr("sum(IF(first_bad > 0, complete - first_bad + 1, 0)) AS items_cut_off"),
    )


def _explode_items(items: Column | str) -> Column:
    return F.posexplode(items).alias("item_pos", "item")


def _parse_price(text: Column) -> Column:
    return strict_cast(text, r"[0-9]{1,10}(?:\.[0-9]{1,2})?", "decimal(12,2)")


def _flatten(items: DataFrame) -> DataFrame:
    fields = {name: F.expr(path) for name, path in REQUIRED_VALUES.items()}
    return items.select(
        "page_id",
        "item_pos",
        "fetched_at",
        *CLASS_COLUMNS,
        fields["nid"].alias("goods_id"),
        fields["raw_title"].alias("goods_name"),
        F.concat(F.lit("http:"), fields["detail_url"]).alias("detail_url"),
        _parse_price(fields["view_price"]).alias("price"),
        _parse_price(fields["view_fee"]).alias("express_price"),
        fields["user_id"].alias("store_id"),
        fields["nick"].alias("store_name"),
        fields["shopLink"].alias("store_url"),
        fields["item_loc"].alias("location_city"),
        fields["isTmall"].cast("int").alias("is_tmall"),
        fields["sellerCredit"].alias("seller_credit"),
        fields["description"].alias("score_description"),
        fields["service"].alias("score_service"),
        fields["delivery"].alias("score_delivery"),
        F.expr(_MISSING_FIELD).alias("missing_field"),
    )
