"""Extract and parse the JSON payload of crawled search pages."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.operators.columns import compute_once

CLASS_COLUMNS = ("class_one", "class_two", "class_three", "class_four")
USABLE = "ok"

# The payload is on its own line, between this prefix and a trailing semicolon.
PAYLOAD_PREFIX = "    g_page_config = "

ITEM_SCHEMA = """struct<
    nid: string, raw_title: string, user_id: string, nick: string, item_loc: string, shopLink: string,
    detail_url: string, view_price: string, view_fee: string,
    shopcard: struct<
        isTmall: boolean, sellerCredit: bigint,
        description: array<bigint>, service: array<bigint>, delivery: array<bigint>
    >
>"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with the `payload` text, its `items` and the page's `status`.

    The status is the first match among 'fetch_failed', 'no_payload', 'bad_json', 'no_list' and 'ok'.
    `items` is null unless the status is 'ok'.

    A payload that doesn't match the schema falls back to a syntax-only check and is then parsed item by
    item, so a type mismatch affects only the item that contains it.
    """
    payload = F.col("payload")
    extracted = _with_payload(pages)
    parsed = compute_once(
        extracted, document=_read_json(payload, _payload_schema(ITEM_SCHEMA))
    )
    matches_schema = F.isnull("document.misfit") & F.isnotnull("document.complete")
    is_valid_field = matches_schema | _read_json(payload)["complete"].isNotNull()
    validated = compute_once(
        parsed, valid=is_valid_field & _is_valid_array_element(payload)
    )
    raw_items = _item_list(_read_json(payload, _payload_schema("string")))
    fallback_items = F.transform(
        raw_items, lambda item_json: F.from_json(item_json, ITEM_SCHEMA)
    )
    items = F.when(matches_schema, _item_list(F.col("document"))).otherwise(
        fallback_items
    )
    with_items = compute_once(validated, items=F.when(F.col("valid"), items))
    status = (
        F.when(F.isnotnull("items"), USABLE)
        .when(F.col("valid"), "no_list")
        .when(payload.isNotNull(), "bad_json")
        .when(F.col("fetched"), "no_payload")
        .otherwise("fetch_failed")
    )
    return with_items.withColumn("status", status).drop("fetched", "document", "valid")


def page_status(parsed_pages: DataFrame) -> DataFrame:
    """Replace `items` with `payload_chars` and `item_count` in the output of `parse_pages`."""
    return parsed_pages.withColumns(
        {"payload_chars": F.length("payload"), "item_count": F.array_size("items")}
    ).drop("items")


def filter_by_crawl_dates(pages: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter pages to the given crawl dates, so that a load doesn't overwrite another day with its late-arriving pages."""
    return pages.filter(F.to_date("fetched_at").isin(*dates))


def _with_payload(pages: DataFrame) -> DataFrame:
    """Extract `payload` from `html`. Only line feeds end a line, since titles may contain other Unicode separators."""
    text = F.concat(F.lit("\n"), "html")
    prefix = F.lit(f"\n{PAYLOAD_PREFIX}")
    rest_of_line = F.when(
        text.contains(prefix),
        F.substring_index(F.split_part(text, prefix, F.lit(2)), "\n", 1),
    )
    extracted = compute_once(pages, fetched=F.isnotnull("html"), rest=rest_of_line)
    return compute_once(extracted, payload=F.left("rest", F.length("rest") - 1)).drop(
        "html", "rest"
    )


def _payload_schema(item_type: str) -> str:
    return f"page struct<mods: struct<itemlist: struct<data: struct<auctions: array<{item_type}>>>>>, misfit string"


def _item_list(document: Column) -> Column:
    return document["page"]["mods"]["itemlist"]["data"]["auctions"]


def _read_json(payload: Column, *fields: str) -> Column:
    """Parse the payload as the `page` field of a wrapper object. `complete` is null if the wrapped JSON is malformed.

    `from_json` ignores trailing text after the first value, so the wrapper ends with `complete` as a sentinel.
    """
    wrapped = F.concat(F.lit('{"page":'), payload, F.lit(',"complete":true}'))
    return F.from_json(wrapped, ", ".join([*fields, "complete boolean"]), _STRICT_JSON)


def _is_valid_array_element(payload: Column) -> Column:
    """Check that the payload parses as one array element. Only a single JSON value is valid both there and in an object."""
    return F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))).eqNullSafe(1)
