"""Build the crawl frontier: the search URLs to fetch. This module does no fetching itself."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import split_literal
from sparklane.functions.urls import percent_encode
from sparklane.operators.listing.pages import CLASS_COLUMNS, USABLE
from sparklane.operators.ranking import latest_per_group

DEFAULT_PAGE_COUNT = 3

# The shop's base search URL, its pagination offset parameter and its page size.
SEARCH_URL = "http://s.shop.example/search?q="
OFFSET_PARAMETER = "&bcoffset=1&s="
ITEMS_PER_PAGE = 44


def parse_categories(lines: DataFrame) -> DataFrame:
    """Parse the four category levels after the code on each tab-separated line, and flag valid lines as `accepted`."""
    fields = split_literal(F.btrim("line", F.lit(string.whitespace)), "\t")
    parsed = lines.withColumns(
        {
            name: F.get(fields, index)
            for index, name in enumerate(CLASS_COLUMNS, start=1)
        }
    )
    return parsed.withColumn("accepted", F.isnotnull(CLASS_COLUMNS[-1]))


def build_search_urls(
    categories: DataFrame,
    page_count: int = DEFAULT_PAGE_COUNT,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Build one `url` per category `line_no` and `page_no`, querying the two most specific category levels."""
    if page_count < 1:
        raise ValueError(f"page_count must be at least 1, not {page_count}")
    page_no = F.col("page_no")
    pages = categories.select(
        "line_no",
        F.explode(F.expr(f"sequence(0, {page_count - 1})")).alias("page_no"),
        *CLASS_COLUMNS,
    )
    query = percent_encode(F.concat_ws(" ", "class_three", "class_four"))
    offset = F.when(
        page_no > 0, F.concat(F.lit(OFFSET_PARAMETER), page_no * ITEMS_PER_PAGE)
    ).otherwise("")
    return pages.withColumn("url", F.concat(F.lit(search_url), query, offset))


def find_remaining_urls(
    categories: DataFrame,
    parsed_pages: DataFrame,
    page_count: int = DEFAULT_PAGE_COUNT,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Return the URLs that have no usable page yet, with their attempts so far. Categories are deduplicated."""
    join_keys = [*CLASS_COLUMNS, "page_no"]
    frontier = build_search_urls(
        categories.groupBy(*CLASS_COLUMNS).agg(F.min("line_no").alias("line_no")),
        page_count,
        search_url,
    )
    attempts = latest_per_group(
        parsed_pages,
        join_keys,
        order=["fetched_at", "page_id"],
        values=["status"],
        attempts=F.count("*"),
        done=F.bool_or(F.col("status") == USABLE),
    )
    remaining = frontier.join(attempts, join_keys, "left").filter("done IS NOT TRUE")
    return remaining.selectExpr(
        "line_no",
        "page_no",
        "url",
        "coalesce(attempts, 0) AS attempts",
        "fetched_at AS last_attempt_at",
        "status AS last_status",
    )
