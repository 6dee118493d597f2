"""Schemas and a reader for the archived Parquet tables, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": "line_id bigint, file_name string, landed_at timestamp_ntz, line string",
    "search_engines": "host string, param string",
    "category_lines": "line_no bigint, line string",
    "listing_pages": (
        "page_id bigint, class_one string, class_two string, class_three string, class_four string, "
        "page_no int, fetched_at timestamp_ntz, html string"
    ),
    "edge_lines": "line_no bigint, line string",
    "ip_edge_lines": "line_no bigint, line string",
    "ad_log": (
        "row_id bigint, click int, impression int, display_url string, ad_id bigint, advertiser_id bigint, "
        "ad_depth int, ad_position int, query_id bigint, keyword_id bigint, title_id bigint, "
        "description_id bigint, user_id bigint"
    ),
    "query_tokens": "query_id bigint, tokens string",
    "keyword_tokens": "keyword_id bigint, tokens string",
    "title_tokens": "title_id bigint, tokens string",
    "description_tokens": "description_id bigint, tokens string",
    "user_profiles": "user_id bigint, attrs string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
