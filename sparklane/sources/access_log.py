"""Access log readers that return `line_id`, `file_name`, `landed_at` and `line`.

A log shipper delivers these four columns as JSON Lines or Parquet. The "text" format is the raw web server log:
`file_name` and `landed_at` come from the file's name and modification time, and `line_id` is null. Malformed JSON
lines are treated as raw text lines, so they are counted and quarantined rather than dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.operators.columns import compute_once
from sparklane.sources.folders import WatchedFolder
from sparklane.sources.tables import SCHEMAS
from sparklane.sources.text_files import read_lines

# Common search engine hosts, mapped to the query parameter that holds the search keyword.
DEFAULT_SEARCH_ENGINES = {
    "www.google.cn": "q",
    "www.yahoo.com": "p",
    "cn.bing.com": "q",
    "www.baidu.com": "wd",
    "www.sogou.com": "query",
}

_TEXT_FORMATS = ("text", "json")


def read_log(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read the log files at `path`."""
    if file_format in _TEXT_FORMATS:
        return _parse_text_lines(read_lines(spark, path), file_format)
    return spark.read.schema(SCHEMAS["access_log"]).format(file_format).load(path)


def stream_log(spark: SparkSession, folder: WatchedFolder) -> DataFrame:
    """Stream log files as they arrive in `folder`."""
    if folder.file_format in _TEXT_FORMATS:
        return _parse_text_lines(folder.lines(spark), folder.file_format)
    return folder.rows(spark, SCHEMAS["access_log"])


def read_search_engines(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the Parquet table of `host` and `param` at `path`, or return the default engines if no path is given."""
    if path:
        return spark.read.schema(SCHEMAS["search_engines"]).parquet(path)
    values = ", ".join(map(repr, DEFAULT_SEARCH_ENGINES.items()))
    return spark.sql(f"SELECT * FROM VALUES {values} AS engines(host, param)")


def _parse_text_lines(lines: DataFrame, file_format: str) -> DataFrame:
    raw_df = lines.selectExpr(
        "CAST(NULL AS bigint) AS line_id",
        "_metadata.file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS landed_at",
        "line",
    )
    if file_format == "text":
        return raw_df
    parsed_df = compute_once(raw_df, shipped=F.from_json("line", SCHEMAS["access_log"]))
    return parsed_df.select(
        *(F.coalesce(f"shipped.{name}", name).alias(name) for name in raw_df.columns)
    )
