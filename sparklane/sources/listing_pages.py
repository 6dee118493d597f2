"""Readers for captured search pages: `page_id`, four category columns, `page_no`, `fetched_at` and `html`.

A crawler delivers captures as JSON Lines, Parquet or HTML. The "html" format has one file per page, at
`class_one=../class_two=../class_three=../class_four=../page_no=../<page_id>.html`, and uses the file's modification
time as the fetch time. Text files may be gzipped.

Corrupt files and malformed records are skipped rather than failing the job. The affected pages have no usable
capture, so the next crawl refetches them. Use `find_skipped_captures` to see what was skipped.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sparklane.operators.columns import compute_once
from sparklane.sources.damage import find_corrupt_files
from sparklane.sources.folders import WatchedFolder
from sparklane.sources.tables import SCHEMAS

_HTML_FILE_SCHEMA = "value string, class_one string, class_two string, class_three string, class_four string, page_no int"
_IGNORE_CORRUPT_OPTIONS = {"ignoreCorruptFiles": "true"}
_VALID_KEY_CONDITION = "page_id IS NOT NULL AND fetched_at IS NOT NULL"


def read_pages(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read the captures at `path`, skipping unreadable ones."""
    return _read_captures(spark.read, path, file_format).filter(_VALID_KEY_CONDITION)


def stream_pages(spark: SparkSession, folder: WatchedFolder) -> DataFrame:
    """Stream JSON Lines or Parquet captures as they arrive in `folder`."""
    return folder.rows(
        spark, SCHEMAS["listing_pages"], **_IGNORE_CORRUPT_OPTIONS
    ).filter(_VALID_KEY_CONDITION)


def find_skipped_captures(
    spark: SparkSession, path: str, file_format: str = "json", stream: bool = False
) -> DataFrame:
    """Return the `file`, `fault` and `detail` of each input the readers skip, as a batch or streaming DataFrame.

    For a 'damaged_file', `detail` is the read error. For an 'unreadable_capture' (a record missing its ID or fetch
    time), it is the raw text.
    """

    def create_reader() -> DataFrameReader | DataStreamReader:
        return spark.readStream if stream else spark.read

    if file_format == "json":
        lines = (
            create_reader()
            .options(**_IGNORE_CORRUPT_OPTIONS)
            .text(path)
            .filter("trim(value) <> ''")
        )
        raw_df = lines.selectExpr("_metadata.file_path AS file", "value AS detail")
        captures = compute_once(
            raw_df, page=F.from_json("detail", SCHEMAS["listing_pages"])
        ).select("*", "page.*")
    else:
        pages = _read_captures(create_reader(), path, file_format)
        captures = pages.selectExpr(
            "*", "_metadata.file_path AS file", "html AS detail"
        )
    invalid_df = captures.filter(f"NOT ({_VALID_KEY_CONDITION})").selectExpr(
        "file", "'unreadable_capture' AS fault", "detail"
    )
    return invalid_df.union(
        find_corrupt_files(create_reader(), path, file_format).selectExpr(
            "file", "'damaged_file'", "error"
        )
    )


def _read_captures(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    lenient_reader = reader.options(**_IGNORE_CORRUPT_OPTIONS)
    if file_format != "html":
        return (
            lenient_reader.schema(SCHEMAS["listing_pages"])
            .format(file_format)
            .load(path)
        )
    files = lenient_reader.schema(_HTML_FILE_SCHEMA).text(path, wholetext=True)
    metadata_columns = {
        "page_id": F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint"),
        "fetched_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    }
    return files.withColumns(metadata_columns).withColumnRenamed("value", "html")
