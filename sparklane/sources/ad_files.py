"""Readers for the ad click log and its five lookup files, stored as TSV files in one folder."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.functions.text import split_literal, split_fields
from sparklane.operators.clicks.ad_log import TOO_FEW_FIELDS, VALID, row_status
from sparklane.operators.clicks.lookups import Lookups, deduplicate_lookups
from sparklane.operators.columns import compute_once
from sparklane.sources.folders import WatchedFolder
from sparklane.sources.tables import SCHEMAS
from sparklane.sources.text_files import (
    read_lines,
    read_numbered_lines,
    split_key,
    format_tsv_line,
)

# File names from the KDD Cup 2012 click dataset, whose layout these jobs expect.
DEFAULT_LOG_FILE = "training.txt"
LOOKUP_FILES = {
    "query": "queryid_tokensid.txt",
    "keyword": "purchasedkeywordid_tokensid.txt",
    "title": "titleid_tokensid.txt",
    "description": "descriptionid_tokensid.txt",
    "user": "userid_profile.txt",
}

_LOG_FIELDS = dict(field.split() for field in SCHEMAS["ad_log"].split(", ")[1:])


class AdData(NamedTuple):
    """An ad log and its lookup tables, which have one row per ID."""

    log: DataFrame
    lookups: Lookups


def read_ad_files(
    spark: SparkSession,
    data_dir: str,
    log_file: str = DEFAULT_LOG_FILE,
    prenumbered: bool = False,
    any_ids: bool = False,
) -> AdData:
    """Read the ad log and its five lookup files from `data_dir`."""
    return AdData(
        read_ad_log(spark, f"{data_dir}/{log_file}", prenumbered, any_ids),
        read_lookups(spark, data_dir),
    )


def read_ad_log(
    spark: SparkSession, path: str, prenumbered: bool = False, any_ids: bool = False
) -> DataFrame:
    """Read the log's twelve fields, with the line number as `row_id`. Empty or unparseable fields are null.

    Numbering lines requires staging a copy of the log. Jobs that only need unique IDs can set `any_ids` to derive
    them from each line's input split and position within it instead, which is stable across task retries.
    """
    if any_ids and not prenumbered:
        lines = read_lines(spark, path).withColumn(
            "line_no", F.monotonically_increasing_id()
        )
    else:
        lines = read_numbered_lines(spark, path, prenumbered)
    return _parse_log_fields(compute_once(lines, row_id=F.col("line_no"))).select(
        "row_id", *_LOG_FIELDS
    )


def read_lookups(spark: SparkSession, data_dir: str, *sources: str) -> Lookups:
    """Read the lookup files for `sources` (all five by default). Each line holds an ID, a tab and a text value."""
    raw_lookups = {}
    for source in sources or LOOKUP_FILES:
        lines = read_lines(spark, f"{data_dir}/{LOOKUP_FILES[source]}")
        raw_lookups[source] = split_key(lines, f"{source}_id", "text").filter(
            F.isnotnull(f"{source}_id")
        )
    return deduplicate_lookups(raw_lookups)


def stream_ad_log(spark: SparkSession, folder: WatchedFolder) -> DataFrame:
    """Stream log files as they arrive, adding `file_name`, `status` and `raw_line` (null when the status is 'ok').

    Text lines contain only the twelve fields, so their `row_id` is null. A line with fewer fields, ignoring trailing
    empty ones, gets the status 'too_few_fields'. All other rows are validated by `row_status`.
    """
    if folder.file_format == "text":
        df = _parse_log_fields(folder.lines(spark)).withColumn(
            "row_id", F.lit(None).cast("bigint")
        )
        has_too_few_fields = F.size(split_fields(F.col("line"), "\t")) < len(
            _LOG_FIELDS
        )
    else:
        df = folder.rows(spark, SCHEMAS["ad_log"]).select(
            "*", "_metadata", format_log_line()
        )
        has_too_few_fields = F.lit(False)
    validated_df = df.withColumn(
        "status", F.when(has_too_few_fields, TOO_FEW_FIELDS).otherwise(row_status())
    )
    raw_line = F.when(F.col("status") != VALID, F.col("line")).alias("raw_line")
    return validated_df.select(
        "row_id", *_LOG_FIELDS, "_metadata.file_name", "status", raw_line
    )


def format_log_line() -> Column:
    """Serialise the log fields into a TSV `line` column, removing tabs and line breaks from the values."""
    return format_tsv_line(
        *(F.translate(F.col(name).cast("string"), "\t\n\r", "") for name in _LOG_FIELDS)
    ).alias("line")


def _parse_log_fields(lines: DataFrame) -> DataFrame:
    typed_columns = {
        name: F.get("values", index).try_cast(dtype)
        for index, (name, dtype) in enumerate(_LOG_FIELDS.items())
    }
    return compute_once(
        compute_once(lines, values=split_literal("line", "\t")), **typed_columns
    )
