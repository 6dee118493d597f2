"""Readers and writers for plain or compressed UTF-8 text files. LF is the only line separator."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklane.functions.text import substring_after
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import stage

LINE_FEED = "\n"

# Spark's default JSON format truncates timestamps to milliseconds.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a single `line` column."""
    return spark.read.text(path, lineSep=LINE_FEED).select(F.col("value").alias("line"))


def split_key(lines: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Split each line at its first tab into an integer key and a text value. Unparseable keys are null."""
    key = F.substring_index("line", "\t", 1).try_cast("bigint")
    return lines.select(
        key.alias(key_col), substring_after("line", "\t").alias(value_col)
    )


def read_numbered_lines(
    spark: SparkSession, path: str, prenumbered: bool = False
) -> DataFrame:
    """Read each `line` with a 1-based `line_no` that continues across files in name order.

    With `prenumbered`, lines already start with their number and a tab, as written by `cat -n`.
    Otherwise, input splits are read in parallel and each is offset by the total line count of the preceding splits.
    Only those counts, one row per split, are shuffled to a single partition.
    """
    if prenumbered:
        return split_key(read_lines(spark, path), "line_no", "line")
    split_id = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = spark.read.text(path, lineSep=LINE_FEED).select(
        split_id.alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    lines = stage(indexed_df)
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("size"), F.max("position").alias("last_position")
    )
    offset = F.sum("size").over(Window.orderBy("split")) - F.col("last_position")
    lines_with_offsets = join_lookups(
        lines,
        stage(split_stats.select("split", offset.alias("shift"))),
        spread_by="position",
    )
    return lines_with_offsets.select(
        (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def write_lines(
    rows: DataFrame, line_col: Column | str, path: str, compression: str | None = None
) -> None:
    """Write one text line per row."""
    rows.select(line_col).write.text(path, compression, lineSep=LINE_FEED)


def format_tsv_line(*columns: Column) -> Column:
    """Concatenate columns into an unquoted TSV line, with nulls as empty fields."""
    return F.concat_ws(
        "\t", *(F.coalesce(column.cast("string"), F.lit("")) for column in columns)
    )


def write_tab_separated(
    rows: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write each row as one TSV line, formatted by `format_tsv_line`."""
    write_lines(rows, format_tsv_line(*map(F.col, rows.columns)), path, compression)


def write_json_lines(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write one JSON object per row."""
    rows.write.option("timestampNTZFormat", _JSON_TIME_FORMAT).json(
        path, compression=compression
    )
