"""Helpers for building small test tables."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparklane.sources.tables import SCHEMAS


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each named table to `data_dir` as a Parquet file and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land_parquet_file(source_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table]),
        source_dir / f"{len(list(source_dir.iterdir())):04d}.parquet",
    )


def number_lines(lines: Iterable[str]) -> list[tuple[int, str]]:
    return list(enumerate(lines, start=1))
