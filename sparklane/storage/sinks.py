"""Writers for result tables."""

from collections.abc import Iterable
from fnmatch import fnmatch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparklane.storage.files import list_names


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the table. Reruns replace the previous result.

    Raises `FileExistsError` if the folder holds anything other than Parquet part files, such as the job's input.
    """
    if not all(
        fnmatch(name, "part-*.parquet") for name in list_names(rows.sparkSession, path)
    ):
        raise FileExistsError(f"{path} exists and isn't a result table")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_summary(
    spark: SparkSession, metrics: Iterable[dict], schema: str, path: str
) -> DataFrame:
    """Write a few rows of job metrics as a single-file table and return the table."""
    arrow_table = pa.Table.from_pylist(
        list(metrics), to_arrow_schema(StructType.fromDDL(schema))
    )
    return write_table(spark.createDataFrame(arrow_table).coalesce(1), path)


def create_partition_writer(rows: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `rows`."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the Parquet table's partitions that are present in `rows` and return the whole table."""
    create_partition_writer(rows, *partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def rebalance_by(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by `partition_col` so partitioned writes create fewer files. Spark splits skewed keys across tasks."""
    return rows.hint("rebalance", partition_col)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its `batch_id` partition. Retries overwrite the partition, so the write is idempotent."""
    return write_table(rows, f"{path}/batch_id={batch_id}")
