"""Helpers for adding columns to a DataFrame while preserving its other columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparklane.operators.columns import compute_once
from sparklane.shipping import ship_library

ROW_KEY = "row_key"

_ROWS_PER_BATCH = 256

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(*content_cols: Column | str) -> Column:
    """Build a composite key of `doc_id` and a content hash, which distinguishes documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*content_cols).alias("content")
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_row_key(
    docs_df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join `results_df`, which must have one row per `ROW_KEY`, to the documents on `join_key`.

    The key is computed before the join, so the text is only shuffled if it is used downstream.
    """
    result_cols = [name for name in results_df.columns if name != ROW_KEY]
    key_col = temp_column_name()
    struct_col = temp_column_name()
    lookup_df = results_df.select(
        F.col(ROW_KEY).alias(key_col), F.struct(*result_cols).alias(struct_col)
    )
    joined_df = docs_df.withColumn(key_col, join_key).join(lookup_df, key_col, "left")
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in result_cols}
    ).drop(key_col, struct_col)


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    input_col: Column,
    **output_types: str,
) -> DataFrame:
    """Add the columns in `output_types` by applying `compute` to Arrow batches of `input_col`.

    Only `input_col` is serialized to Python, and only once, regardless of later filters on the new columns.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in output_types.items())}>"
    )
    def compute_udf(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(values), list(output_types))

    result_col = temp_column_name()
    result_df = compute_once(
        df.withColumn(result_col, compute_udf(input_col)),
        **{f"{result_col}_once": F.col(result_col)},
    )
    output_cols = {name: F.col(f"{result_col}_once")[name] for name in output_types}
    return result_df.withColumns(output_cols).drop(result_col, f"{result_col}_once")


def with_streamed_arrow_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Iterator[list[pa.Array]]],
    input_col: Column,
    **output_types: str,
) -> DataFrame:
    """Like `with_arrow_columns`, but for large results: `compute` yields small chunks that are emitted immediately.

    This requires serializing the other columns through Python as well.
    """

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for results in compute(batch["source"]):
                yield pa.record_batch(
                    [batch["row"].slice(offset, len(results[0])), *results],
                    ["row", *output_types],
                )
                offset += len(results[0])

    new_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )
    nested_df = df.select(F.struct("*").alias("row"), input_col.alias("source"))
    result_df = map_batches(
        nested_df, append_columns, StructType([nested_df.schema["row"], *new_fields])
    )
    merged_row = reduce(
        lambda row, name: row.withField(name, F.col(name)), output_types, F.col("row")
    )
    return result_df.select(merged_row.alias("row")).select("row.*")


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply `transform` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches`, but pass each partition's rows as tuples, for row-wise work such as file access."""
    record_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return map_batches(
        df,
        lambda batches: _tuples_to_batches(
            transform(_batches_to_tuples(batches)), record_type
        ),
        schema,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows with the lowest `key_col` hashes, sorting only about twice that many."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2.0**53
    candidates_df = df.where(
        normalized_hash < (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates_df.distinct().orderBy(normalized_hash).limit(max_rows)


def _batches_to_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _ROWS_PER_BATCH).columns
                )
            )


def _tuples_to_batches(rows: Iterator[tuple], record_type: pa.StructType) -> Batches:
    return (
        pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )
