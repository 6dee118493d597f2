"""Global row numbers and running totals without an unpartitioned window.

Each partition is processed independently and then offset by the total of the preceding partitions. Only those
totals, one row per partition, are collected to the driver. Partitions are staged before use, so row positions
stay stable across task retries.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.storage.workspace import stage

_SLICE = "_slice"
_POSITION = "_position"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, output_col: str, start: int = 0, release_shuffles: bool = False
) -> NumberedRows:
    """Assign consecutive row numbers beginning at `start`. Sorted input is numbered in sort order."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    staged = stage(
        df.withColumns({_SLICE: F.spark_partition_id(), _POSITION: position}),
        release_shuffles,
    )
    partition_sizes = dict(staged.groupBy(_SLICE).count().collect())
    row_number = _slice_offset(partition_sizes) + F.col(_POSITION) + start
    return NumberedRows(
        staged.select(*df.columns, row_number.alias(output_col)),
        sum(partition_sizes.values()),
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression in `amounts`.

    `order_by` must uniquely identify each row.
    """
    staged = stage(
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    partition_totals = (
        staged.groupBy(_SLICE)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .collect()
    )
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = {
        name: _slice_offset({row[_SLICE]: row[name] for row in partition_totals})
        for name in amounts
    }
    return staged.withColumns(
        {name: offsets[name] + F.sum(name).over(window) for name in amounts}
    ).drop(_SLICE)


def split_in_order(
    df: DataFrame, key: str, head_size: Callable[[int], int]
) -> tuple[DataFrame, DataFrame]:
    """Split n rows by a unique numeric key into exactly the first `head_size(n)` and the rest. Only the key is sorted."""
    keys, total = number_rows(df.select(key).orderBy(key), "place", start=1)
    cutoff = keys.filter(F.col("place") == head_size(total)).agg(F.max(key)).first()[0]
    in_head = F.lit(False) if cutoff is None else F.col(key) <= cutoff
    return df.filter(in_head), df.filter(~in_head)


def _slice_offset(totals: Mapping[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), F.col(_SLICE)
    )
