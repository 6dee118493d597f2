"""Cube aggregations with exact distinct counts."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import ALL


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute sums and distinct counts for every subset of the dimensions, labelling rolled-up dimensions '(all)'.

    Dimensions must be string columns. Neither they nor the columns in `distinct` may contain nulls.

    `cube` with `count_distinct` expands every input row once per grouping set and counted column. This function
    first pre-aggregates to the distinct values at the finest grain and expands only those to coarser grouping sets.
    """
    distinct_cols = list(distinct.values())
    pre_agg = df.groupingSets(
        [[*dimensions, column] for column in distinct_cols], *dimensions, *distinct_cols
    ).agg(*(F.sum(measure).alias(name) for name, measure in sums.items()))
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    expanded = pre_agg.groupingSets(
        [[*subset, *distinct_cols] for subset in subsets], *dimensions, *distinct_cols
    ).agg(*(F.sum(name).alias(name) for name in sums))
    # Each input row contributes once per counted column, so sum only the first copy to avoid double counting.
    is_first_copy = F.col(distinct_cols[0]).isNotNull()
    totals = expanded.groupBy(*dimensions).agg(
        *(F.sum(F.when(is_first_copy, F.col(name))).alias(name) for name in sums),
        *(F.count(column).alias(name) for name, column in distinct.items()),
    )
    return totals.fillna(ALL, subset=list(dimensions))
