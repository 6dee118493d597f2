"""Term frequencies and match counts for token arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_matching_pairs(left: Column | str, right: Column | str) -> Column:
    """Count pairs of equal tokens across two arrays. For example, [a, a, b] and [a, b, b] have 4.

    Iterates over only the tokens common to both arrays and sums the products of their counts.
    """
    return F.aggregate(
        F.array_intersect(left, right),
        F.lit(0).cast("bigint"),
        lambda acc, token: acc
        + _count_occurrences(left, token).cast("bigint")
        * _count_occurrences(right, token),
    )


def term_frequencies(tokens: Column) -> Column:
    """Return each distinct token (`term`) with its count (`amount`). Only arrays with duplicates are sorted."""
    unit_counts = F.arrays_zip(
        tokens.alias("term"), F.array_repeat(F.lit(1), F.size(tokens)).alias("amount")
    )
    all_distinct = F.size(F.array_distinct(tokens)) == F.size(tokens)
    return F.when(all_distinct, unit_counts).otherwise(
        _evaluate_once(F.sort_array(tokens), _run_length_encode)
    )


def _run_length_encode(ordered: Column) -> Column:
    """Run-length encode a sorted token array as (`term`, `amount`) structs."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            start = F.zeroifnull(F.get(run_ends, run_index - 1))
            return F.struct(
                F.get(ordered, start).alias("term"), (end - start).alias("amount")
            )

        return F.transform(run_ends, encode_run)

    boundaries = F.transform(
        ordered,
        lambda token, i: F.when(~token.eqNullSafe(F.get(ordered, i + 1)), i + 1),
    )
    return _evaluate_once(F.array_compact(boundaries), encode_runs)


def _count_occurrences(tokens: Column | str, token: Column) -> Column:
    return F.size(tokens) - F.size(F.array_remove(tokens, token))


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once rather than for every element that `fn` iterates over."""
    return F.get(F.transform(F.array(value), fn), 0)
