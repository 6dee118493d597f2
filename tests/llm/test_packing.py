"""Tests for sequence packing: plan validity, packing efficiency and lossless round trips of token IDs."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklane.llm import packing, queries
from sparklane.llm.packing_plan import SubsetSumIndex, plan_sequences
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import encode_with_reference
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(rows):
    for doc_id, text in rows:
        token_ids = [*encode_with_reference(text), 2]
        boundaries = [
            0,
            *range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, struct.pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


def count_contiguous_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_assigns_every_piece_and_is_no_worse_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 30)
    assigned_counts = Counter()
    for layout, num_sequences in plan.items():
        assert 0 < sum(length * count for length, count in layout) <= 30
        assigned_counts.update(
            {length: count * num_sequences for length, count in layout}
        )
    assert assigned_counts == Counter(lengths) and plan.total() <= best_fit_decreasing(
        lengths, 30
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=8), st.integers(1, 12), st.integers(1, 3))
def test_subset_sum_index_finds_complement_iff_one_exists(
    lengths, target_sum, subset_size
):
    complement = SubsetSumIndex(Counter(lengths), 12).take_complement(
        target_sum, subset_size
    )
    valid_subsets = {
        tuple(sorted(subset))
        for subset in combinations(lengths, subset_size)
        if sum(subset) == target_sum
    }
    assert (
        tuple(sorted(complement)) in valid_subsets
        if valid_subsets
        else complement is None
    )


def test_complement_packing_outperforms_best_fit_at_any_scale():
    assert best_fit_decreasing([5, 4, 3, 3, 3, 2], 10) == 3
    assert plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10).total() == 2
    assert (
        plan_sequences({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10).total()
        == 2 * 10**12
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    full_capacity_row = (99, " a" * 1023)
    rows = [*make_edge_case_rows(), full_capacity_row, (100, " a" * 1024)]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows))
    count_contiguous_sequences(packed_df, 1024)
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_handles_skewed_lengths_and_conflicting_columns(spark, no_broadcast):
    rng = Random(0)
    rows = [(n, 0, 16 if n % 3 == 0 else rng.randint(1, 64)) for n in range(3000)] + [
        (1, 0, None),
        (2, 0, 0),
    ]
    pieces_df = make_dataframe(spark, rows, PIECE_SCHEMA).selectExpr(
        "*", "'mine' AS row", "'mine' AS rank", "'old' AS offset"
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*row, "mine", "mine") for row in rows[:3000]],
    )
    assert count_contiguous_sequences(packed_df, 64) <= best_fit_decreasing(
        [row[2] for row in rows[:3000]], 64
    )


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert (
        packing.pack_pieces(packing.tokenize_and_split(documents(spark, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(make_dataframe(spark, [(1, 0, 9)], PIECE_SCHEMA), 8)


def test_packed_pieces_query_matches_reference(spark, sample_dir):
    pieces = list(
        expected_pieces(
            collect_sorted_rows(
                read_sample_table(spark, sample_dir, "documents"), "doc_id", "text"
            )
        )
    )
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert count_contiguous_sequences(packed_df, 1024) <= 1.02 * math.ceil(
        sum(piece[3] for piece in pieces) / 1024
    )
