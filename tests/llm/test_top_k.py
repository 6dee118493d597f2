"""Test top-k vector search against a brute-force ranking of all scores."""

import math
from random import Random

import pytest

from sparklane.llm import queries, queries_sql
from sparklane.llm.top_k import MAX_SCORE, quantise, search
from tests.llm.corpus import query_sample_table, with_conflicting_columns
from tests.support.compare import assert_rows
from tests.support.tables import make_dataframe

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def expected_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (math.sumprod(*zip(*zip([0, *query], [0, *vector]))), vec_id)
            for vec_id, vector in candidate_rows
        ]
        ranked = sorted(
            (-max(-MAX_SCORE, min(s, MAX_SCORE)), vec_id)
            for s, vec_id in scores
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("k, bins", [(1, 1024), (7, 4), (500, 64)])
def test_search_across_blocks_with_many_tied_scores(spark, no_broadcast, k, bins):
    rng = Random(k)
    rows = [
        (n - 50, [3, 3, -3] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(200)
    ]
    result_df = search(
        make_dataframe(spark, rows[::7], VECTOR_SCHEMA),
        make_dataframe(spark, rows, VECTOR_SCHEMA),
        k,
        block_rows=16,
        bins=bins,
    )
    assert_rows(result_df, expected_top_k(rows[::7], rows, k))


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, []), (3, [5]), (4, [0, 0, 9])]
    valid_rows += [(5, [2**30 + 1, 1]), (6, [2**30 + 3, -1]), (7, [-(2**62)])]
    null_or_duplicate_rows = [
        (None, [1, 1]),
        (8, None),
        (9, [1, None]),
        (1, [1, 2]),
        (3, [6]),
    ]
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, valid_rows + null_or_duplicate_rows, VECTOR_SCHEMA)
    )
    assert_rows(
        search(vectors_df, vectors_df, 3), expected_top_k(valid_rows, valid_rows, 3)
    )


@pytest.mark.parametrize(
    "asked, offered",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0]), (2, [0])])],
)
def test_empty_tables_and_zero_vectors(spark, asked, offered):
    assert_rows(
        search(
            make_dataframe(spark, asked, VECTOR_SCHEMA),
            make_dataframe(spark, offered, VECTOR_SCHEMA),
            2,
        ),
        expected_top_k(asked, offered, 2),
    )


def test_quantise_scales_valid_vectors_and_nulls_invalid_ones(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    vectors_df = make_dataframe(spark, enumerate(vectors), "n int, vector array<float>")
    assert_rows(
        vectors_df.select("n", quantise("vector", 256)),
        enumerate([[128, -1], None, None, None, None, []]),
    )


def test_query_matches_reference(spark, sample_dir):
    expected = query_sample_table(sample_dir, "embeddings", queries_sql.NEAREST_VECTORS)
    assert_rows(queries.nearest_vectors(spark, sample_dir), expected)
