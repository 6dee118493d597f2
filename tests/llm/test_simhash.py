"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from sparklane.llm import queries
from sparklane.llm.components import find_connected_components
from sparklane.llm.simhash import (
    build_similarity_edges,
    deduplicate,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.graphs import components
from tests.support.tables import make_dataframe


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b, 1)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_components(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    roots = {fp: fp for fp in distinct_fingerprints} | components(
        find_near_duplicate_pairs(distinct_fingerprints)
    )
    descending_rows = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[fp]: doc_id for doc_id, fp in descending_rows}
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp])) for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("distance, bucket_members", [(3, 2048), (3, 24), (1, 2)])
def test_components_match_brute_force_even_with_oversized_buckets(
    spark, no_broadcast, distance, bucket_members
):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    base_fingerprints = [centres[0]] * 300 + centres * 8
    fingerprints = {
        to_signed_int64(
            fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for fp in base_fingerprints
    }
    edges = collect_sorted_rows(
        build_similarity_edges(
            make_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
            distance,
            bucket_members,
        )
    )
    assert components([(*edge, 1) for edge in edges]) == components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_emits_at_most_one_edge_per_member_per_task(spark):
    fingerprints = [(bits * 0x0101,) for bits in range(256)] + [
        (bits << 30,) for bits in range(1, 512)
    ]
    assert build_similarity_edges(
        make_dataframe(spark, fingerprints, "fingerprint bigint"), 3
    ).count() < 4 * len(fingerprints)


def test_finds_chain_and_star_components_across_groups(spark, no_broadcast):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(1000, 1001), (1001, 1000)]
    )
    roots = collect_sorted_rows(
        find_connected_components(
            make_dataframe(spark, edges, "src bigint, dst bigint"), group_links=120
        )
    )
    expected = components([(*edge, 1) for edge in edges])
    assert [vertex for vertex, _ in roots] == sorted(expected)
    assert (
        len({root for _, root in roots})
        == len({(root, expected[vertex]) for vertex, root in roots})
        == 3
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, generate_text(3000, 5)),
        (40, generate_text(3000, 5).upper() + " more"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = expected_components(rows)
    result_df = find_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id", "root"
    )
    assert_rows(
        result_df,
        [
            (doc_id, to_signed_int64(fp), component_id, "mine")
            for doc_id, fp, component_id in expected
        ],
    )
    assert expected[-2][2] == 40
    deduplicated_df = deduplicate(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(row[0],) for row in set(expected) if row[0] == row[2]],
    )


def test_texts_are_shuffled_once(spark, no_broadcast):
    deduplicated_df = deduplicate(
        documents(spark, [(n, generate_text(20, n % 30)) for n in range(40)])
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Join")[0]
        .count("Exchange")
        == 0
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(n,) for n in range(30)]


def test_empty_input(spark):
    assert (
        find_near_duplicates(documents(spark, [])).collect()
        == deduplicate(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir):
    expected = expected_components(
        collect_sorted_rows(
            read_sample_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert_rows(
        queries.duplicate_components(spark, sample_dir),
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )
