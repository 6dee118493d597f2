"""Tests for the generic operators and functions, and for the query plans they produce."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparklane.functions.tokens import count_matching_pairs, term_frequencies
from sparklane.functions.vectors import MAX_ML_VECTOR_SIZE, sparse_vector, to_ml_vector
from sparklane.operators import sizing
from sparklane.operators.graph.levels import Graph
from sparklane.operators.graph.neighbourhood import build_edge_links
from sparklane.operators.ordering import (
    number_rows,
    split_in_order,
    with_running_totals,
)
from sparklane.operators.skew import find_hot_keys, join_lookups, with_group_size
from sparklane.plans import clicks, listing, weblog
from sparklane.session import in_session, session_settings
from sparklane.sources.text_files import read_numbered_lines
from sparklane.storage.workspace import stage
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

NUM_ROWS = 30_000
NUM_PARTITIONS = 16


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key -1 and a sixth have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 <> 1 THEN id END AS key"
    )


def get_max_partition_fraction(df):
    return (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        / df.count()
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_salted_join_balances_hot_and_null_keys_without_losing_rows(
    spark, skewed, many_partitions, no_broadcast
):
    lookup_df = spark.range(-1, NUM_ROWS, 2).selectExpr("id AS key", "id * 10 AS value")
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = join_lookups(skewed, lookup_df, spread_by="id", how="left")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        get_max_partition_fraction(unsalted_df) > 1 / 3
        and get_max_partition_fraction(salted_df) < 2.5 / NUM_PARTITIONS
    )


def test_hot_key_detection_recomputes_few_rows(
    spark, skewed, many_partitions, no_broadcast
):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    lookup_df = spark.range(-1, NUM_ROWS, 2).selectExpr("id AS key", "id * 10 AS value")
    salted_df = join_lookups(
        skewed,
        lookup_df,
        spread_by="id",
        how="left",
        derive=lambda df: df.mapInArrow(count_rows, df.schema),
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )
    assert (
        NUM_ROWS < rows_processed.value < 1.2 * NUM_ROWS
        and get_max_partition_fraction(salted_df) < 2.5 / NUM_PARTITIONS
    )


def test_duplicate_rows_are_repartitioned_evenly(spark):
    duplicates_df = spark.range(0, 1000, numPartitions=1).selectExpr("'same' AS line")
    assert (
        get_max_partition_fraction(sizing.repartition_if_small(duplicates_df))
        == 1 / spark.sparkContext.defaultParallelism
    )


def test_only_hot_keys_are_salted(skewed, many_partitions):
    by_key, by_id = find_hot_keys(skewed, ["key"], ["id"])
    assert sum(map(len, by_key.hot.values())) == 2 and not by_id.hot


def test_group_size_is_computed_without_partition_skew(skewed, many_partitions):
    sized_df = with_group_size(skewed, "size", "key", "id")
    rows = collect_sorted_rows(skewed)
    sizes = Counter(key for _, key in rows)
    assert collect_sorted_rows(sized_df) == [
        (row_id, key, sizes[key]) for row_id, key in rows
    ]
    assert get_max_partition_fraction(sized_df.filter("size > 0")) < 2 / NUM_PARTITIONS


@pytest.mark.parametrize("broadcast_limit", [-1, 10_000_000])
def test_hub_edges_are_balanced_across_partitions(spark, broadcast_limit):
    endpoint_exprs = ("IF(id % 3 = 0, 0, id) AS src", "IF(id % 3 = 1, 0, -id) AS dst")
    graph = Graph.of(
        stage(spark.range(1, NUM_ROWS).selectExpr(*endpoint_exprs, "1L AS weight"))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        graph = graph.in_session(
            sizing.create_loop_session(spark, NUM_ROWS, NUM_PARTITIONS)
        )
        state_df = graph.vertices.selectExpr("vertex_id AS dst")
        joined_df = build_edge_links(
            graph.edges, graph.vertices.select("vertex_id"), graph.vertex_count
        ).meet(state_df)
        assert joined_df.count() == graph.edge_count + graph.vertex_count
        assert get_max_partition_fraction(joined_df) < 2.5 / NUM_PARTITIONS


def test_row_numbers_and_running_totals_span_partitions(spark, many_partitions):
    df = spark.range(500).repartition(5)
    numbered_df, row_count = number_rows(df.orderBy(F.desc("id")), "place", start=1)
    assert (collect_sorted_rows(numbered_df), row_count) == (
        [(row_id, 500 - row_id) for row_id in range(500)],
        500,
    )
    assert_rows(
        with_running_totals(df, ["id"], so_far=F.col("id")),
        enumerate(accumulate(range(500))),
    )


@pytest.mark.parametrize("head_size", [0, 1, 37, 100])
def test_ordered_split_is_exact(spark, many_partitions, head_size):
    head_df, tail_df = split_in_order(
        spark.range(100).selectExpr("id * id AS key"), "key", lambda _: head_size
    )
    squares = [(number**2,) for number in range(100)]
    assert (collect_sorted_rows(head_df), collect_sorted_rows(tail_df)) == (
        squares[:head_size],
        squares[head_size:],
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(900)]
    (tmp_path / "a.txt").write_text("".join(f"{line}\n" for line in lines[:200]))
    (tmp_path / "b.txt").write_text("".join(f"{line}\n" for line in lines[200:]))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_rows(
            read_numbered_lines(spark, str(tmp_path)), enumerate(lines, start=1)
        )


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        sizing.task_count(spark, row_count)
        for row_count in (0, 2 * sizing.MIN_TASK_ROWS, 10**6, 10**12)
    ]
    assert counts == [1, 2, cores, 10**12 // sizing.MAX_TASK_ROWS]


def test_loop_session_inherits_parent_config_and_isolates_overrides(
    spark, no_broadcast
):
    original_conf = spark.conf.getAll
    df = in_session(
        sizing.create_loop_session(spark, 10, partitions=7), spark.range(10)
    )
    assert df.repartition("id").rdd.getNumPartitions() == 7
    assert not sizing.will_broadcast(df) and spark.conf.getAll == original_conf


def test_token_counts_and_matches_include_duplicates(spark):
    rng = random.Random(0)
    pairs = [
        [rng.choices(["", "a", "b", "é", "07"], k=rng.randrange(8)) for _ in range(2)]
        for _ in range(200)
    ]
    df = make_dataframe(spark, pairs, "left array<string>, right array<string>")
    for left, right, counts, match_count in df.select(
        "*", term_frequencies(df.left), count_matching_pairs(*df)
    ).collect():
        assert sorted(map(tuple, counts)) == sorted(Counter(left).items())
        assert match_count == sum(
            left_token == right_token for left_token in left for right_token in right
        )


def test_vector_schema_is_size_independent_and_ml_conversion_enforces_max_size(spark):
    def make_vector_df(size):
        return spark.range(1).select(
            sparse_vector(size, F.lit([size - 1]), F.lit([2])).alias("features")
        )

    max_size_df = make_vector_df(MAX_ML_VECTOR_SIZE)
    oversized_df = make_vector_df(MAX_ML_VECTOR_SIZE + 6)
    assert max_size_df.schema == oversized_df.schema
    assert tuple(oversized_df.first().features) == (
        MAX_ML_VECTOR_SIZE + 6,
        [MAX_ML_VECTOR_SIZE + 5],
        [2.0],
    )
    assert (
        max_size_df.select(to_ml_vector(max_size_df.features)).first()[0][
            MAX_ML_VECTOR_SIZE - 1
        ]
        == 2
    )
    with pytest.raises(PySparkException, match="no vectors longer"):
        oversized_df.select(to_ml_vector(oversized_df.features)).first()


def test_top_n_limit_is_applied_before_shuffle_and_columns_are_pruned(
    spark, sample_dir, capsys
):
    plan = capture_plan(weblog.batch_top_ips(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan
    assert "ReadSchema: struct<landed_at:timestamp_ntz,line:string>" in plan


def test_ad_validity_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    assert "GreaterThan(impression,0)" in capture_plan(
        clicks.rate_rollup(spark, sample_dir), capsys
    )


def test_filters_do_not_duplicate_payload_extraction(spark, sample_dir, capsys):
    assert (
        capture_plan(listing.price_changes(spark, sample_dir), capsys).count(
            "substring_index("
        )
        == 1
    )
