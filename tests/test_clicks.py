"""Tests for ad log queries, features and training data."""

from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression

from sparklane.functions.vectors import to_ml_vector
from sparklane.jobs import click_data as jobs
from sparklane.operators.clicks.lookups import star_join
from sparklane.plans import clicks as plans
from sparklane.plans import clicks_sql as sql
from sparklane.sources.ad_files import LOOKUP_FILES, read_ad_files, stream_ad_log
from sparklane.storage.workspace import stage
from tests.support.ad_data import make_edge_case_ad_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.plans import count_shuffled_rows
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_ad_tables())


EXACT_QUERIES = {
    plans.loaded_log: sql.LOADED_LOG,
    plans.token_lists: sql.TOKEN_LISTS,
    plans.user_attributes: sql.USER_ATTRIBUTES,
    plans.joined_log: sql.JOINED_LOG,
    plans.join_losses: sql.JOIN_LOSSES,
    plans.crossed_features: sql.CROSSED_FEATURES,
    plans.expanded_examples: sql.EXPANDED_EXAMPLES,
    plans.feature_rates: sql.FEATURE_RATES,
    plans.feature_sparsity: sql.FEATURE_SPARSITY,
    plans.rate_rollup: sql.RATE_ROLLUP,
    plans.streamed_match_rates: sql.MATCH_RATES,
    plans.baseline_metrics: sql.BASELINE_METRICS,
    plans.baseline_roc_curve: sql.BASELINE_ROC_CURVE,
    plans.baseline_by_advertiser: sql.BASELINE_BY_ADVERTISER,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXACT_QUERIES[query])


@pytest.mark.parametrize(
    "query", [plans.joined_log, plans.join_losses, plans.expanded_examples]
)
def test_salted_joins_match_reference_sql(spark, odd_dir, no_broadcast, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXACT_QUERIES[query])


def test_dictionary_assigns_unique_contiguous_feature_ids(spark, data_dir):
    dictionary = plans.feature_dictionary(spark, data_dir)
    assert_matches_sql(dictionary.drop("feature_id"), data_dir, sql.FEATURE_COUNTS)
    feature_ids = [
        feature_id for (feature_id,) in collect_sorted_rows(dictionary, "feature_id")
    ]
    assert feature_ids == list(range(1, len(feature_ids) + 1))


def test_extended_dictionary_preserves_existing_feature_ids(spark, data_dir):
    loads_sql = "SELECT row_id, 1 + (row_number() OVER (ORDER BY row_id) > count(*) OVER () // 2)::int AS no FROM ad_log"
    joined_sql = f"({sql.CROSSED_FEATURES}) JOIN ({loads_sql}) USING (row_id)"
    first_loads_sql = f"SELECT kind, term, ctx, min(no) FROM {joined_sql} GROUP BY ALL"
    extended = plans.extended_dictionary(spark, data_dir)
    assert_rows(
        extended.drop("old_id", "feature_id"), fetch_sql_rows(data_dir, first_loads_sql)
    )
    for expected_id, (load, feature_id, old_id) in enumerate(
        collect_sorted_rows(extended, "first_load", "feature_id", "old_id"), 1
    ):
        assert (feature_id, old_id) == (expected_id, expected_id if load == 1 else None)


def test_training_set_uses_consistent_feature_ids(spark, data_dir):
    training_df = plans.training_set(spark, data_dir)
    assert_matches_sql(
        training_df.drop("feature_ids", "vector_size"), data_dir, sql.NAMED_EXAMPLES
    )
    feature_count = len(fetch_sql_rows(data_dir, sql.FEATURE_COUNTS))
    name_id_pairs = set()
    for names, feature_ids, vector_size in collect_sorted_rows(
        training_df, "features", "feature_ids", "vector_size"
    ):
        assert vector_size == feature_count + 1 and all(
            0 < feature_id < vector_size for feature_id in feature_ids
        )
        name_id_pairs.update(zip(names, feature_ids, strict=True))
    assert (
        len(name_id_pairs)
        == len(dict(name_id_pairs))
        == len({feature_id for _, feature_id in name_id_pairs})
    )


def test_written_examples_are_valid_spark_ml_training_vectors(spark, odd_dir, tmp_path):
    jobs.build_training_set(plans.read_ad_data(spark, odd_dir), str(tmp_path))
    dictionary = spark.read.parquet(str(tmp_path / "dictionary"))
    names = {
        row.feature_id: f"{row.kind}|{row.term}|{row.ctx}"
        for row in dictionary.collect()
    }
    written_df = spark.read.parquet(str(tmp_path / "examples"))
    examples = written_df.withColumn("features", to_ml_vector(written_df.features))
    actual = {}
    for row in examples.collect():
        assert row.features.size == len(names) + 1
        actual[row.row_id, row.label] = row.weight, dict(
            zip(map(names.get, row.features.indices), row.features.values)
        )
    assert actual == {
        (row_id, label): (weight, dict(zip(features, values)))
        for row_id, positives, negatives, features, values in fetch_sql_rows(
            odd_dir, sql.NAMED_EXAMPLES
        )
        for label, weight in enumerate((negatives, positives))
        if weight
    }
    assert (
        LogisticRegression(weightCol="weight", maxIter=2).fit(examples).numFeatures
        == len(names) + 1
    )


def test_feature_count_estimates_are_within_tolerance(spark, data_dir):
    distinct, occurrences = Counter(), Counter()
    for kind, _, _, _, count in fetch_sql_rows(data_dir, sql.FEATURE_COUNTS):
        distinct.update([kind, "(all)"])
        occurrences.update({kind: count, "(all)": count})
    expected = [
        (kind, occurrences[kind], pytest.approx(distinct[kind], rel=0.05, abs=2))
        for kind in sorted(distinct)
    ]
    assert (
        collect_sorted_rows(plans.estimated_feature_counts(spark, data_dir)) == expected
    )


def test_auc_estimates_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(data_dir, sql.BASELINE_BY_SLOT)
    assert_rows(plans.estimated_baseline_auc(spark, data_dir), exact, tolerance=0.001)


def test_load_log_quarantines_invalid_rows(spark, odd_dir, tmp_path):
    jobs.load_log(plans.read_ad_data(spark, odd_dir).log, str(tmp_path))
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / table)) for table in ("ad_log", "quarantine")
    )
    expected = fetch_sql_rows(odd_dir, sql.LOADED_LOG)
    assert not {"display_url", "ad_depth"} & set(valid_df.columns)
    assert_rows(
        valid_df.select("row_id", "row_no"),
        [row[:2] for row in expected if row[2] == "ok"],
    )
    assert_rows(
        quarantine_df.select("row_id", "row_no", "status"),
        [row for row in expected if row[2] != "ok"],
    )


def test_raw_files_without_row_ids_use_line_numbers(spark, tmp_path):
    (tmp_path / "log.txt").write_text(
        "too\tshort\n1\t2\turl\t3\t4\t\tx\t1\t1\t1\t1\t1\textra\n"
    )
    for source, filename in LOOKUP_FILES.items():
        (tmp_path / filename).write_text(
            "no id\tx\n1\t0\t5\n" if source == "user" else f"1\t{source}|x\n2\n"
        )
    data = read_ad_files(spark, str(tmp_path), "log.txt")
    assert data.log.count() == 2
    columns = (
        "row_id",
        "click",
        "impression",
        "ad_position",
        "title_list",
        "attr_list",
    )
    assert collect_sorted_rows(star_join(*data), *columns) == [
        (2, 1, 2, None, ["title", "x"], ["0", "5"])
    ]


def test_stream_ingests_all_raw_log_lines(spark, data_dir):
    assert_matches_sql(
        plans.streamed_raw_log(spark, data_dir).drop("line_id"),
        data_dir,
        sql.INGESTED_LINES,
    )


def test_star_join_shuffles_log_once_for_five_large_lookup_tables(
    spark, odd_dir, no_broadcast
):
    sources = plans.read_ad_data(spark, odd_dir).lookups
    id_exprs = (
        f"id % {11 + i} AS {name}_id"
        for i, name in enumerate([*sources, "ad", "advertiser"])
    )
    log = stage(
        spark.range(5000).selectExpr(
            "id AS row_id", "0 AS click", "1 AS impression", *id_exprs
        )
    )
    lookups = {
        name: spark.range(15).selectExpr(
            f"id AS {name}_id", f"string(id) AS {name}_text"
        )
        for name in sources
    }
    joined = star_join(log, lookups)
    assert joined.count() == 5000 <= sum(count_shuffled_rows(joined)) < 6000
