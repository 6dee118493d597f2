"""Tests for joining feature crosses with a feature dictionary that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from sparklane.operators.clicks.features import (
    FEATURE_KEY,
    build_crossed_features,
    build_feature_dictionary,
    index_features,
)
from tests.support.ad_data import make_frequent_feature_rows
from tests.support.compare import collect_sorted_rows
from tests.support.plans import count_shuffled_rows


def test_index_features_shuffles_rows_once_and_dictionary_twice(spark, no_broadcast):
    df = make_frequent_feature_rows(spark).filter("row_id < 2000")
    dictionary = build_feature_dictionary(df)
    assert sum(count_shuffled_rows(index_features(df, dictionary.rows))) < 1.2 * (
        2000 + 2 * dictionary.total
    )


@pytest.mark.parametrize("ad", ["IF(row_id % 2 = 0, 0, ad_id)", "row_id % 97"])
def test_preserves_all_features_for_skewed_advertisers_and_shared_ads(
    spark, no_broadcast, ad
):
    skewed_columns = {
        "ad_id": F.expr(ad),
        "advertiser_id": F.expr("IF(row_id % 2 = 0, 0, advertiser_id)"),
    }
    df = (
        make_frequent_feature_rows(spark)
        .filter("row_id < 2000")
        .withColumns(skewed_columns)
    )
    dictionary = build_feature_dictionary(df).rows
    expected = (
        build_crossed_features(df, "row_id")
        .join(dictionary, list(FEATURE_KEY))
        .drop(*FEATURE_KEY)
    )
    assert collect_sorted_rows(
        index_features(df, dictionary), *expected.columns
    ) == collect_sorted_rows(expected)
