"""Tests for disk usage after training a click model and listing its weights."""

import math

import pytest
from sparklane.operators.clicks.features import build_feature_dictionary
from tests.support.ad_data import make_frequent_feature_rows


def test_build_feature_dictionary_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        java_files = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        files = map(java_files.apply, range(java_files.size()))
        return {
            (name, file.length())
            for file in files
            if (name := file.getName()).endswith(".data")
        }

    df = make_frequent_feature_rows(spark)
    files_before = list_shuffle_files()
    dictionary = build_feature_dictionary(df)
    remaining_bytes = sum(size for _, size in list_shuffle_files() - files_before)
    assert remaining_bytes < dictionary.total
