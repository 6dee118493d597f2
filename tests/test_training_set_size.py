"""Tests for the intermediate data written while building a training set."""

from sparklane.jobs.click_data import build_training_set
from sparklane.operators.clicks.features import FEATURE_KEY
from sparklane.plans import clicks_sql as sql
from sparklane.plans.clicks import read_ad_data_from_files
from tests.support.ad_data import make_edge_case_ad_tables
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_tables


def test_raw_files_are_compressed_and_feature_names_are_stored_as_key_fields(
    spark, no_broadcast, tmp_path_factory
):
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_ad_tables()
    )
    ad_data = read_ad_data_from_files(spark, data_dir)
    training_df = build_training_set(ad_data, str(tmp_path_factory.mktemp("training")))
    assert_matches_sql(
        training_df.drop("feature_ids", "vector_size"), data_dir, sql.NAMED_EXAMPLES
    )
    stored_entries_df = spark.read.parquet(*training_df.inputFiles()).selectExpr(
        "inline(entries)"
    )
    assert stored_entries_df.columns == ["feature_id", "amount", *FEATURE_KEY]
    assert {path.rpartition(".")[2] for path in ad_data.log.inputFiles()} == {"gz"}
