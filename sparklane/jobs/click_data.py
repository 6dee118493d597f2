"""Load the ad log and its lookup files, and build training data from them."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.operators.clicks import ad_log, examples, features
from sparklane.operators.clicks.features import FEATURE_KEY
from sparklane.operators.clicks.lookups import Lookups, star_join, text_list
from sparklane.operators.narrowing import matching
from sparklane.operators.ordering import NumberedRows, number_rows
from sparklane.session import run_concurrently
from sparklane.sources.ad_files import AdData
from sparklane.storage.merge_table import MergeTable
from sparklane.storage.sinks import write_table
from sparklane.storage.workspace import store_with_metrics, stage

logger = logging.getLogger(__name__)


def build_ad_feature_rows(data: AdData) -> DataFrame:
    """Join the ad log with its lookup tables and apply `build_feature_rows`."""
    return features.build_feature_rows(star_join(*data))


def load_log(log_df: DataFrame, output: str) -> DataFrame:
    """Number the log rows in file order, then write valid rows to `ad_log` and invalid rows to `quarantine`.

    Returns every `row_id` with its `row_no` and `status`.
    """
    validated_df = number_rows(log_df.orderBy("row_id"), "row_no").rows.withColumn(
        "status", ad_log.row_status()
    )
    is_valid = F.col("status") == ad_log.VALID
    run_concurrently(
        log_df.sparkSession,
        lambda: write_table(
            validated_df.filter(is_valid).drop("display_url", "ad_depth", "status"),
            f"{output}/ad_log",
        ),
        lambda: write_table(validated_df.filter(~is_valid), f"{output}/quarantine"),
    )
    return validated_df.select("row_id", "row_no", "status")


def load_lookups(lookups: Lookups, output: str) -> Lookups:
    """Write each lookup to a table named after its source, with the value list and `source_rows` count per id."""
    tables = {
        source: df.select(f"{source}_id", text_list(source), "source_rows")
        for source, df in lookups.items()
    }
    write_tasks = (
        partial(write_table, df, f"{output}/{source}") for source, df in tables.items()
    )
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks),
        )
    )


def write_dictionary(dictionary: NumberedRows, output: str) -> DataFrame:
    """Write the result of `build_feature_dictionary` to the `dictionary` table."""
    dictionary_df = dictionary.rows.select(
        *FEATURE_KEY, "feature_id", "row_count", "occurrences"
    )
    return write_table(dictionary_df, f"{output}/dictionary")


def extend_dictionary(data: AdData, output: str, load_no: int) -> DataFrame:
    """Insert a load's new features into `growing_dictionary` with the next sequential ids, and return the table.

    Existing feature ids do not change, so previously saved models remain valid.
    """
    table = MergeTable(
        data.log.sparkSession, f"{output}/growing_dictionary", *FEATURE_KEY
    )
    if not table.holds(load_no):
        new_features_df = (
            features.build_crossed_features(build_ad_feature_rows(data))
            .select(*FEATURE_KEY)
            .distinct()
        )
        existing_count = table.read().count() if table.loads else 0
        if existing_count:
            staged_df, metrics = store_with_metrics(
                stage, new_features_df, count=F.count("*")
            )
            new_features_df = staged_df.join(
                matching(table.read(), staged_df, FEATURE_KEY, metrics.count),
                list(FEATURE_KEY),
                "left_anti",
            )
        inserts_df = new_features_df.select(
            *FEATURE_KEY, F.lit(load_no).alias("first_load")
        )
        table.insert(
            number_rows(inserts_df, "feature_id", start=existing_count + 1).rows,
            load_no,
        )
    return table.read()


def build_training_set(data: AdData, output: str) -> DataFrame:
    """Write the feature `dictionary` and the usable rows as weighted, labelled `examples`.

    Returns those rows in readable form, with parallel arrays of feature names, amounts and ids sorted by name.
    """
    features_df = stage(build_ad_feature_rows(data))
    dictionary = features.build_feature_dictionary(features_df)
    vector_size = dictionary.total + 1
    feature_ids_df = dictionary.rows.select(*FEATURE_KEY, "feature_id")
    sparse_df, metrics = store_with_metrics(
        stage,
        features.build_sparse_rows(
            features_df.filter("usable"),
            feature_ids_df,
            "positives",
            "negatives",
            named=True,
        ),
        examples=F.expr("zeroifnull(sum(positives + negatives))"),
    )
    run_concurrently(
        features_df.sparkSession,
        lambda: write_dictionary(dictionary, output),
        lambda: write_table(
            examples.build_weighted_examples(sparse_df, vector_size),
            f"{output}/examples",
        ),
    )
    logger.info(
        "wrote %d examples in vectors of size %d", metrics.examples, vector_size
    )
    feature_names = F.transform("entries", features.feature_name).alias("name")
    sorted_entries = F.sort_array(
        F.arrays_zip(feature_names, "entries.amount", "entries.feature_id")
    )
    return sparse_df.withColumn("entries", sorted_entries).selectExpr(
        *("row_id", "positives", "negatives"),
        *(
            "entries.name AS features",
            "entries.amount AS amounts",
            "entries.feature_id AS feature_ids",
        ),
        f"{vector_size}L AS vector_size",
    )


def expand_examples(data: AdData, output: str) -> DataFrame:
    """Write the feature `dictionary` and `expanded_examples` (one row per impression), and return the examples."""
    features_df = stage(build_ad_feature_rows(data))
    dictionary = features.build_feature_dictionary(features_df)
    _, expanded_df = run_concurrently(
        features_df.sparkSession,
        lambda: write_dictionary(dictionary, output),
        lambda: write_table(
            examples.build_expanded_examples(features_df, dictionary),
            f"{output}/expanded_examples",
        ),
    )
    return expanded_df
