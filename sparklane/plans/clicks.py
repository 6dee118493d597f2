"""Queries over `ad_log` and its five lookup tables that don't require a trained model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.jobs import click_data as jobs
from sparklane.operators.clicks import ad_log, evaluation, features, lookups
from sparklane.operators.clicks.features import FEATURE_KEY
from sparklane.operators.columns import union_all
from sparklane.operators.ordering import split_in_order
from sparklane.operators.sizing import repartition_if_small
from sparklane.session import run_concurrently
from sparklane.sources import ad_files, replay
from sparklane.sources.ad_files import AdData
from sparklane.sources.tables import read_table
from sparklane.sources.text_files import write_tab_separated
from sparklane.storage.merge_table import MergeTable
from sparklane.storage.sinks import write_table
from sparklane.storage.workspace import make_scratch_path
from sparklane.streaming.batches import catch_up
from sparklane.streaming.clicks import land_log, read_landed_log, track_match_rates

_LOOKUP_TABLES = {source: f"{source}_tokens" for source in lookups.TEXT_SOURCES} | {
    lookups.USER: "user_profiles"
}


def loaded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log file and return every row with its status and its row number in file order."""
    log = ad_files.read_ad_log(
        spark, replay.write_tsv_files(_read_log(spark, data_dir)), prenumbered=True
    )
    return jobs.load_log(log, make_scratch_path(spark, "log"))


def streamed_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw twelve-field log files as a stream, returning valid lines parsed and invalid lines unchanged."""
    lines = read_table(spark, data_dir, "ad_log").select(
        "row_id", ad_files.format_log_line()
    )
    log = ad_files.stream_ad_log(
        spark, replay.replay_to_watched_folder(lines, F.col("row_id"), "text")
    )
    return read_landed_log(spark, catch_up(spark, land_log, log)).withColumnRenamed(
        "row_id", "line_id"
    )


def token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the query, keyword, title and description files as token lists, one row per source and ID."""
    tables = _load_lookups(spark, data_dir, *lookups.TEXT_SOURCES)
    columns = ("source", "text_id", "token_list", "source_rows")
    return union_all(
        *(df.select(F.lit(source), "*").toDF(*columns) for source, df in tables.items())
    )


def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user profile file as attribute lists, one row per user."""
    return _load_lookups(spark, data_dir, lookups.USER)[lookups.USER]


def joined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that match all five lookup tables, with their token and attribute lists."""
    joined = lookups.star_join(*read_ad_data(spark, data_dir))
    log_cols = (
        "row_id",
        "click",
        "impression",
        "ad_id",
        "advertiser_id",
        "user_id",
        "ad_position",
    )
    return joined.select(
        *log_cols,
        *(f"{source}_list" for source in lookups.TEXT_SOURCES),
        "attr_list",
        "usable",
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched log rows per lookup table, since training drops them silently."""
    return lookups.count_join_losses(*read_ad_data(spark, data_dir))


def crossed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each joined row's token-overlap features and its feature crosses with ad and advertiser."""
    return cast_features_to_strings(
        features.build_crossed_features(_rows(spark, data_dir), "row_id")
    )


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature dictionary, with a contiguous ID and an occurrence count for each distinct feature."""
    dictionary = features.build_feature_dictionary(_rows(spark, data_dir))
    return cast_features_to_strings(
        jobs.write_dictionary(dictionary, make_scratch_path(spark, "features"))
    )


def extended_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary from the log's first half, extend it with the second, and return old and new feature IDs."""
    log, tables = read_ad_data(spark, data_dir)
    first_half, second_half = split_in_order(
        log, "row_id", lambda row_count: row_count // 2
    )
    output_path = make_scratch_path(spark, "features")
    initial = jobs.extend_dictionary(AdData(first_half, tables), output_path, load_no=1)
    extended = jobs.extend_dictionary(
        AdData(second_half, tables), output_path, load_no=2
    )
    joined = extended.join(
        initial.selectExpr(*FEATURE_KEY, "feature_id AS old_id"),
        list(FEATURE_KEY),
        "left",
    )
    return cast_features_to_strings(
        joined.select(*FEATURE_KEY, "first_load", "old_id", "feature_id")
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse labelled training examples from the six raw files."""
    return jobs.build_training_set(
        read_ad_data_from_files(spark, data_dir), make_scratch_path(spark, "training")
    )


def expanded_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled example per impression, for trainers that don't support sample weights."""
    return jobs.expand_examples(
        read_ad_data(spark, data_dir), make_scratch_path(spark, "training")
    ).drop("features")


def feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's support, click rate and lift to identify predictive feature crosses."""
    return cast_features_to_strings(
        features.compute_feature_rates(_rows(spark, data_dir))
    )


def feature_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rare and common features per kind, to guide regularisation strength."""
    return features.compute_feature_sparsity(_rows(spark, data_dir))


def estimated_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature dictionary's size per kind without building it."""
    return features.estimate_feature_counts(_rows(spark, data_dir))


def rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks and click rate by advertiser and ad position, with subtotals."""
    return ad_log.click_rate_rollup(_read_valid_rows(spark, data_dir))


def streamed_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click rates by query-ad match level, updated incrementally from the log stream."""
    output_path = catch_up(
        spark,
        track_match_rates,
        read_log_stream(spark, data_dir),
        read_lookup_tables(spark, data_dir),
    )
    return MergeTable(spark, f"{output_path}/rates").read()


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and mean absolute error for a baseline that predicts the click rate per ad and position."""
    return evaluation.score_metrics(
        evaluation.baseline_scores(_read_valid_rows(spark, data_dir))
    )


def baseline_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-rate baseline's full ROC and precision curves for threshold selection."""
    return evaluation.roc_curve(
        evaluation.baseline_scores(_read_valid_rows(spark, data_dir))
    )


def baseline_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's exact AUC and mean absolute error per advertiser, to find where it ranks poorly."""
    scored = evaluation.baseline_scores(
        _read_valid_rows(spark, data_dir), "advertiser_id"
    )
    return evaluation.score_metrics(scored, "advertiser_id").drop("distinct_scores")


def estimated_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's AUC per ad position and overall from stored score histograms."""
    histograms = evaluation.score_histograms(
        evaluation.baseline_scores(_read_valid_rows(spark, data_dir)), "slot"
    )
    return evaluation.histogram_auc(
        write_table(histograms, make_scratch_path(spark, "histograms")), "slot"
    )


def cast_features_to_strings(features_df: DataFrame) -> DataFrame:
    """Cast `ctx` to string so that all three feature key columns are strings."""
    return features_df.withColumn("ctx", F.col("ctx").cast("string"))


def read_lookup_tables(spark: SparkSession, data_dir: str) -> lookups.Lookups:
    """Read the archived lookup tables, deduplicated by ID."""
    return lookups.deduplicate_lookups(
        {key: read_table(spark, data_dir, name) for key, name in _LOOKUP_TABLES.items()}
    )


def read_ad_data(spark: SparkSession, data_dir: str) -> AdData:
    """Read the archived log and lookup tables."""
    return AdData(_read_log(spark, data_dir), read_lookup_tables(spark, data_dir))


def read_ad_data_from_files(
    spark: SparkSession, data_dir: str, keep_row_ids: bool = True
) -> AdData:
    """Write the archived log and lookup tables to six TSV files and read them back.

    If `keep_row_ids` is true, each log line is prefixed with its row ID.
    """
    log = _read_log(spark, data_dir).select(
        *["row_id"] * keep_row_ids, ad_files.format_log_line()
    )
    tables = _read_lookups_by_filename(spark, data_dir, *lookups.SOURCES) | {
        ad_files.DEFAULT_LOG_FILE: log
    }
    return ad_files.read_ad_files(
        spark,
        _write_to_folder(spark, tables),
        prenumbered=keep_row_ids,
        any_ids=not keep_row_ids,
    )


def read_log_stream(
    spark: SparkSession, data_dir: str, batches: int = replay.REPLAY_BATCHES
) -> DataFrame:
    """Replay the archived log as a stream, in file order."""
    input_dir = replay.replay_to_watched_folder(
        read_table(spark, data_dir, "ad_log"), F.col("row_id"), batches=batches
    )
    return ad_files.stream_ad_log(spark, input_dir)


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "ad_log"), "row_id")


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_log.filter_valid_rows(read_table(spark, data_dir, "ad_log"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_ad_feature_rows(read_ad_data(spark, data_dir))


def _read_lookups_by_filename(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    return {
        ad_files.LOOKUP_FILES[source]: read_table(
            spark, data_dir, _LOOKUP_TABLES[source]
        )
        for source in sources
    }


def _write_to_folder(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    output_dir = make_scratch_path(spark, "ad-files")
    write_tasks = (
        partial(write_tab_separated, df, f"{output_dir}/{name}", "gzip")
        for name, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)
    return output_dir


def _load_lookups(spark: SparkSession, data_dir: str, *sources: str) -> lookups.Lookups:
    input_dir = _write_to_folder(
        spark, _read_lookups_by_filename(spark, data_dir, *sources)
    )
    return jobs.load_lookups(
        ad_files.read_lookups(spark, input_dir, *sources),
        make_scratch_path(spark, "lookups"),
    )
