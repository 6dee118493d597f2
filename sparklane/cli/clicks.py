"""Build training data and click models from an ad log."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparklane.cli.commands import (
    OUTPUT_ARG,
    PRENUMBERED_ARG,
    STREAM_ARGS,
    CommandGroup,
    argument,
    build_watched_folder,
)
from sparklane.jobs import click_data, click_model
from sparklane.operators.clicks.model import DEFAULT_STRENGTHS, Training
from sparklane.operators.clicks.online import ITERATIONS
from sparklane.sources.ad_files import (
    DEFAULT_LOG_FILE,
    AdData,
    read_ad_files,
    read_lookups,
    stream_ad_log,
)
from sparklane.storage.workspace import stage
from sparklane.streaming import clicks as streams

commands = CommandGroup()

_DATA_ARG = argument("data", "the folder with the five lookup files and the log")
_FILE_ARGS = (
    _DATA_ARG,
    OUTPUT_ARG,
    argument("--log-file", "the log's name in that folder", default=DEFAULT_LOG_FILE),
    PRENUMBERED_ARG,
)
_TIME_ARG = argument(
    "--time",
    "the time that names the model's folder, if not now",
    type=datetime.fromisoformat,
)
_MODEL_ARG = argument("model", "a saved model's folder")
_FORMAT_ARG = argument(
    "--format",
    "the log files' format",
    choices=("text", "json", "parquet"),
    default="text",
)
_CLICK_STREAM_ARGS = (_DATA_ARG, *STREAM_ARGS, _FORMAT_ARG)


@commands.add(*_FILE_ARGS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Number and validate the log rows, and write the lookup tables with one row per id."""
    log_df, lookups = _read_ad_data(spark, args)
    click_data.load_log(log_df, args.output)
    click_data.load_lookups(lookups, args.output)


@commands.add(
    *_FILE_ARGS,
    argument(
        "--expand",
        "one example per impression rather than weights",
        action="store_true",
    ),
)
def training_set(spark: SparkSession, args: Namespace) -> None:
    """Write the feature dictionary and labelled sparse vectors."""
    build_fn = (
        click_data.expand_examples if args.expand else click_data.build_training_set
    )
    build_fn(_read_ad_data(spark, args), args.output)


@commands.add(
    *_FILE_ARGS,
    argument("--load-no", "the number of this load", type=int, required=True),
)
def extend_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Add new features from an incremental load to the stored dictionary."""
    click_data.extend_dictionary(
        _read_ad_data(spark, args, any_ids=True), args.output, args.load_no
    )


@commands.add(
    *_FILE_ARGS,
    _TIME_ARG,
    argument(
        "--iterations", "steps of the optimiser", type=int, default=Training.iterations
    ),
    argument(
        "--algorithm",
        "the optimiser",
        choices=list(DEFAULT_STRENGTHS),
        default=Training.algorithm,
    ),
    argument("--penalty", "L2, or anything else for L1", default=Training.penalty),
    argument(
        "--strength", "of the penalty, if not 0.01 for SGD and 0 for LBFGS", type=float
    ),
    argument(
        "--hold-out",
        "judge the model on the last fifth of the rows, unseen",
        action="store_true",
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a click model."""
    train_fn = (
        click_model.validate_click_model
        if args.hold_out
        else click_model.train_click_model
    )
    training_config = Training(
        args.algorithm, args.penalty, args.iterations, args.strength
    )
    train_fn(
        _read_ad_data(spark, args, any_ids=not args.hold_out),
        args.output,
        training_config,
        args.time,
    )


@commands.add(*_FILE_ARGS, _TIME_ARG)
def select(spark: SparkSession, args: Namespace) -> None:
    """Evaluate each combination of algorithm and penalty on a holdout set and save the best model."""
    click_model.select_click_model(
        _read_ad_data(spark, args), args.output, args.time
    ).show()


@commands.add(_MODEL_ARG, *_FILE_ARGS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Predict the click probability for every joined row."""
    click_model.score_log(
        stage(click_data.build_ad_feature_rows(_read_ad_data(spark, args))),
        args.model,
        args.output,
    )


@commands.add(*STREAM_ARGS, _FORMAT_ARG)
def land(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append incoming log files to a typed table and quarantine invalid lines."""
    return streams.land_log(_stream(spark, args), args.output, args.batch_seconds)


@commands.add(*_CLICK_STREAM_ARGS)
def match_rates(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update click-through rates by query-ad match level as log files arrive."""
    lookups = read_lookups(spark, args.data)
    return streams.track_match_rates(
        _stream(spark, args), lookups, args.output, args.batch_seconds
    )


@commands.add(_MODEL_ARG, *_CLICK_STREAM_ARGS)
def score_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score incoming log files and track expected versus actual clicks per advertiser."""
    lookups = read_lookups(spark, args.data)
    return streams.score_stream(
        _stream(spark, args), lookups, args.model, args.output, args.batch_seconds
    )


@commands.add(
    *_CLICK_STREAM_ARGS,
    argument(
        "--iterations",
        "the most optimiser steps per batch",
        type=int,
        default=ITERATIONS,
    ),
)
def learn(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Train a click model incrementally as log files arrive."""
    lookups = read_lookups(spark, args.data)
    return streams.learn_from_stream(
        _stream(spark, args), lookups, args.output, args.batch_seconds, args.iterations
    )


def _read_ad_data(
    spark: SparkSession, args: Namespace, any_ids: bool = False
) -> AdData:
    return read_ad_files(spark, args.data, args.log_file, args.prenumbered, any_ids)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_ad_log(spark, build_watched_folder(args, args.format))
