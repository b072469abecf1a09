"""Structured Streaming commands that process new Parquet files in an input directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from lexmill.cli.arguments import (
    add_command,
    add_language_argument,
    add_iteration_arguments,
)
from lexmill.jobs.model_store import ModelStore
from lexmill.jobs.vocabulary_store import FrequencyStore
from lexmill.operators.topics.training import TrainingSettings
from lexmill.sources.models import load_topic_model
from lexmill.sources.profiles import read_language_profiles
from lexmill.sources.tables import SCHEMAS
from lexmill.streaming import adverts, text, topics
from lexmill.streaming.arrivals import StreamRun, read_parquet_stream


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    _add_stream_command(subparsers, stream_clean, "output")
    _add_stream_command(subparsers, stream_dedupe, "output")
    _add_stream_command(subparsers, stream_daily_counts, "store")
    add_language_argument(
        _add_stream_command(subparsers, stream_separate, "output", "profiles")
    )
    _add_stream_command(subparsers, stream_frequencies, "store")
    _add_stream_command(subparsers, stream_infer, "model", "output")
    _add_stream_command(subparsers, stream_updates, "model", "store")
    add_iteration_arguments(
        _add_stream_command(subparsers, stream_retrain, "model", "store"), sweeps=10
    )


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean advert records as they arrive."""
    records = _read_input_stream(spark, args, "advert_records")
    adverts.clean_stream(
        records, args.output, _build_stream_run(args)
    ).awaitTermination()


def stream_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Pass on each cleaned section the first time that it arrives."""
    records = _read_input_stream(spark, args, "advert_records")
    adverts.dedupe_stream(
        records, args.output, _build_stream_run(args)
    ).awaitTermination()


def stream_daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of usable sections per day and label."""
    records = _read_input_stream(spark, args, "advert_records")
    adverts.daily_counts_stream(
        records, args.store, _build_stream_run(args)
    ).awaitTermination()


def stream_separate(spark: SparkSession, args: Namespace) -> None:
    """Route arriving lines to one language's folder and a folder of undetectable lines."""
    profiles = read_language_profiles(spark, args.profiles)
    lines = _read_input_stream(spark, args, "labeled_lines")
    text.language_stream(
        lines, profiles, args.output, _build_stream_run(args), args.language
    ).awaitTermination()


def stream_frequencies(spark: SparkSession, args: Namespace) -> None:
    """Keep n-gram document frequencies current."""
    lines = _read_input_stream(spark, args, "labeled_lines")
    text.frequency_stream(
        lines, FrequencyStore(spark, args.store), _build_stream_run(args)
    ).awaitTermination()


def stream_infer(spark: SparkSession, args: Namespace) -> None:
    """Tag arriving documents with their topic counts."""
    lines = _read_input_stream(spark, args, "id_lines")
    model = load_topic_model(spark, args.model)
    topics.inference_stream(
        lines, model, args.output, _build_stream_run(args)
    ).awaitTermination()


def stream_updates(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored copy of a model's counts current from arriving changes."""
    store = ModelStore(spark, args.store)
    store.initialize(load_topic_model(spark, args.model).counts)
    updates = _read_input_stream(spark, args, "model_updates")
    topics.update_stream(updates, store, _build_stream_run(args)).awaitTermination()


def stream_retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain a model on each arriving batch, keeping every version."""
    lines = _read_input_stream(spark, args, "id_lines")
    model = load_topic_model(spark, args.model)
    settings = TrainingSettings.following(model, args.sweeps, args.burn_in)
    topics.retraining_stream(
        lines, model, settings, args.store, _build_stream_run(args)
    ).awaitTermination()


def _add_stream_command(subparsers, run, *path_args: str) -> ArgumentParser:
    parser = add_command(subparsers, run, "arrivals", *path_args, "checkpoint")
    parser.add_argument(
        "--interval", help="such as '1 minute'; if unset, stop when caught up"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    return parser


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, args.arrivals, SCHEMAS[table_name], args.files_per_batch
    )


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)
