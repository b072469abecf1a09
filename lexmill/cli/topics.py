"""Commands that train and apply topic models."""

from argparse import Namespace

from pyspark.sql import SparkSession

from lexmill.cli.arguments import (
    add_command,
    add_language_argument,
    add_iteration_arguments,
    add_training_arguments,
    build_training_settings,
    load_word_lists,
)
from lexmill.jobs import chains
from lexmill.jobs import topics as jobs
from lexmill.operators.topics.evaluation import heldout_perplexity
from lexmill.operators.topics.training import TrainingSettings
from lexmill.sources.layouts import parse_id_corpus
from lexmill.sources.models import load_topic_model, load_vocabulary
from lexmill.sources.profiles import read_language_profiles
from lexmill.sources.text import read_lines, read_records

WORD_LIST_ARGUMENTS = ("replacements", "stopwords")


def register(subparsers) -> None:
    """Register the topic modeling subcommands."""
    add_command(subparsers, encode, "tagged", *WORD_LIST_ARGUMENTS, "output")
    add_command(subparsers, validate, "corpus", "output")
    parser = add_command(subparsers, train, "corpus", "output")
    add_training_arguments(parser)
    parser.add_argument(
        "--resumable", action="store_true", help="save progress every fifth sweep"
    )
    add_training_arguments(add_command(subparsers, resume, "output"))
    add_iteration_arguments(
        add_command(subparsers, retrain, "corpus", "model", "output"), sweeps=10
    )
    add_training_arguments(
        add_command(subparsers, train_text, "tagged", *WORD_LIST_ARGUMENTS, "output")
    )
    add_training_arguments(
        add_command(subparsers, cluster_text, "tagged", *WORD_LIST_ARGUMENTS, "output")
    )
    parser = add_command(
        subparsers, train_raw, "records", *WORD_LIST_ARGUMENTS, "output", "profiles"
    )
    add_language_argument(parser)
    add_training_arguments(parser)
    add_iteration_arguments(
        add_command(subparsers, infer, "corpus", "model", "output"), sweeps=10
    )
    parser = add_command(
        subparsers,
        infer_raw,
        "records",
        *WORD_LIST_ARGUMENTS,
        "model",
        "output",
        "profiles"
    )
    add_language_argument(parser)
    add_iteration_arguments(parser, sweeps=10)
    add_command(subparsers, perplexity, "corpus", "model")
    parser = add_command(subparsers, fuse, "model", "output")
    parser.add_argument(
        "--topics", type=int, required=True, help="number of topics that remain"
    )


def encode(spark: SparkSession, args: Namespace) -> None:
    """Turn tagged text into a corpus of term numbers and its vocabulary."""
    lines = read_lines(spark, args.tagged, number_as="line_id")
    jobs.encode_id_corpus(lines, load_word_lists(spark, args), args.output)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split a corpus of term numbers into good and bad lines."""
    jobs.validate_id_corpus(
        read_lines(spark, args.corpus, number_as="line_id"), args.output
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model on a corpus of term numbers."""
    settings = build_training_settings(args)
    lines = read_lines(spark, args.corpus, number_as="line_id")
    jobs.model_topics(lines, args.output, settings, resumable=args.resumable)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Finish a resumable training that was stopped, given the same settings."""
    jobs.resume_topics(spark, args.output, build_training_settings(args))


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train on a new corpus, starting from a saved model whose topics keep their numbers."""
    initial_model = load_topic_model(spark, args.model)
    settings = TrainingSettings.following(initial_model, args.sweeps, args.burn_in)
    lines = read_lines(spark, args.corpus, number_as="line_id")
    jobs.model_topics(lines, args.output, settings, initial=initial_model)


def train_text(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model on the words of tagged text."""
    settings = build_training_settings(args)
    lines = read_lines(spark, args.tagged, number_as="line_id")
    jobs.model_text_topics(lines, load_word_lists(spark, args), args.output, settings)


def cluster_text(spark: SparkSession, args: Namespace) -> None:
    """Train on tagged text, and write each line to the folder of its strongest topic."""
    settings = build_training_settings(args)
    lines = read_lines(spark, args.tagged, number_as="line_id")
    jobs.cluster_text(lines, load_word_lists(spark, args), args.output, settings)


def train_raw(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records, keep one language and train topics; continues a stopped run."""
    settings = build_training_settings(args)
    word_lists = load_word_lists(spark, args)
    profiles = read_language_profiles(spark, args.profiles)
    records = read_records(spark, args.records, number_as="record_id")
    chains.model_raw_advert_topics(
        records, profiles, word_lists, args.output, settings, args.language
    )


def infer(spark: SparkSession, args: Namespace) -> None:
    """Infer the topic counts of unseen documents under a saved model."""
    model = load_topic_model(spark, args.model)
    lines = read_lines(spark, args.corpus, number_as="line_id")
    jobs.infer_topics(lines, model, args.output, args.sweeps, args.burn_in)


def infer_raw(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records, keep one language and infer topics under a model trained on text."""
    word_lists = load_word_lists(spark, args)
    profiles = read_language_profiles(spark, args.profiles)
    records = read_records(spark, args.records, number_as="record_id")
    chains.infer_raw_advert_topics(
        records,
        profiles,
        word_lists,
        args.model,
        args.output,
        args.language,
        args.sweeps,
        args.burn_in,
    )


def perplexity(spark: SparkSession, args: Namespace) -> None:
    """Print how well a saved model explains unseen documents."""
    model = load_topic_model(spark, args.model)
    corpus = parse_id_corpus(read_lines(spark, args.corpus, number_as="line_id"))
    heldout_perplexity(corpus, model, "line_id").show()


def fuse(spark: SparkSession, args: Namespace) -> None:
    """Shrink a saved model by fusing its most alike topics."""
    model = load_topic_model(spark, args.model)
    vocabulary = load_vocabulary(spark, args.model)
    jobs.merge_model_topics(model, args.topics, args.output, vocabulary)
