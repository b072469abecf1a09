"""Shared CLI arguments and helpers that build settings and inputs from them."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from lexmill.jobs.topics import CLUSTERING_ALPHA
from lexmill.operators.language import DEFAULT_LANGUAGE
from lexmill.operators.topics.training import TrainingSettings
from lexmill.operators.vocabulary import DEFAULT_BAND, FrequencyBand
from lexmill.operators.words import WordLists
from lexmill.sources.layouts import parse_replacements, parse_stopwords
from lexmill.sources.text import read_lines

PATH_ARGUMENT_HELP = {
    "records": "raw advert records, each ended by '@endline' and a line feed",
    "lines": "text lines",
    "labeled": "'text TAB label' lines",
    "tagged": "'lang TAB text TAB label' lines",
    "corpus": "'doc_id TAB n;n;...' lines",
    "samples": "Parquet table of lang and raw_text",
    "profiles": "language profiles, one JSON object per line",
    "replacements": "'term replacement' lines",
    "stopwords": "one stop word per line",
    "model": "folder of a saved topic model",
    "embedding": "output folder of the embed or extend-factors command",
    "arrivals": "folder in which Parquet files arrive",
    "store": "folder of the stored table",
    "output": "output folder",
    "checkpoint": "folder in which the stream keeps its progress",
}


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None], *path_args
) -> ArgumentParser:
    """Add a subcommand with positional path arguments, using the handler's name and docstring."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    for path_arg in path_args:
        parser.add_argument(path_arg, help=PATH_ARGUMENT_HELP[path_arg])
    parser.set_defaults(run=handler)
    return parser


def add_language_argument(parser: ArgumentParser) -> None:
    """Add the optional target language argument."""
    parser.add_argument(
        "language", nargs="?", default=DEFAULT_LANGUAGE, help="language to keep"
    )


def add_doc_frequency_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the lower and upper document frequency bounds."""
    parser.add_argument(
        "--df-above",
        type=int,
        help="keep terms in more documents than this; if unset, 1000 or a twentieth of them",
    )
    parser.add_argument(
        "--df-below", type=int, default=DEFAULT_BAND.below, help="and in fewer"
    )


def band(args: Namespace) -> FrequencyBand:
    """Build the frequency bounds from the arguments in :func:`add_doc_frequency_arguments`."""
    if args.df_above is None:
        return FrequencyBand(below=args.df_below)
    return FrequencyBand(args.df_above, args.df_below, one_in=None)


def add_iteration_arguments(
    parser: ArgumentParser, sweeps: int = TrainingSettings.sweeps
) -> None:
    """Add arguments for the number of sampling sweeps and the burn-in period."""
    parser.add_argument(
        "--sweeps", type=int, default=sweeps, help="passes over the tokens"
    )
    parser.add_argument(
        "--burn-in",
        type=int,
        default=TrainingSettings.burn_in,
        help="sweeps before averaging",
    )


def add_training_arguments(parser: ArgumentParser) -> None:
    """Add arguments for training a topic model from scratch."""
    parser.add_argument("--topics", type=int, required=True, help="number of topics")
    add_iteration_arguments(parser)
    parser.add_argument(
        "--alpha", type=float, default=CLUSTERING_ALPHA, help="prior on topics"
    )
    parser.add_argument(
        "--beta", type=float, default=TrainingSettings.beta, help="prior on terms"
    )
    parser.add_argument(
        "--seed", type=int, default=TrainingSettings.seed, help="seed of all draws"
    )


def build_training_settings(args: Namespace) -> TrainingSettings:
    """Build the training settings from the arguments in :func:`add_training_arguments`."""
    return TrainingSettings(
        args.topics, args.sweeps, args.burn_in, args.alpha, args.beta, args.seed
    )


def load_word_lists(spark: SparkSession, args: Namespace) -> WordLists:
    """Load the term replacement and stop word files."""
    return WordLists(
        parse_replacements(read_lines(spark, args.replacements, number_as="line_no")),
        parse_stopwords(read_lines(spark, args.stopwords)),
    )
