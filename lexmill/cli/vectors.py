"""Commands that build n-gram vocabularies and latent vectors."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from lexmill.cli.arguments import (
    add_doc_frequency_arguments,
    add_command,
    add_language_argument,
    band,
)
from lexmill.jobs import chains, embedding
from lexmill.jobs.vocabulary_store import VocabularyStore
from lexmill.operators import factorization
from lexmill.operators.corpus import TextCorpus
from lexmill.operators.factorization import FactorSettings
from lexmill.sources.exports import write_factors
from lexmill.sources.layouts import parse_labeled_text
from lexmill.sources.profiles import read_language_profiles
from lexmill.sources.text import read_lines, read_records


def register(subparsers) -> None:
    """Register the vocabulary and embedding subcommands."""
    parser = add_command(subparsers, embed, "labeled", "output")
    parser.add_argument(
        "--partitions", type=int, help="spread the lines over this many tasks"
    )
    _add_factorization_arguments(parser)
    parser = add_command(subparsers, embed_raw, "records", "output", "profiles")
    add_language_argument(parser)
    _add_factorization_arguments(parser)
    add_command(subparsers, fold_in, "labeled", "embedding", "output")
    add_doc_frequency_arguments(
        add_command(subparsers, extend_factors, "labeled", "embedding", "output")
    )
    add_doc_frequency_arguments(
        add_command(subparsers, extend_vocabulary, "labeled", "store")
    )


def embed(spark: SparkSession, args: Namespace) -> None:
    """Build the vocabulary, the count matrix and a vector for each document and term."""
    settings = FactorSettings(args.rank, args.iterations, solver=args.solver)
    embedding.embed_corpus(
        spark,
        args.labeled,
        args.output,
        settings,
        band(args),
        args.partitions,
        gzip_matrix=args.gzip_matrix,
    )


def embed_raw(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records, keep one language and embed; continues a stopped run."""
    settings = FactorSettings(args.rank, args.iterations, solver=args.solver)
    profiles = read_language_profiles(spark, args.profiles)
    records = read_records(spark, args.records, number_as="record_id")
    chains.embed_raw_adverts(
        records,
        profiles,
        args.output,
        settings,
        band(args),
        args.language,
        gzip_matrix=args.gzip_matrix,
    )


def fold_in(spark: SparkSession, args: Namespace) -> None:
    """Give new documents vectors in a learned space, under their line numbers."""
    term_factors = embedding.load_term_factors(spark, args.embedding)
    write_factors(
        factorization.fold_in(_read_corpus(spark, args), term_factors), args.output
    )


def extend_factors(spark: SparkSession, args: Namespace) -> None:
    """Give the n-grams of new documents vectors in a learned space, without moving the others."""
    term_factors = embedding.load_term_factors(spark, args.embedding)
    embedding.extend_factors(
        _read_corpus(spark, args), term_factors, args.output, band(args)
    )


def extend_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Merge text into a stored vocabulary without renumbering; each path is merged once."""
    VocabularyStore(spark, args.store, band(args)).merge(
        args.labeled, _read_corpus(spark, args)
    )


def _read_corpus(spark: SparkSession, args: Namespace) -> TextCorpus:
    return TextCorpus(
        parse_labeled_text(read_lines(spark, args.labeled, number_as="line_id"))
    )


def _add_factorization_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rank", type=int, default=FactorSettings.rank, help="vector length"
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=FactorSettings.iterations,
        help="least squares iterations",
    )
    parser.add_argument(
        "--solver",
        choices=factorization.SOLVERS,
        default=FactorSettings.solver,
        help="'wide' takes more than 2**31 documents",
    )
    parser.add_argument(
        "--gzip-matrix",
        action="store_true",
        help="compress the matrix, the largest output by far",
    )
    add_doc_frequency_arguments(parser)
