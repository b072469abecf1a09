"""CLI with one subcommand per operator, reading a Parquet table and writing to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmill.cli import run_command
from lexmill.cli.arguments import add_command
from lexmill.llm import bpe, web_archives
from lexmill.llm.decontamination import decontaminate
from lexmill.llm.licenses import scan_licenses
from lexmill.llm.main_text import extract_main_text
from lexmill.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from lexmill.llm.quality import fit_quality_rules, apply_quality_rules
from lexmill.llm.substrings import PassageSettings, remove_repeated_passages
from lexmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lexmill.llm.url_filter import apply_url_rules


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator. Return exit code 0 on success, 1 on failure or 2 on a usage error."""
    parser = argparse.ArgumentParser(
        "lexmill.llm", description="Prepare training text on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_subcommand(handler, input_help: str) -> argparse.ArgumentParser:
        subparser = add_command(subparsers, handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="output folder")
        return subparser

    pages_help = "table of page_id, url and html"
    docs_help = "table of doc_id and text"
    add_subcommand(archive, pages_help)
    add_subcommand(read_archives, "folder of packages").add_argument(
        "--pattern",
        help="names of the packages, such as '*.wacz', if another tool wrote them",
    )
    add_subcommand(extract, pages_help)
    url_parser = add_subcommand(filter_urls, pages_help)
    url_parser.add_argument("rules", help="table of host, path and verdict")
    url_parser.add_argument("--redirects", help="table of source and target")
    add_subcommand(licenses, docs_help)
    add_subcommand(quality, docs_help).add_argument(
        "labels", help="table of doc_id and quality"
    )
    add_subcommand(toxicity, docs_help).add_argument(
        "--labels", help="table of doc_id and toxic"
    )
    add_subcommand(dedupe, docs_help).add_argument(
        "--threshold",
        type=float,
        default=SimilaritySettings.threshold,
        help="least similarity",
    )
    add_subcommand(dedupe_passages, docs_help).add_argument(
        "--window", type=int, default=PassageSettings.window, help="words in a passage"
    )
    add_subcommand(remove_benchmark, docs_help).add_argument(
        "benchmark", help="table of item_id and text"
    )
    add_subcommand(tokenize, docs_help).add_argument(
        "--ranks", help="rank file; else from $TOKENIZER_DIR"
    )
    return run_command(parser, argv)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC records in ZIP packages."""
    web_archives.write_packages(_read_input(spark, args), args.output)


def read_archives(spark: SparkSession, args: Namespace) -> None:
    """Read WARC records from ZIP packages into a table."""
    if args.pattern:
        packages = web_archives.find_packages(spark, args.input, args.pattern)
    else:
        packages = web_archives.list_packages(spark, args.input)
    web_archives.read_records(web_archives.read_index(packages)).write.parquet(
        args.output
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Replace each page's HTML with its main text."""
    extract_main_text(_read_input(spark, args)).write.parquet(args.output)


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each page based on its URL and aliases."""
    redirects_df = spark.read.parquet(args.redirects) if args.redirects else None
    result_df = apply_url_rules(
        _read_input(spark, args), spark.read.parquet(args.rules), redirects_df
    )
    result_df.write.parquet(args.output)


def licenses(spark: SparkSession, args: Namespace) -> None:
    """Annotate each document with its declared licenses."""
    scan_licenses(_read_input(spark, args)).write.parquet(args.output)


def quality(spark: SparkSession, args: Namespace) -> None:
    """Fit and print quality rules, then classify each document."""
    rules = fit_quality_rules(_read_input(spark, args), spark.read.parquet(args.labels))
    print(*rules.describe(), sep="\n")
    apply_quality_rules(_read_input(spark, args), rules).write.parquet(args.output)


def toxicity(spark: SparkSession, args: Namespace) -> None:
    """Add a toxicity score to each document, training first if labels are provided."""
    documents = _read_input(spark, args)
    model = ToxicityModel()
    if args.labels:
        model = fit_toxicity(documents, spark.read.parquet(args.labels))
    score_toxicity(documents, model).write.parquet(args.output)


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per near-duplicate cluster."""
    deduped_df = drop_near_duplicates(
        _read_input(spark, args), SimilaritySettings(args.threshold)
    )
    deduped_df.write.parquet(args.output)


def dedupe_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that appear in an earlier document."""
    deduped_df = remove_repeated_passages(
        _read_input(spark, args), PassageSettings(args.window)
    )
    deduped_df.write.parquet(args.output)


def remove_benchmark(spark: SparkSession, args: Namespace) -> None:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    clean_df = decontaminate(
        _read_input(spark, args), spark.read.parquet(args.benchmark)
    )
    clean_df.write.parquet(args.output)


def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Replace each text with its token IDs."""
    encoded_df = bpe.encode(_read_input(spark, args), bpe.Vocabulary.load(args.ranks))
    encoded_df.drop("text").write.parquet(args.output)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.input)
