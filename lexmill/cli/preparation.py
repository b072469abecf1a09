"""Commands that clean text and separate it by language."""

from argparse import Namespace

from pyspark.sql import SparkSession

from lexmill.cli.arguments import add_command, add_language_argument
from lexmill.jobs import preparation
from lexmill.jobs.section_store import SectionStore, iter_monthly_batches
from lexmill.operators import profiles
from lexmill.operators.cleaning import SECTION_LABELS
from lexmill.sources.profiles import read_language_profiles, write_language_profiles
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.text import read_lines, read_records


def register(subparsers) -> None:
    """Register the text preparation subcommands."""
    parser = add_command(subparsers, clean, "records", "output")
    parser.add_argument("--dedupe", action="store_true", help="write equal lines once")
    parser.add_argument(
        "--labels", nargs="+", default=SECTION_LABELS, help="sections to keep"
    )
    add_command(subparsers, merge_deliveries, "arrivals", "store")
    add_language_argument(
        add_command(subparsers, separate, "lines", "output", "profiles")
    )
    add_command(subparsers, split_languages, "lines", "output", "profiles")
    add_language_argument(
        add_command(subparsers, prepare, "records", "output", "profiles")
    )
    parser = add_command(subparsers, train_profiles, "samples", "output")
    parser.add_argument(
        "--extend", metavar="PROFILES", help="profiles to add the samples to"
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Turn raw records into normalized lines of the wanted sections."""
    records = read_records(spark, args.records)
    preparation.clean_corpus(
        records, args.output, dedupe=args.dedupe, labels=args.labels
    )


def merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge the unseen advert records into a stored table of distinct sections."""
    store = SectionStore(spark, args.store)
    records = spark.read.schema(SCHEMAS["advert_records"]).parquet(args.arrivals)
    for _, batch in iter_monthly_batches(records):
        store.merge(batch)


def separate(spark: SparkSession, args: Namespace) -> None:
    """Write one language's lines and the undetectable ones to <output>_<language>."""
    lang_profiles = read_language_profiles(spark, args.profiles)
    lines = read_lines(spark, args.lines, number_as="line_id")
    preparation.separate_language(lines, lang_profiles, args.output, args.language)


def split_languages(spark: SparkSession, args: Namespace) -> None:
    """Write every line to the folder of its language."""
    lang_profiles = read_language_profiles(spark, args.profiles)
    lines = read_lines(spark, args.lines, number_as="line_id")
    preparation.split_languages(lines, lang_profiles, args.output)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records and keep one language, as input for the embed command."""
    lang_profiles = read_language_profiles(spark, args.profiles)
    preparation.prepare_corpus(
        read_records(spark, args.records), lang_profiles, args.output, args.language
    )


def train_profiles(spark: SparkSession, args: Namespace) -> None:
    """Build language profiles from texts of known language."""
    samples = spark.read.parquet(args.samples)
    if args.extend:
        ngrams = profiles.update_profiles(
            read_language_profiles(spark, args.extend), samples
        )
    else:
        ngrams = profiles.train_profiles(samples)
    write_language_profiles(profiles.pack_profiles(ngrams), args.output)
