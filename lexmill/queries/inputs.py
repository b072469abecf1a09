"""Load the tables in a data directory as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.corpus import TextCorpus
from lexmill.operators.language import LanguageDetector
from lexmill.operators.matrix import index_rows
from lexmill.operators.topics.counts import count_topics
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.states import filter_sampled_documents
from lexmill.operators.vocabulary import build_vocabulary
from lexmill.operators.words import WordLists
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.sources import layouts
from lexmill.sources.profiles import parse_language_profiles, read_language_profiles
from lexmill.sources.tables import load_table
from lexmill.sources.text import (
    RECORD_TERMINATOR,
    read_lines,
    read_records,
    write_lines,
)

# Number of topics in the saved_model and topic_states tables.
NUM_TOPICS = 10


def adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw advert records."""
    return load_table(spark, data_dir, "advert_records")


def load_labeled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed labeled lines as ``line_id``, ``text`` and ``label``."""
    return layouts.parse_labeled_text(load_table(spark, data_dir, "labeled_lines"))


def load_tagged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed tagged lines as ``line_id``, ``lang``, ``text`` and ``label``."""
    return layouts.parse_tagged_text(load_table(spark, data_dir, "tagged_lines"))


def load_labeled_corpus(spark: SparkSession, data_dir: str) -> TextCorpus:
    """Load the labeled documents as a corpus for n-gram extraction."""
    return TextCorpus(load_labeled_documents(spark, data_dir))


def load_tagged_corpus(spark: SparkSession, data_dir: str) -> TextCorpus:
    """Load the tagged documents as a corpus for n-gram extraction."""
    return TextCorpus(load_tagged_documents(spark, data_dir))


def load_rows_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[TextCorpus, DataFrame]:
    """Return the labeled corpus keyed by ``row_id`` and its n-gram vocabulary."""
    corpus = TextCorpus(index_rows(load_labeled_documents(spark, data_dir)), "row_id")
    return corpus, build_vocabulary(corpus)


def load_id_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of term IDs as ``line_id`` and ``terms``."""
    return layouts.parse_id_corpus(load_table(spark, data_dir, "id_lines")).drop(
        "doc_id"
    )


def load_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Load the replacement rules and stop words."""
    return WordLists(
        layouts.parse_replacements(load_table(spark, data_dir, "replacement_lines")),
        layouts.parse_stopwords(load_table(spark, data_dir, "stopword_lines")),
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the language profiles."""
    return parse_language_profiles(_load_profile_lines(spark, data_dir))


def load_detector(spark: SparkSession, data_dir: str) -> LanguageDetector:
    """Build a language detector from the language profiles."""
    return LanguageDetector.from_profiles(profiles(spark, data_dir))


def load_sampled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved documents that have a valid topic assignment for every token."""
    return filter_sampled_documents(
        load_table(spark, data_dir, "topic_states"), NUM_TOPICS
    )


def load_state_model(spark: SparkSession, data_dir: str) -> TopicModel:
    """Build a topic model by counting the assignments from :func:`load_sampled_states`."""
    counts = materialize(count_topics(load_sampled_states(spark, data_dir)))
    return TopicModel.from_counts(counts, NUM_TOPICS)


def saved_model(spark: SparkSession, data_dir: str) -> TopicModel:
    """Load the topic model pretrained on an older corpus."""
    return TopicModel.from_counts(
        load_table(spark, data_dir, "saved_model"), NUM_TOPICS
    )


def adverts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the advert texts to record files and read them back as the cleaning job does."""
    path = scratch_path(spark, "records")
    records = adverts(spark, data_dir).dropna(subset="raw_text")
    write_lines(records, "raw_text", path, RECORD_TERMINATOR)
    return read_records(spark, path)


def export_lines(lines: DataFrame) -> str:
    """Write numbered lines to a new directory and return its path. Nulls become empty lines."""
    path = scratch_path(lines.sparkSession, "lines")
    write_lines(lines.orderBy(lines.columns[0]), "raw_text", path)
    return path


def lines_from_files(
    spark: SparkSession, data_dir: str, table_name: str, *, keep_nulls: bool = False
) -> DataFrame:
    """Export a table to text files and read the lines back as a job does, numbered from 0."""
    lines = load_table(spark, data_dir, table_name)
    path = export_lines(lines if keep_nulls else lines.dropna())
    return read_lines(spark, path, number_as=lines.columns[0])


def profiles_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the language profiles to JSON Lines and read them back as a job does."""
    path = scratch_path(spark, "profiles")
    write_lines(_load_profile_lines(spark, data_dir), "raw_text", path)
    return read_language_profiles(spark, path)


def _load_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Replacing line breaks is safe: valid JSON only allows them as whitespace between tokens.
    single_line_expr = r"translate(profile_json, '\r\n', '  ') AS raw_text"
    return load_table(spark, data_dir, "language_profiles").selectExpr(single_line_expr)
