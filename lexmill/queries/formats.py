"""Queries that export tables to the text file formats and parse those formats into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from lexmill.operators.cleaning import clean_records
from lexmill.operators.matrix import term_frequency
from lexmill.plans.workspace import scratch_path
from lexmill.queries import inputs, ngrams
from lexmill.queries.shared_sql import (
    CLEANED_CTE,
    ID_CORPUS_CTE,
    LABELED_CTE,
    VOCABULARY_CTE,
)
from lexmill.sources import exports, layouts, text
from lexmill.sources.tables import load_table


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read advert texts from record files, preserving embedded line breaks."""
    return inputs.adverts_from_files(spark, data_dir)


RAW_RECORDS_SQL = "SELECT raw_text FROM advert_records WHERE raw_text IS NOT NULL"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labeled lines from text files, with their line numbers."""
    return inputs.lines_from_files(spark, data_dir, "labeled_lines")


NUMBERED_LINES_SQL = """
    SELECT row_number() OVER (ORDER BY labeled_lines.line_id) - 1 AS line_id, raw_text
    FROM labeled_lines WHERE raw_text IS NOT NULL"""


def read_labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and label of each line that has exactly those two fields."""
    return inputs.load_labeled_documents(spark, data_dir)


LABELED_DOCUMENTS_SQL = f"WITH {LABELED_CTE} SELECT line_id, text, label FROM labeled"


def read_id_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines of term numbers into one row per token, with its position."""
    corpus = layouts.parse_id_corpus(load_table(spark, data_dir, "id_lines"))
    return corpus.select(
        "line_id", "doc_id", posexplode("terms").alias("pos", "term_no")
    )


CORPUS_TOKENS_SQL = f"""
    WITH {ID_CORPUS_CTE}
    SELECT line_id, doc_id, unnest(range(len(terms)))::INT AS pos, unnest(terms) AS term_no
    FROM corpus"""


def write_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned records file and return its lines."""
    return _write_and_read_back(
        exports.write_records, output, clean_records(inputs.adverts(spark, data_dir))
    )


RECORD_FILE_SQL = f"WITH {CLEANED_CTE} SELECT line AS raw_text FROM cleaned"


def write_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gzip-compressed matrix files and return their lines."""
    term_freqs = term_frequency(*inputs.load_rows_and_vocabulary(spark, data_dir))
    return _write_and_read_back(
        partial(exports.write_matrix, gzip=True), output, term_freqs
    )


MATRIX_FILE_SQL = f"""
    WITH {VOCABULARY_CTE} SELECT printf('((%d,%d),%d)', row_id, term_id, tf) AS raw_text FROM cells"""


def write_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the label file and return its lines."""
    return _write_and_read_back(
        exports.write_labels, output, ngrams.row_labels(spark, data_dir)
    )


LABEL_FILE_SQL = f"WITH {LABELED_CTE} SELECT printf('(%d,%s)', row_id, label) AS raw_text FROM labeled"


def write_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary file and return its lines with line numbers, which serve as term ids."""
    vocabulary = ngrams.index_vocabulary(spark, data_dir)
    return _write_and_read_back(exports.write_vocabulary, output, vocabulary, "line_no")


VOCABULARY_FILE_SQL = f"""
    WITH {VOCABULARY_CTE}
    SELECT term_id::BIGINT AS line_no, term || chr(9) || df AS raw_text FROM vocabulary"""


def _write_and_read_back(
    write_fn: Callable[[DataFrame, str], None],
    output: str | None,
    df: DataFrame,
    line_number_col: str | None = None,
) -> DataFrame:
    output_dir = output or scratch_path(df.sparkSession, "export")
    write_fn(df, output_dir)
    return text.read_lines(df.sparkSession, output_dir, number_as=line_number_col)
