"""Parsers for the line formats of the input files.

Each takes a DataFrame with a ``raw_text`` column, from :func:`lexmill.sources.text.read_lines`, a
table or a stream, and preserves its other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    when,
)

from lexmill.functions.text import split_fields
from lexmill.plans.projections import with_column_no_pushdown

REPLACEMENT_ENTRY_PATTERN = "^([^ ]+) +([^ ]+)"
DOCUMENT_ID_PATTERN = r"\A[0-9]{1,18}\z"
# Use possessive quantifiers: a backtracking group overflows the JVM stack on long documents.
TERM_NUMBERS_PATTERN = r"\A[0-9]{1,9}+(?:;[0-9]{1,9}+)*+;*+\z"


def parse_labeled_text(lines_df: DataFrame) -> DataFrame:
    """Parse ``text`` and ``label`` from lines that have exactly two fields."""
    fields = col("_fields")
    return (
        with_column_no_pushdown(lines_df, "_fields", split_fields("raw_text"))
        .filter(size(fields) == 2)
        .withColumns({"text": get(fields, 0), "label": get(fields, 1)})
        .drop("raw_text", "_fields")
    )


def parse_tagged_text(lines_df: DataFrame) -> DataFrame:
    """Parse ``lang``, ``text`` and ``label`` from lines that start with those three fields."""
    fields = col("_fields")
    return (
        with_column_no_pushdown(lines_df, "_fields", split_fields("raw_text"))
        .filter(size(fields) >= 3)
        .withColumns(
            {name: get(fields, i) for i, name in enumerate(["lang", "text", "label"])}
        )
        .drop("raw_text", "_fields")
    )


def get_malformed_tagged_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_tagged_text` rejects."""
    return lines_df.filter(_is_false_or_null(size(split_fields("raw_text")) >= 3))


def validate_id_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each ``doc_id TAB n;n;...`` line and parse the valid ones.

    The status is ``ok``, ``empty``, ``no_terms``, ``bad_doc_id`` or ``bad_term``. ``doc_id`` and
    ``terms`` are null unless it is ``ok``. Extra fields and trailing semicolons are ignored.
    """
    fields = col("_fields")
    doc_id, terms = get(fields, 0), get(fields, 1)
    status = (
        when(fields.isNull() | (fields == array(lit(""))), "empty")
        .when(size(fields) == 1, "no_terms")
        .when(~doc_id.rlike(DOCUMENT_ID_PATTERN), "bad_doc_id")
        .when(~terms.rlike(TERM_NUMBERS_PATTERN), "bad_term")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    term_ids = split(expr("trim(TRAILING ';' FROM get(_fields, 1))"), ";")
    parsed_cols = {
        "doc_id": when(is_valid, doc_id.try_cast("long")),
        "terms": when(is_valid, term_ids.try_cast("array<int>")),
    }
    split_df = lines_df.withColumn("_fields", split_fields("raw_text"))
    return (
        with_column_no_pushdown(split_df, "status", status)
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def parse_id_corpus(lines_df: DataFrame) -> DataFrame:
    """Parse ``doc_id`` and the ordered ``terms`` from valid lines."""
    valid_df = (
        validate_id_lines(lines_df).filter("status = 'ok'").drop("raw_text", "status")
    )
    return with_column_no_pushdown(valid_df, "terms", col("terms"))


def get_malformed_id_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_id_corpus` rejects, with their ``status``."""
    return validate_id_lines(lines_df).filter("status != 'ok'").drop("doc_id", "terms")


def parse_replacements(lines_df: DataFrame) -> DataFrame:
    """Parse one rule per ``term``, with its ``replacement`` and its number of ``entries``.

    Entries are deduplicated by term, keeping the one with the highest ``line_no``.
    """
    term, replacement = (
        regexp_extract("raw_text", REPLACEMENT_ENTRY_PATTERN, i) for i in (1, 2)
    )
    return (
        lines_df.filter(col("raw_text").rlike(REPLACEMENT_ENTRY_PATTERN))
        .groupBy(term.alias("term"))
        .agg(
            max_by(replacement, "line_no").alias("replacement"),
            count("*").alias("entries"),
        )
    )


def get_malformed_replacement_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_replacements` rejects."""
    return lines_df.filter(
        _is_false_or_null(col("raw_text").rlike(REPLACEMENT_ENTRY_PATTERN))
    )


def parse_stopwords(lines_df: DataFrame) -> DataFrame:
    """Return each distinct non-null line as a ``term``, without trimming or lowercasing."""
    return lines_df.select(col("raw_text").alias("term")).dropna().distinct()


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))
