"""Readers and writers for the text formats that jobs export."""

import logging
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    element_at,
    expr,
    lit,
    regexp_extract,
    split,
    translate,
)

from lexmill.functions.text import split_fields
from lexmill.functions.vectors import is_finite_vector
from lexmill.kernels.arrays import unflatten
from lexmill.sources.files import write_text_groups
from lexmill.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)


def write_records(records: DataFrame, path: str) -> None:
    """Write the cleaned ``line`` of each record."""
    write_lines(records, "line", path)


def read_clean_records(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned records as ``line`` and ``label``."""
    return read_lines(spark, path).select(
        col("raw_text").alias("line"),
        element_at(split_fields("raw_text"), -1).alias("label"),
    )


def write_labeled_text(documents: DataFrame, path: str) -> None:
    """Write ``text TAB label`` lines, the input of the vector job."""
    write_lines(documents, concat_ws("\t", "text", "label"), path)


def write_id_corpus(corpus: DataFrame, path: str) -> None:
    """Write ``doc_id TAB n;n;...`` lines, the input of the topic job."""
    write_lines(corpus, concat_ws("\t", "doc_id", _join_numbers("terms")), path)


def write_language_split(
    lines: DataFrame, path: str, *, folder_per_tag: bool = False
) -> None:
    """Write ``tag TAB line`` lines, optionally partitioned into ``tag=...`` subdirectories."""
    text = concat_ws("\t", "tag", "line")
    if folder_per_tag:
        lines.select("tag", text).write.partitionBy("tag").text(path)
    else:
        write_lines(lines, text, path)


def write_lines_by_tag(lines: DataFrame, tags: Collection[str], path: str) -> None:
    """Write ``tag TAB line`` lines for a small set of tags to one directory, ordered by tag."""
    tag_index = array_position(lit(sorted(tags)), col("tag")).alias("group")
    matching_lines = lines.filter(col("tag").isin(*tags))
    write_text_groups(
        matching_lines.select(tag_index, concat_ws("\t", "tag", "line")), path
    )


def read_language_split(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned or unpartitioned language split as ``tag`` and ``line``."""
    parts = split("raw_text", "\t", 2)
    return read_lines(spark, path).select(parts[0].alias("tag"), parts[1].alias("line"))


def write_factors(factors: DataFrame, path: str) -> None:
    """Write ``id`` and ``features`` as ``id;f1;...;fr`` lines at full precision."""
    write_lines(factors, concat_ws(";", "id", _join_numbers("features")), path)


def export_finite_factors(factors: DataFrame, path: str) -> int:
    """Write the vectors with no null or non-finite values and return the number skipped."""
    is_valid = is_finite_vector("features")
    write_factors(factors.filter(is_valid), path)
    num_skipped = factors.filter(~is_valid).count()
    log.log(
        logging.WARNING if num_skipped else logging.INFO,
        "left out %d vectors",
        num_skipped,
    )
    return num_skipped


def read_factors(
    spark: SparkSession, path: str, element_type: str = "float"
) -> DataFrame:
    """Read vectors as ``id`` and ``features``, an array of ``float`` or ``double``."""
    parts = split("raw_text", ";", 2)
    return read_lines(spark, path).select(
        parts[0].cast("long").alias("id"),
        split(parts[1], ";").cast(f"array<{element_type}>").alias("features"),
    )


def write_matrix(cells: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write ``((row_id,term_id),tf)`` lines.

    The output is many times larger than the source text, so use ``gzip`` for a large corpus.
    """
    lines = cells.selectExpr(
        "concat('((', row_id, ',', term_id, '),', tf, ')') AS line"
    )
    if gzip:
        lines = lines.mapInArrow(_join_lines, "line string")
    write_lines(lines, "line", path, gzip=gzip)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read matrix entries as ``row_id``, ``term_id`` and ``tf``."""
    parts = split(translate("raw_text", "()", ""), ",")
    return read_lines(spark, path).select(
        parts[0].cast("long").alias("row_id"),
        parts[1].cast("int").alias("term_id"),
        parts[2].cast("long").alias("tf"),
    )


def write_labels(rows: DataFrame, path: str) -> None:
    """Write ``(row_id,label)`` lines."""
    write_lines(rows, expr("concat('(', row_id, ',', label, ')')"), path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read row labels as ``row_id`` and ``label``."""
    pattern = r"(?s)\A\((\d+),(.*)\)\z"
    return read_lines(spark, path).select(
        regexp_extract("raw_text", pattern, 1).cast("long").alias("row_id"),
        regexp_extract("raw_text", pattern, 2).alias("label"),
    )


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write ``term TAB df`` lines, where ``term_id`` is the zero-based line number across files."""
    write_lines(vocabulary.orderBy("term_id"), concat_ws("\t", "term", "df"), path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary as ``term_id``, ``term`` and ``df``."""
    pattern = r"(?s)\A(.*)\t(\d+)\z"
    return read_lines(spark, path, number_as="term_id").select(
        col("term_id").cast("int"),
        regexp_extract("raw_text", pattern, 1).alias("term"),
        regexp_extract("raw_text", pattern, 2).cast("long").alias("df"),
    )


def quarantine_rows(rejected: DataFrame, path: str) -> int:
    """Write rejected rows to Parquet for inspection, then log and return the row count."""
    observation = Observation()
    rejected.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    count = observation.get["rows"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "set %d rows aside in %s",
        count,
        path,
    )
    return count


def _join_numbers(column_name: str) -> Column:
    return array_join(col(column_name).cast("array<string>"), ";")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch of lines into one row to amortize the compressor's per-row cost."""
    for batch in filter(len, batches):
        lines = unflatten(batch["line"].fill_null("").cast(pa.string()), [len(batch)])
        yield pa.record_batch({"line": pc.binary_join(lines, "\n")})
