"""Summary statistics and data quality checks to run on a corpus of term IDs before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    when,
)

from lexmill.plans.joins import join_lookup
from lexmill.plans.workspace import materialize


def vocabulary_size() -> Column:
    """Return an aggregate expression for the maximum term ID plus one, so unused IDs count too."""
    return coalesce(F.max(array_max("terms")) + 1, lit(0)).alias("vocabulary_size")


def corpus_size(validated_lines: DataFrame) -> DataFrame:
    """Return one row of corpus size statistics. Lines with null ``terms`` count as malformed."""
    # Count line-level metrics only at each line's first distinct term, so one pass is enough.
    line_terms = validated_lines.select(
        array_size("terms").alias("length"),
        posexplode_outer(array_distinct("terms")).alias("pos", "term_no"),
    )
    term_stats = line_terms.groupBy("term_no").agg(
        expr("count_if(pos = 0) AS documents"),
        expr("count_if(length IS NULL) AS rejected"),
        expr("sum(if(pos = 0, length, 0)) AS tokens"),
        expr("count(pos) AS cells"),
        expr("max(length) AS longest"),
    )
    return term_stats.agg(
        *(
            F.sum(name).alias(name)
            for name in ("documents", "rejected", "tokens", "cells")
        ),
        F.max("longest").alias("longest"),
        (F.max("term_no") + 1).alias("vocabulary_size"),
        count("term_no").alias("distinct_terms"),
    ).fillna(0)


def with_doc_id_count(lines: DataFrame) -> DataFrame:
    """Add ``same_id``, the number of lines with the same ``doc_id``, or null if the ID is null."""
    lines = materialize(lines)
    # Most IDs are unique, so the table of duplicates is small enough for a cheap lookup join.
    duplicates = (
        lines.dropna(subset="doc_id").groupBy("doc_id").count().filter("count > 1")
    )
    id_count = when(col("doc_id").isNotNull(), coalesce("count", lit(1)))
    joined = join_lookup(lines, duplicates, "doc_id", "left")
    return joined.select(*lines.columns, id_count.alias("same_id"))
