"""Clean and report on raw job ad records formatted as ``text TAB [other fields TAB] label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_distinct,
    element_at,
    inline,
    lit,
    percentile_approx,
    size,
    substring_index,
    when,
)

from lexmill.functions.text import normalize_text, split_fields, tokenize
from lexmill.plans.groups import with_group_total
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.projections import with_column_no_pushdown

# Normalized labels of the job ad sections to keep.
SECTION_LABELS = ("societe descriptif", "description", "profil recherche")


def normalize_records(records: DataFrame) -> DataFrame:
    """Add the normalized ``line``, its ``n_fields``, and its first and last fields as ``text`` and
    ``label``. A single-field record uses that field for both."""
    fields = split_fields("line")
    return with_column_no_pushdown(
        ensure_min_parallelism(records), "line", normalize_text("raw_text")
    ).withColumns(
        {
            "text": substring_index("line", "\t", 1),
            "label": element_at(fields, -1),
            "n_fields": array_size(fields),
        }
    )


def filter_nonblank(normalized_df: DataFrame) -> DataFrame:
    """Keep the normalized records whose text contains at least one letter."""
    return normalized_df.filter(_has_letter())


def filter_labels(
    normalized_df: DataFrame, labels: Sequence[str] = SECTION_LABELS
) -> DataFrame:
    """Keep the records whose label exactly matches one of ``labels``."""
    return normalized_df.filter(col("label").isin(*labels))


def clean_records(
    records: DataFrame, labels: Sequence[str] = SECTION_LABELS
) -> DataFrame:
    """Normalize records and keep the non-blank ones with an accepted label.

    Replaces ``raw_text`` with ``line``, ``text`` and ``label``.
    """
    normalized_df = normalize_records(records.filter(col("raw_text").isNotNull()))
    return filter_labels(filter_nonblank(normalized_df), labels).drop(
        "raw_text", "n_fields"
    )


def dedupe_records(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate by ``line``, returning each line with its ``label`` and number of ``copies``."""
    return cleaned_df.groupBy("line", "label").agg(count("*").alias("copies"))


def with_cleaning_outcome(
    records: DataFrame, labels: Sequence[str] = SECTION_LABELS
) -> DataFrame:
    """Add each record's ``outcome``: ``kept``, or the reason why cleaning drops it."""
    outcome = (
        when(col("line").isNull(), "null_text")
        .when(~_has_letter(), "blank_text")
        .when(col("label").isin(*labels), "kept")
        .when(col("n_fields") == 1, "no_label")
        .otherwise("other_label")
    )
    return normalize_records(records).select(*records.columns, outcome.alias("outcome"))


def shares_by_employer(records: DataFrame, category_col: str) -> DataFrame:
    """Count ``records`` per employer and category, with their ``share`` of the employer's total."""
    counts = records.groupBy("employer_id", category_col).agg(
        count("*").alias("records")
    )
    # Each window partition has one row per category, regardless of the employer's record count.
    total = F.sum("records").over(Window.partitionBy("employer_id"))
    return counts.withColumn("share", col("records") / total)


def label_statistics(
    records: DataFrame, labels: Sequence[str] = SECTION_LABELS
) -> DataFrame:
    """Return each normalized label's record count, employer count, share and ``accepted`` flag."""
    label_counts = (
        normalize_records(records)
        .filter("n_fields >= 2")
        .groupBy("label")
        .agg(
            count("*").alias("records"),
            count_distinct("employer_id").alias("employers"),
        )
    )
    return with_group_total(label_counts, [], "records", "total").select(
        *label_counts.columns,
        (col("records") / col("total")).alias("share"),
        col("label").isin(*labels).alias("accepted"),
    )


def length_quantiles(
    cleaned_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the approximate word count ``n_words`` for each label and percentile ``pct``.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    length_stats = cleaned_df.groupBy("label").agg(
        count("*").alias("records"),
        percentile_approx(size(tokenize("text")), fractions, accuracy).alias("n_words"),
    )
    quantiles = arrays_zip(lit(list(percentiles)).alias("pct"), "n_words")
    return length_stats.select("label", "records", inline(quantiles)).select(
        "label", "pct", "records", "n_words"
    )


def _has_letter() -> Column:
    return ~col("text").isin("", " ")
