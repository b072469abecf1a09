"""Build, merge and average topic-term count tables (``topic``, ``term_no``, ``n``)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    try_divide,
)

from lexmill.operators.topics.model import DEFAULT_BETA
from lexmill.plans.groups import with_group_total


def validate_schedule(sweeps: int, burn_in: int) -> None:
    """Raise ``ValueError`` unless ``burn_in`` is positive and at least one sweep follows it."""
    if not sweeps > burn_in > 0:
        raise ValueError(
            f"need sweeps > burn-in > 0, got {sweeps} sweeps and burn-in {burn_in}"
        )


def count_topics(states: DataFrame) -> DataFrame:
    """Count the tokens of sampled documents by topic and term."""
    tokens = states.select(
        inline(arrays_zip("topics", "terms")).alias("topic", "term_no")
    )
    return tokens.groupBy("topic", "term_no").agg(count("*").alias("n"))


def merge_topic_counts(*tables: DataFrame) -> DataFrame:
    """Union tables and sum all value columns by topic and term. Missing columns count as zero."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    value_cols = [name for name in combined.columns if name not in ("topic", "term_no")]
    return combined.groupBy("topic", "term_no").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in value_cols)
    )


def with_topic_totals(counts: DataFrame) -> DataFrame:
    """Add ``topic_total``, the sum of ``n`` per topic."""
    return with_group_total(counts, ["topic"], "n", "topic_total")


def serving_probabilities(counts: DataFrame, beta: float = DEFAULT_BETA) -> DataFrame:
    """Drop zero and negative counts, then compute the smoothed ``phi`` from the remaining rows."""
    positive_counts = with_topic_totals(counts.filter("n > 0"))
    num_terms = positive_counts.agg(F.max("term_no") + 1.0).scalar()
    phi = try_divide(col("n") + beta, col("topic_total") + num_terms * beta)
    return positive_counts.select("topic", "term_no", "n", phi.alias("phi"))


def is_complete_update() -> Column:
    """Return a predicate matching change log rows whose required fields are all non-null."""
    return expr(
        "sweep IS NOT NULL AND topic IS NOT NULL AND term_no IS NOT NULL AND inc IS NOT NULL"
    )


def average_topic_counts(
    initial_counts: DataFrame, updates: DataFrame, sweeps: int, burn_in: int
) -> DataFrame:
    """Compute mean counts over the sweeps after burn-in from initial counts and a change log.

    An update applies from its ``sweep`` onward, so it is weighted by the number of averaged sweeps
    it affects. This avoids building a table per sweep. Redelivered updates are deduplicated.
    """
    validate_schedule(sweeps, burn_in)
    weight = sweeps + 1 - greatest("sweep", lit(burn_in + 1))
    changes = (
        updates.filter(is_complete_update() & (col("sweep") <= sweeps))
        .distinct()
        .select("topic", "term_no", (col("inc").cast("long") * weight).alias("change"))
    )
    mean = col("n") + col("change") / (sweeps - burn_in)
    merged = merge_topic_counts(initial_counts, changes)
    return merged.select("topic", "term_no", mean.alias("n")).filter("n != 0")
