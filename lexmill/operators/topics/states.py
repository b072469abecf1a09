"""Sampler state: documents with parallel ``terms`` and ``topics`` arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    size,
)

from lexmill.functions.vectors import double_array
from lexmill.operators.topics.model import DEFAULT_ALPHA, TopicModel
from lexmill.plans.partitioning import ensure_min_parallelism


def has_topics(num_topics: int) -> Column:
    """Check whether a document has a valid topic assignment for every token."""
    in_range_sql = f"forall(topics, topic -> topic BETWEEN 0 AND {num_topics - 1})"
    return expr(
        f"coalesce(array_size(topics) = array_size(terms) AND {in_range_sql}, false)"
    )


def is_sampled(num_topics: int) -> Column:
    """Check whether a document has valid topic assignments and no null tokens."""
    return has_topics(num_topics) & expr("forall(terms, term -> term IS NOT NULL)")


def filter_sampled_documents(states: DataFrame, num_topics: int) -> DataFrame:
    """Filter out documents that are unsampled or have invalid state."""
    return states.filter(is_sampled(num_topics))


def count_documents_by_status(states: DataFrame, num_topics: int) -> DataFrame:
    """Return a single row with ``sampled``, ``unsampled`` and ``damaged`` document counts."""
    sampled = is_sampled(num_topics)
    unsampled = col("terms").isNotNull() & col("topics").isNull()
    return states.agg(
        count_if(sampled).alias("sampled"),
        count_if(unsampled).alias("unsampled"),
        count_if(~sampled & ~unsampled).alias("damaged"),
    )


def known_terms(num_terms: int) -> Column:
    """Return a document's terms, excluding nulls and out-of-vocabulary terms."""
    return expr(f"coalesce(filter(terms, term -> term < {num_terms}), array())")


def filter_by_known_terms(array_sql: str, num_terms: int) -> Column:
    """Filter a per-token SQL array expression to the positions kept by :func:`known_terms`."""
    return expr(
        f"filter(coalesce({array_sql}, array()), (value, i) -> get(terms, i) < {num_terms})"
    )


def document_topic_counts(num_topics: int) -> Column:
    """Count a document's tokens assigned to each topic."""
    count_sql = "size(topics) - size(array_remove(topics, topic))"
    return expr(f"transform(sequence(0, {num_topics - 1}), topic -> {count_sql})")


def theta(count: Column, doc_length: Column, num_topics: int, alpha: float) -> Column:
    """Compute the smoothed probability of a topic with ``count`` of ``doc_length`` tokens."""
    return (count + alpha) / (doc_length + num_topics * alpha)


def explode_assignments(states: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per token with ``passthrough_cols``, ``pos``, ``term_no`` and ``topic``.

    If a sampler has dropped tokens, ``pos`` is the original index from the ``positions`` column.
    """
    if "positions" not in states.columns:
        states = states.withColumn(
            "positions", expr("transform(terms, (term, i) -> i)")
        )
    tokens = inline(arrays_zip("positions", "terms", "topics"))
    return states.select(*passthrough_cols, tokens.alias("pos", "term_no", "topic"))


def document_topic_probs(
    states: DataFrame,
    num_topics: int,
    alpha: float = DEFAULT_ALPHA,
    key: str = "doc_id",
) -> DataFrame:
    """Return ``n_tokens``, the topic's count ``n`` and ``theta`` per document and ``topic``."""
    counts_df = states.select(
        key,
        size("topics").alias("n_tokens"),
        posexplode(document_topic_counts(num_topics)).alias("topic", "n"),
    )
    return counts_df.withColumn(
        "theta", theta(col("n"), col("n_tokens"), num_topics, alpha)
    )


def dominant_topics(
    states: DataFrame, num_topics: int, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return ``n_tokens``, the most frequent ``topic`` and its ``theta`` per non-empty document.

    Ties are broken by the lowest topic ID.
    """
    topic_counts = document_topic_counts(num_topics)
    doc_length = size("topics")
    dominant_cols = {
        "n_tokens": doc_length,
        "topic": (array_position(topic_counts, array_max(topic_counts)) - 1).cast(
            "int"
        ),
        "theta": theta(array_max(topic_counts), doc_length, num_topics, alpha),
    }
    return (
        states.filter(doc_length > 0).withColumns(dominant_cols).drop("terms", "topics")
    )


def token_topic_weights(
    states: DataFrame, model: TopicModel, key: str = "doc_id"
) -> DataFrame:
    """Compute the unnormalized sampling weight for each token and ``topic``.

    ``train_weight`` excludes the token's own assignment from all counts; ``infer_weight`` does not.
    """
    doc_counts_df = ensure_min_parallelism(states).withColumn(
        "mix", document_topic_counts(model.num_topics)
    )
    tokens_df = explode_assignments(doc_counts_df, key, "mix").withColumnRenamed(
        "topic", "assigned"
    )
    token_topics_df = model.with_counts(tokens_df).select(
        "*", posexplode("vector").alias("topic", "n")
    )
    total = get(double_array(model.smoothed_totals), "topic")
    doc_topic_count = get("mix", "topic")

    def compute_weight(excluded: Column) -> Column:
        return (
            (col("n") - excluded + model.beta)
            / (total - excluded)
            * (doc_topic_count - excluded + model.alpha)
        )

    return token_topics_df.select(
        key,
        "pos",
        "topic",
        "term_no",
        compute_weight(expr("int(topic = assigned)")).alias("train_weight"),
        compute_weight(lit(0)).alias("infer_weight"),
    )
