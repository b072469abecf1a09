"""Topic model reports: top terms, top documents, coherence and drift."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from lexmill.functions.vectors import double_array
from lexmill.operators.topics.model import DEFAULT_ALPHA, TopicModel
from lexmill.operators.topics.states import document_topic_probs, document_topic_counts
from lexmill.plans.groups import top_per_group
from lexmill.plans.partitioning import repartition_by_key


def top_topic_terms(model: TopicModel, top_n: int) -> DataFrame:
    """Return the counts of each topic's most frequent terms, with their rank in ``place``."""
    return top_per_group(model.counts, ["topic"], [desc("n"), "term_no"], top_n)


def top_terms(model: TopicModel, top_n: int = 20) -> DataFrame:
    """Return each topic's top terms with ``phi`` and ``term_share``.

    ``term_share`` is the fraction of the term's total count assigned to the topic.
    """
    counts_df = model.counts.withColumn(
        "term_share", col("n") / F.sum("n").over(Window.partitionBy("term_no"))
    )
    phi = (col("n") + model.beta) / get(double_array(model.smoothed_totals), "topic")
    return top_topic_terms(replace(model, counts=counts_df), top_n).select(
        "topic", "place", "term_no", "n", phi.alias("phi"), "term_share"
    )


def summarize_topics(
    model: TopicModel, vocabulary: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return one row per ``topic`` with its ``top_terms`` as a space-separated string."""
    top_terms_df = top_topic_terms(model, top_n).withColumnRenamed("term_no", "term_id")
    decoded_df = vocabulary.join(broadcast(top_terms_df), "term_id")
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return decoded_df.groupBy("topic").agg(
        array_join(ranked_terms, " ").alias("top_terms")
    )


def decode_terms(model: TopicModel, vocabulary: DataFrame) -> DataFrame:
    """Join the model's counts to the vocabulary, returning ``topic``, ``term`` and ``n``."""
    term_lookup_df = vocabulary.select(col("term_id").alias("term_no"), "term")
    return model.counts.join(term_lookup_df, "term_no").select("topic", "term", "n")


def top_documents(
    states: DataFrame,
    num_topics: int,
    alpha: float = DEFAULT_ALPHA,
    key: str = "doc_id",
    top_n: int = 20,
) -> DataFrame:
    """Return the documents with the highest ``theta`` for each topic."""
    probs_df = document_topic_probs(states, num_topics, alpha, key).filter("n > 0")
    ranked_df = top_per_group(
        probs_df, ["topic"], [F.round("theta", 9).desc(), key], top_n
    )
    return ranked_df.select("topic", "place", key, "n_tokens", "theta")


def topic_shares(
    states: DataFrame, num_topics: int, group_cols: list[str]
) -> DataFrame:
    """Compute ``tokens`` and ``share`` per ``topic`` for each group of non-empty documents."""
    counts_df = states.select(
        *group_cols, posexplode(document_topic_counts(num_topics)).alias("topic", "n")
    )
    totals_df = counts_df.groupBy(*group_cols, "topic").agg(F.sum("n").alias("tokens"))
    # After aggregation, each window partition has only one row per topic.
    group_total = F.sum("tokens").over(Window.partitionBy(*group_cols))
    return totals_df.withColumn("share", col("tokens") / group_total)


def topic_coherence(
    model: TopicModel, corpus: DataFrame, key: str = "doc_id", top_n: int = 10
) -> DataFrame:
    """Compute each topic's UMass ``coherence`` (Mimno et al., 2011) and number of term ``pairs``.

    Each document is first reduced to a per-topic bitmask of the top terms it contains.
    Co-occurrences are counted from the distinct bitmasks, at most ``2**top_n`` per topic.
    """
    if not 0 < top_n < 64:
        raise ValueError(f"coherence takes 1 to 63 leading terms, got {top_n}")
    top_terms_df = top_topic_terms(model, top_n).withColumn(
        "places", count("*").over(Window.partitionBy("topic"))
    )
    bitmasks_df = (
        repartition_by_key(corpus, key)
        .select(key, explode("terms").alias("term_no"))
        .join(broadcast(top_terms_df), "term_no")
        .groupBy(key, "topic", "places")
        .agg(expr("bit_or(shiftleft(1L, place)) AS present"))
        .groupBy("topic", "places", "present")
        .count()
    )
    pairs_df = (
        bitmasks_df.selectExpr("*", "explode(sequence(1, places)) AS a")
        .filter("getbit(present, a) = 1 AND a < places")
        .selectExpr("*", "explode(sequence(a + 1, places)) AS b")
        .groupBy("topic", "a", "b")
        .agg(expr("ln((sum(count * getbit(present, b)) + 1) / sum(count)) AS score"))
    )
    scores_df = pairs_df.unionByName(
        top_terms_df.select("topic"), allowMissingColumns=True
    )
    return scores_df.groupBy("topic").agg(
        count("score").cast("int").alias("pairs"),
        coalesce(F.sum("score"), lit(0.0)).alias("coherence"),
    )


def topic_drift(old: TopicModel, new: TopicModel) -> DataFrame:
    """Compute the Hellinger ``distance`` from each old topic to each new topic.

    ``nearest`` flags the closest new topic for each old topic.
    """
    num_terms = max(old.num_terms, new.num_terms)
    old = replace(old, num_terms=num_terms)
    new = replace(new, num_terms=num_terms)
    seen_df = (
        old.by_term()
        .toDF("term_no", "old")
        .join(new.by_term().toDF("term_no", "new"), "term_no", "full")
    )
    # Terms absent from both models contribute equally, so one weighted row represents them all.
    unseen_df = seen_df.agg((num_terms - count("*")).alias("terms"))
    terms_df = seen_df.withColumn("terms", lit(1)).unionByName(
        unseen_df, allowMissingColumns=True
    )
    distances_df = (
        terms_df.withColumn("old", old.phi(old.or_zeros("old")))
        .withColumn("new", new.phi(new.or_zeros("new")))
        .select("terms", "new", posexplode("old").alias("old_topic", "p"))
        .select("terms", "old_topic", "p", posexplode("new").alias("new_topic", "q"))
        .groupBy("old_topic", "new_topic")
        .agg(expr("sqrt(sum(terms * pow(sqrt(p) - sqrt(q), 2)) / 2) AS distance"))
    )
    distance_window = Window.partitionBy("old_topic").orderBy(
        F.round("distance", 9), "new_topic"
    )
    return distances_df.withColumn("nearest", row_number().over(distance_window) == 1)
