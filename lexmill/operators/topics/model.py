"""Topic model representation: a sparse topic-term count table, its dimensions and its priors."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from lexmill.functions.vectors import double_array
from lexmill.plans.joins import fits_broadcast, join_lookup
from lexmill.plans.term_vectors import TermVectors, term_vectors
from lexmill.plans.workspace import materialize

# Symmetric Dirichlet priors on the document-topic and topic-term distributions.
DEFAULT_ALPHA = 0.1
DEFAULT_BETA = 0.01


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model backed by a sparse ``counts`` table of ``topic``, ``term_no`` and ``n``.

    Missing entries are zero, and ``totals`` holds the total count per topic. ``alpha`` smooths the
    document-topic distributions and ``beta`` smooths the topic-term distributions.
    """

    counts: DataFrame
    totals: np.ndarray
    num_terms: int
    alpha: float = DEFAULT_ALPHA
    beta: float = DEFAULT_BETA

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        num_topics: int,
        num_terms: int | None = None,
        alpha: float = DEFAULT_ALPHA,
        beta: float = DEFAULT_BETA,
    ) -> "TopicModel":
        """Build a model from counts. ``num_terms`` defaults to the maximum term ID plus one."""
        totals, max_term = np.zeros(num_topics), -1
        topic_stats = counts.groupBy("topic").agg(F.sum("n"), F.max("term_no"))
        for topic, total, term in topic_stats.collect():
            if not 0 <= topic < num_topics:
                raise ValueError(
                    f"topic {topic} does not belong to a model of {num_topics} topics"
                )
            totals[topic], max_term = total, max(max_term, term)
        if num_terms is not None and num_terms <= max_term:
            raise ValueError(
                f"term {max_term} does not belong to a model of {num_terms} terms"
            )
        return cls(counts, totals, num_terms or max_term + 1, alpha, beta)

    @property
    def num_topics(self) -> int:
        """The number of topics, including empty ones."""
        return len(self.totals)

    @property
    def smoothed_totals(self) -> np.ndarray:
        """The per-topic denominators of the term probabilities."""
        return self.totals + max(self.num_terms, 1) * self.beta

    @cached_property
    def vectors(self) -> TermVectors:
        """The per-term count vectors used by the samplers."""
        return term_vectors(self.by_term(), self.num_topics, self.num_terms)

    def by_term(self) -> DataFrame:
        """Return one row per ``term_no`` in ``counts``, with a ``vector`` of per-topic counts."""
        return counts_by_term(self.counts, self.num_topics)

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add ``vector``, the per-topic counts of each row's ``term_no``."""
        return self._look_up(df, self.by_term()).withColumn(
            "vector", self.or_zeros("vector")
        )

    def with_phi(self, df: DataFrame) -> DataFrame:
        """Add ``phi``, the per-topic probabilities of each row's ``term_no``."""
        phi_by_term = self.by_term().select("term_no", self.phi("vector").alias("phi"))
        default_phi = double_array(self.beta / self.smoothed_totals)
        return self._look_up(df, phi_by_term).withColumn(
            "phi", coalesce("phi", default_phi)
        )

    def topic_total(self) -> Column:
        """Return the total count for each row's ``topic``."""
        return get(double_array(self.totals), "topic")

    def or_zeros(self, vector: Column | str) -> Column:
        """Replace a null count vector with a zero vector."""
        return coalesce(vector, array_repeat(lit(0.0), self.num_topics))

    def phi(self, vector: Column | str) -> Column:
        """Compute a term's smoothed probability in each topic from its count vector."""
        totals = double_array(self.smoothed_totals)
        return zip_with(vector, totals, lambda n, total: (n + self.beta) / total)

    def _look_up(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        max_bytes = self.num_terms * (self.num_topics + 4) * 8
        size = max_bytes if fits_broadcast(df.sparkSession, max_bytes) else None
        return join_lookup(df, lookup, "term_no", "left", size=size)


@dataclass(frozen=True)
class TopicVectors:
    """A model's counts as ``pyspark.ml`` vectors, for direct use in ML pipeline stages.

    ``totals`` has one value per topic. ``topics`` has one row per ``topic``, with its counts in the
    ``features`` vector, so row size grows with the vocabulary.
    """

    totals: DenseVector
    topics: DataFrame

    @classmethod
    def of(cls, model: TopicModel) -> "TopicVectors":
        """Convert a model to dense totals and sparse topic vectors."""
        return cls(DenseVector(model.totals), materialize(to_ml_vectors(model)))

    def to_model(
        self, alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA
    ) -> TopicModel:
        """Build a model with the given priors. Totals are recomputed because a pipeline stage may
        have modified the vectors."""
        vector = unwrap_udt("features")
        size = coalesce(vector["size"], F.size(vector["values"]))
        num_terms = self.topics.agg(F.max(size)).first()[0]
        counts = counts_from_ml_vectors(self.topics)
        return TopicModel.from_counts(counts, len(self.totals), num_terms, alpha, beta)


def counts_by_term(counts: DataFrame, num_topics: int) -> DataFrame:
    """Aggregate the counts for each ``term_no`` into a dense ``vector`` indexed by topic."""
    grouped = counts.groupBy("term_no").agg(
        expr("map_from_entries(collect_list(struct(topic, double(n)))) AS cells")
    )
    dense = (
        f"transform(sequence(0, {num_topics - 1}), topic -> coalesce(cells[topic], 0))"
    )
    return grouped.selectExpr("term_no", f"{dense} AS vector")


def topic_term_probs(model: TopicModel) -> DataFrame:
    """Return the count ``n`` and probability ``phi`` for every topic-term pair."""
    term_ids = model.counts.sparkSession.range(model.num_terms)
    terms = model.with_counts(term_ids.selectExpr("int(id) AS term_no"))
    entries = arrays_zip(col("vector").alias("n"), model.phi("vector").alias("phi"))
    exploded = terms.select("term_no", posexplode(entries).alias("topic", "cell"))
    return exploded.select("topic", "term_no", "cell.*")


def topic_vectors(model: TopicModel, span: int = 2**22) -> DataFrame:
    """Return each ``topic`` as a sparse vector: ``size``, ``total``, ``indices`` and ``values``.

    To bound row size, a topic is split into one row per range of ``span`` term IDs. A topic
    without counts has an empty vector.
    """
    topics = model.counts.sparkSession.range(model.num_topics).selectExpr(
        "int(id) AS topic"
    )
    entry = when(
        col("n").isNotNull(), struct("term_no", col("n").cast("double").alias("n"))
    )
    grouped = (
        model.counts.unionByName(topics, allowMissingColumns=True)
        .groupBy("topic", expr(f"coalesce(term_no, 0) div {span}"))
        .agg(sort_array(collect_list(entry)).alias("cells"))
    )
    return grouped.select(
        "topic",
        lit(model.num_terms).alias("size"),
        get(double_array(model.totals), "topic").alias("total"),
        col("cells.term_no").alias("indices"),
        col("cells.n").alias("values"),
    )


def counts_from_vectors(vectors: DataFrame) -> DataFrame:
    """Convert the output of :func:`topic_vectors` back to a count table."""
    entries = arrays_zip(col("indices").alias("term_no"), col("values").alias("n"))
    return vectors.select("topic", inline(entries))


def to_ml_vectors(model: TopicModel) -> DataFrame:
    """Return each ``topic``, its ``total`` and its counts as a sparse MLlib ``features`` vector."""
    vectors = topic_vectors(model, span=max(model.num_terms, 1))
    udt_struct = struct(lit(0).alias("type"), "size", "indices", "values").alias(
        "features"
    )
    parsed = from_json(
        to_json(struct(udt_struct)), StructType().add("features", VectorUDT())
    )
    return vectors.select("topic", "total", parsed["features"].alias("features"))


def counts_from_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Extract the non-zero counts from each ``topic``'s sparse or dense ``features`` vector."""
    unwrapped = vectors.select("topic", unwrap_udt("features").alias("vector"))
    entries = unwrapped.select(
        "topic", "vector.indices", posexplode("vector.values").alias("pos", "n")
    )
    term_expr = "coalesce(get(indices, pos), pos) AS term_no"
    return entries.selectExpr("topic", term_expr, "n").filter("n != 0")
