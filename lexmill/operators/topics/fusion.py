"""Reduce the number of topics in a model by merging the most similar ones.

Dot products distribute over addition, so a small topic-by-topic Gram matrix determines every
merge. One pass over the counts computes the matrix, and a second aggregates the merged counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from lexmill.kernels.arrays import as_matrix
from lexmill.operators.topics.model import (
    DEFAULT_ALPHA,
    DEFAULT_BETA,
    TopicModel,
    TopicVectors,
)
from lexmill.plans.workspace import materialize

COSINE_DECIMALS = 9


@dataclass(frozen=True)
class MergedTopics:
    """A merged ``model``, with the sorted original topic IDs (``members``) of each new topic."""

    model: TopicModel
    members: list[list[int]]

    def cells(self) -> DataFrame:
        """Return the model's counts with each topic's ``topic_total`` and ``members``."""
        members = get(array(*map(lit, self.members)), "topic")
        return self.model.counts.withColumns(
            {"topic_total": self.model.topic_total(), "members": members}
        )

    def renumbering(self) -> DataFrame:
        """Return a lookup table from ``old_topic`` to ``topic`` for remapping stored results."""
        pairs = [
            {"old_topic": old, "topic": new}
            for old, new in enumerate(_build_topic_mapping(self.members))
        ]
        spark = self.model.counts.sparkSession
        return spark.createDataFrame(
            pa.Table.from_pylist(pairs), "old_topic int, topic int"
        )


def merge_similar_topics(
    vectors: TopicVectors,
    num_topics: int,
    alpha: float = DEFAULT_ALPHA,
    beta: float = DEFAULT_BETA,
) -> MergedTopics:
    """Merge the two topics with the highest cosine similarity until ``num_topics`` remain.

    An empty topic has a similarity of 0 to all others, and ties are broken by lowest topic ID. The
    merged topics are renumbered from 0, ordered by their smallest original ID.
    """
    if not 0 < num_topics <= len(vectors.totals):
        raise ValueError(f"cannot fuse {len(vectors.totals)} topics into {num_topics}")
    model = vectors.to_model(alpha, beta)
    members = group_by_cosine(topic_dot_products(model), num_topics)
    new_topic = get(lit(_build_topic_mapping(members)), "topic").alias("topic")
    counts = materialize(
        model.counts.groupBy(new_topic, "term_no").agg(F.sum("n").alias("n"))
    )
    totals = np.array([model.totals[group].sum() for group in members])
    return MergedTopics(replace(model, counts=counts, totals=totals), members)


def topic_dot_products(model: TopicModel) -> np.ndarray:
    """Compute the Gram matrix of the topic count vectors by summing one matrix per partition."""
    num_topics = model.num_topics

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((num_topics, num_topics))
        for batch in batches:
            counts = as_matrix(batch["vector"], num_topics)
            products += counts.T @ counts
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    partials = (
        model.by_term()
        .select("vector")
        .mapInArrow(compute_partial_products, "cell long, product double")
    )
    sums = partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    products = np.zeros(num_topics * num_topics)
    products[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    return products.reshape(num_topics, num_topics)


def group_by_cosine(products: np.ndarray, num_groups: int) -> list[list[int]]:
    """Run agglomerative clustering on a Gram matrix and return each group's sorted indices."""
    groups, products = [[member] for member in range(len(products))], products.astype(
        float
    )
    while len(groups) > num_groups:
        rows, cols = np.triu_indices(len(groups), 1)
        norms = np.sqrt(products.diagonal())
        norms[norms == 0] = 1
        cosines = products[rows, cols] / (norms[rows] * norms[cols])
        best_pair = cosines.round(COSINE_DECIMALS).argmax()
        target, source = rows[best_pair], cols[best_pair]
        groups[target] = sorted(groups[target] + groups.pop(source))
        products[target] += products[source]
        products[:, target] += products[:, source]
        products = np.delete(np.delete(products, source, axis=0), source, axis=1)
    return groups


def _build_topic_mapping(members: list[list[int]]) -> list[int]:
    """Return the new topic IDs, indexed by old topic ID."""
    old_to_new = {old: new for new, group in enumerate(members) for old in group}
    return [old_to_new[old] for old in range(len(old_to_new))]
