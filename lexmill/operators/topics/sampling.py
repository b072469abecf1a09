"""Topic sampling without model updates: initialization, resampling and inference.

Documents must have a unique numeric key. Random draws depend only on the key, the seed and the
document's content, never on how rows are partitioned or batched.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from lexmill.kernels.arrays import as_lists, flatten
from lexmill.kernels.gibbs import sample_categorical, log_likelihoods, redraw
from lexmill.kernels.tokens import Tokens
from lexmill.operators.topics.counts import validate_schedule
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.states import (
    filter_by_known_terms,
    has_topics,
    known_terms,
    document_topic_counts,
)
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.term_vectors import Lookup

DEFAULT_SEED = 42


def init_topics(
    corpus: DataFrame, num_topics: int, key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``topics`` column that assigns each token a uniformly random topic."""
    return corpus.withColumn("topics", _uniform_topics(num_topics, key, seed))


def warm_start_topics(
    documents: DataFrame,
    model: TopicModel,
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each token's topic independently from an existing model to warm-start training.

    Valid stored ``topics`` bias sampling towards the document's previous topic mixture. Null and
    out-of-vocabulary tokens are dropped; ``positions`` holds the original indices of the rest.
    """
    if "topics" not in documents.columns:
        documents = documents.withColumn("topics", lit(None).cast("array<int>"))
    topic_counts = model.or_zeros(
        when(has_topics(model.num_topics), document_topic_counts(model.num_topics))
    )
    prepared_df = _drop_unknown_terms(
        documents.withColumn("mix", topic_counts), model.num_terms
    ).drop("topics")
    alpha = model.alpha
    beta = model.beta
    totals = model.smoothed_totals

    def sample_batch(batch: pa.RecordBatch, lookup_counts: Lookup) -> pa.RecordBatch:
        tokens = Tokens(batch)
        doc_weights = flatten(batch["mix"]).reshape(len(batch), -1) + alpha
        weights = (
            (lookup_counts(tokens.terms) + beta) / totals * doc_weights[tokens.document]
        )
        topics = sample_categorical(
            weights, tokens.uniforms(batch[key].to_numpy(), seed, 0)
        ).astype(np.int32)
        return batch.drop_columns("mix").append_column(
            "topics", tokens.per_document(topics)
        )

    schema = _extend_schema(prepared_df.drop("mix"), "topics array<int>")
    return model.vectors.map_documents(prepared_df, key, sample_batch, schema)


def resample_documents(
    documents: DataFrame,
    model: TopicModel,
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample stored ``topics`` once under a frozen model.

    Documents without valid topics are initialized uniformly instead, with ``had_state`` false. Null
    and out-of-vocabulary tokens are dropped; ``positions`` holds the original indices of the rest.
    """
    flagged_df = documents.withColumn("had_state", has_topics(model.num_topics))
    random_topics = _uniform_topics(model.num_topics, key, seed)
    prepared_df = _drop_unknown_terms(flagged_df, model.num_terms).withColumn(
        "topics", when(col("had_state"), col("topics")).otherwise(random_topics)
    )
    alpha = model.alpha
    beta = model.beta
    totals = model.smoothed_totals

    def resample_batch(batch: pa.RecordBatch, lookup_counts: Lookup) -> pa.RecordBatch:
        tokens = Tokens(batch)
        old_topics = flatten(batch["topics"])
        terms, row_indices = np.unique(tokens.terms, return_inverse=True)
        draws = tokens.uniforms(batch[key].to_numpy(), seed, 1)
        new_topics = redraw(
            tokens,
            old_topics,
            draws,
            (lookup_counts(terms) + beta) / totals,
            row_indices,
            alpha,
        )
        had_state = batch["had_state"].to_numpy(zero_copy_only=False)[tokens.document]
        topics = tokens.per_document(np.where(had_state, new_topics, old_topics))
        return batch.drop_columns("topics").append_column("topics", topics)

    schema = _extend_schema(prepared_df.drop("topics"), "topics array<int>")
    return model.vectors.map_documents(prepared_df, key, resample_batch, schema)


def infer_topics(
    corpus: DataFrame,
    model: TopicModel,
    key: str = "doc_id",
    iterations: int = 10,
    burn_in: int = 5,
    seed: int = DEFAULT_SEED,
    *,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Infer topics for unseen documents under a frozen model, in a single pass over the data.

    The first iteration initializes topics uniformly. Each output row has the document key, the
    passthrough columns listed in ``carried``, and:

    - ``n_known``, ``n_unknown``: the number of known and unknown tokens.
    - ``mean_counts``: known tokens per topic, averaged over the iterations after burn-in.
    - ``fitted``: the log-likelihood of the known tokens under the inferred topic mixture.
    - ``even``: their log-likelihood under a uniform topic mixture.
    """
    validate_schedule(iterations, burn_in)
    terms = known_terms(model.num_terms)
    doc_length = coalesce(array_size("terms"), lit(0))
    passthrough_cols = [key, *carried]
    prepared_df = ensure_min_parallelism(
        corpus.select(*passthrough_cols, "terms")
    ).select(*passthrough_cols, terms.alias("terms"), doc_length.alias("length"))
    # A batch takes one step per token of its longest document, so batch long documents together.
    prepared_df = prepared_df.sortWithinPartitions(desc("length"))
    alpha = model.alpha
    beta = model.beta
    totals = model.smoothed_totals
    num_topics = model.num_topics

    def infer_batch(batch: pa.RecordBatch, lookup_counts: Lookup) -> pa.RecordBatch:
        tokens = Tokens(batch)
        keys = batch[key].to_numpy()
        terms, row_indices = np.unique(tokens.terms, return_inverse=True)
        phi = (lookup_counts(terms) + beta) / totals
        topics = (tokens.uniforms(keys, seed, 1) * num_topics).astype(np.int32)
        summed_counts = np.zeros((len(batch), num_topics))
        for iteration in range(2, iterations + 1):
            draws = tokens.uniforms(keys, seed, iteration)
            topics = redraw(tokens, topics, draws, phi, row_indices, alpha)
            if iteration > burn_in:
                summed_counts += tokens.count_by_document(topics, num_topics)
        mean_counts = summed_counts / (iterations - burn_in)
        return pa.record_batch(
            {
                **{name: batch[name] for name in passthrough_cols},
                "n_known": tokens.lengths,
                "n_unknown": batch["length"].to_numpy() - tokens.lengths,
                "mean_counts": as_lists(mean_counts),
                "fitted": log_likelihoods(tokens, phi[row_indices], mean_counts, alpha),
                "even": tokens.sum_by_document(np.log(phi.mean(axis=1))[row_indices]),
            }
        )

    result_ddl = "n_known int, n_unknown int, mean_counts array<double>, fitted double, even double"
    return model.vectors.map_documents(
        prepared_df,
        key,
        infer_batch,
        _extend_schema(corpus.select(*passthrough_cols), result_ddl),
    )


def explode_inferred(inferred_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per inferred document and ``topic``, with ``n_known`` and ``mean_count``."""
    counts = posexplode("mean_counts").alias("topic", "mean_count")
    return inferred_df.select(key, "n_known", counts).select(
        key, "topic", "n_known", "mean_count"
    )


def _uniform_topics(num_topics: int, key: str, seed: int) -> Column:
    topic_sql = f"int(pmod(xxhash64({seed}L, `{key}`, i), {num_topics}))"
    return expr(f"transform(terms, (term, i) -> {topic_sql})")


def _drop_unknown_terms(documents: DataFrame, num_terms: int) -> DataFrame:
    return ensure_min_parallelism(documents).withColumns(
        {
            "positions": filter_by_known_terms("sequence(0, size(terms))", num_terms),
            "topics": filter_by_known_terms("topics", num_terms),
            "terms": known_terms(num_terms),
        }
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
