"""Gibbs sampling sweeps and the global topic-term counts maintained between them.

Implements approximate distributed LDA (Newman et al., 2009), treating each document as a separate
worker: it is sampled against the previous sweep's counts plus its own updates. Results are
therefore deterministic across clusters and task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lexmill.kernels.arrays import flatten
from lexmill.kernels.gibbs import log_likelihoods, redraw
from lexmill.kernels.token_blocks import BLOCK_SCHEMA, pack_tokens, read_blocks
from lexmill.kernels.tokens import Tokens
from lexmill.operators.topics.counts import merge_topic_counts
from lexmill.operators.topics.model import TopicModel, counts_by_term
from lexmill.operators.topics.sampling import DEFAULT_SEED
from lexmill.plans.joins import fits_broadcast, table_bytes
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.term_vectors import (
    VALUES_PER_SLICE,
    Blocks,
    BroadcastVectors,
    JoinedVectors,
    Lookup,
    TermVectors,
)
from lexmill.plans.workspace import materialize

# Sweep statistics for a slice or partition, stored in the ``tally`` column of one of its rows:
# the new counts, the number of reassigned tokens and the log-likelihood before the sweep.
SWEEP_STATS_TYPE = pa.struct(
    {
        "topic": pa.list_(pa.int32()),
        "term_no": pa.list_(pa.int32()),
        "n": pa.list_(pa.int64()),
        "changed": pa.int64(),
        "log_likelihood": pa.float64(),
    }
)
BLOCK_WITH_STATS_SCHEMA = BLOCK_SCHEMA.append(pa.field("tally", SWEEP_STATS_TYPE))


@dataclass(frozen=True)
class SweepParams:
    """Parameters that determine a sweep's samples, given the documents and topic-term counts."""

    smoothed_totals: np.ndarray
    alpha: float
    beta: float
    seed: int
    number: int
    score: bool = False

    def run(
        self,
        tokens: Tokens,
        keys: pa.Array,
        topics: np.ndarray,
        counts: np.ndarray,
        row_indices: np.ndarray,
        num_shared: int,
    ) -> tuple[np.ndarray, float | None]:
        """Return resampled topics and, if ``score`` is set, the log-likelihood before resampling.

        See :meth:`Tokens.weight_rows` for ``counts``, ``row_indices`` and ``num_shared``.
        """
        weights = counts + self.beta
        totals = self.smoothed_totals
        log_likelihood = None
        if self.score:
            doc_topic_counts = tokens.count_by_document(topics, len(totals))
            log_likelihood = log_likelihoods(
                tokens, weights[row_indices] / totals, doc_topic_counts, self.alpha
            ).sum()
        draws = tokens.uniforms(keys.to_numpy(), self.seed, self.number)
        return (
            redraw(
                tokens,
                topics,
                draws,
                weights,
                row_indices,
                self.alpha,
                totals,
                num_shared,
            ),
            log_likelihood,
        )


def gibbs_sweep(
    states: DataFrame,
    model: TopicModel,
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
    sweep_number: int = 1,
) -> DataFrame:
    """Resample ``topics`` of sampled documents once. ``model`` must hold their current counts."""
    params = SweepParams(
        model.smoothed_totals, model.alpha, model.beta, seed, sweep_number
    )
    return sweep_with_stats(
        ensure_min_parallelism(states), key, model.vectors, params
    ).drop("tally")


def sweep_with_stats(
    states: DataFrame, key: str, vectors: TermVectors, params: SweepParams
) -> DataFrame:
    """Resample ``topics`` and add sweep statistics in the ``tally`` column.

    The log-likelihood is null unless ``params.score`` is set.
    """

    def sweep_batch(batch: pa.RecordBatch, counts: Lookup) -> pa.RecordBatch:
        tokens = Tokens(batch)
        old_topics = flatten(batch["topics"])
        terms, row_indices, num_shared = tokens.weight_rows()
        new_topics, log_likelihood = params.run(
            tokens, batch[key], old_topics, counts(terms), row_indices, num_shared
        )
        batch = batch.drop_columns("topics").append_column(
            "topics", tokens.per_document(new_topics)
        )
        return batch.append_column(
            "tally", _build_stats_column(tokens, old_topics, new_topics, log_likelihood)
        )

    stats_schema = from_arrow_schema(pa.schema({"tally": SWEEP_STATS_TYPE}))
    return vectors.map_documents(
        states,
        key,
        sweep_batch,
        StructType([*sweep_output_schema(states), *stats_schema]),
    )


def sweep_output_schema(states: DataFrame) -> StructType:
    """Return the schema of sampled documents after a sweep, with ``topics`` as the last column."""
    other_fields = [field for field in states.schema if field.name != "topics"]
    return StructType(
        [*other_fields, *from_arrow_schema(pa.schema({"topics": pa.list_(pa.int32())}))]
    )


def pack_states(states: DataFrame, vectors: BroadcastVectors) -> DataFrame:
    """Pack sampled documents into blocks for :func:`packed_sweep`.

    ``vectors`` must contain all their terms. Packing lets Spark transfer a few binary values
    instead of converting every token. Documents in a block have similar lengths, so each step of a
    sweep samples for nearly all of them.
    """
    broadcast = vectors.shared
    num_topics = vectors.width
    block_size = VALUES_PER_SLICE // vectors.width
    return states.sortWithinPartitions(size("terms").desc()).mapInArrow(
        lambda batches: pack_tokens(
            batches, broadcast.value[0], num_topics, block_size
        ),
        from_arrow_schema(BLOCK_SCHEMA),
    )


def unpack_states(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Unpack blocks into document rows, using the schema from :func:`sweep_output_schema`."""
    return blocks.mapInArrow(
        lambda batches: (block.unpack() for block in read_blocks(batches)), schema
    )


def packed_sweep(
    blocks: DataFrame, key: str, vectors: BroadcastVectors, params: SweepParams
) -> DataFrame:
    """Run the equivalent of :func:`sweep_with_stats` on packed blocks.

    Each partition emits one statistics row, in which ``documents`` is null. ``vectors`` must
    contain exactly the terms that were used to pack the blocks.
    """
    broadcast = vectors.shared

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = broadcast.value
        num_topics = counts.shape[1]
        new_counts = np.zeros(counts.size, np.int64)
        num_changed, scores = 0, []
        for block in read_blocks(batches):
            tokens = block.tokens
            keys = block.documents[key]
            old_topics = block.topics
            row_indices = tokens.terms.astype(np.intp)
            block_counts = counts.take(block.places, axis=0)
            new_topics, log_likelihood = params.run(
                tokens, keys, old_topics, block_counts, row_indices, block.shared
            )
            np.add.at(
                new_counts,
                (block.places * np.intp(num_topics))[row_indices] + new_topics,
                1,
            )
            num_changed += np.count_nonzero(new_topics != old_topics)
            scores.append(log_likelihood)
            yield block.with_topics(new_topics).append_column(
                "tally", pa.nulls(1, SWEEP_STATS_TYPE)
            )
        nonzero_indices = np.flatnonzero(new_counts > 0)
        stats = {
            "topic": (nonzero_indices % num_topics).astype(np.int32),
            "term_no": terms[nonzero_indices // num_topics].astype(np.int32),
            "n": new_counts[nonzero_indices],
            "changed": num_changed,
            "log_likelihood": sum(scores, 0.0) if params.score else None,
        }
        yield pa.RecordBatch.from_pylist([{"tally": stats}], BLOCK_WITH_STATS_SCHEMA)

    return blocks.mapInArrow(
        sweep_partition, from_arrow_schema(BLOCK_WITH_STATS_SCHEMA)
    )


class BroadcastCounts:
    """Global counts that are collected to the driver and broadcast after each sweep.

    The caller must check that the counts are small enough to broadcast.
    """

    def __init__(self, counts: DataFrame, num_topics: int, tokens: int):
        self._spark = counts.sparkSession
        # Partial counts have at most one entry per token. If that upper bound fits the broadcast
        # threshold, skip the per-sweep size check.
        self._few_tokens = fits_broadcast(self._spark, tokens * 16)
        counts_table = counts.toArrow()
        self._terms = np.unique(counts_table["term_no"].to_numpy())
        self._summed = np.zeros((len(self._terms), num_topics))
        self._fill(
            *(counts_table[name].to_numpy() for name in ("topic", "term_no", "n"))
        )

    def vectors(self) -> TermVectors:
        """Return the current counts as term vectors for the next sweep."""
        return BroadcastVectors(self._spark, self._terms, self._matrix)

    def recount(self, sweep_df: DataFrame) -> None:
        """Rebuild the counts from a sweep's partial counts, avoiding a shuffle if they are small."""
        if self._few_tokens or fits_broadcast(
            self._spark, table_bytes(_select_partial_counts(sweep_df))
        ):
            partial_counts = _select_partial_counts(sweep_df).toArrow()
            self._fill(*(flatten(column) for column in partial_counts.columns))
        else:
            self._fill(
                *(
                    column.to_numpy()
                    for column in _aggregate_sweep_counts(sweep_df).toArrow().columns
                )
            )

    def accumulate(self) -> None:
        """Add the current counts to their running sum."""
        self._summed += self._matrix

    def summed(self) -> DataFrame:
        """Return the running sum of the counts."""
        row_indices, topics = np.nonzero(self._summed)
        columns = {
            "topic": topics,
            "term_no": self._terms[row_indices],
            "n": self._summed[row_indices, topics],
        }
        return self._spark.createDataFrame(
            pa.table(columns), "topic int, term_no int, n double"
        )

    def _fill(self, topics: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        flat_indices = (
            np.searchsorted(self._terms, terms) * self._summed.shape[1] + topics
        )
        self._matrix = np.bincount(flat_indices, counts, self._summed.size).reshape(
            self._summed.shape
        )
        self.totals = self._matrix.sum(axis=0)


class TableCounts:
    """Global counts of any size, stored as a table and joined to document blocks in each sweep."""

    def __init__(self, counts: DataFrame, num_topics: int, blocks: Blocks):
        self._num_topics = num_topics
        self._blocks = blocks
        self._fill(counts)
        self._summed = self._counts.where(lit(False))

    def vectors(self) -> TermVectors:
        """Return the current counts as term vectors for the next sweep."""
        vectors_df = counts_by_term(self._counts, self._num_topics)
        return JoinedVectors(vectors_df, self._num_topics, self._blocks)

    def recount(self, sweep_df: DataFrame) -> None:
        """Rebuild the counts from a sweep's partial counts."""
        self._fill(_aggregate_sweep_counts(sweep_df))

    def accumulate(self) -> None:
        """Add the current counts to their running sum."""
        self._summed = materialize(merge_topic_counts(self._summed, self._counts))

    def summed(self) -> DataFrame:
        """Return the running sum of the counts."""
        return self._summed

    def _fill(self, counts: DataFrame) -> None:
        self._counts = materialize(counts.withColumn("n", col("n").cast("double")))
        self.totals = TopicModel.from_counts(self._counts, self._num_topics).totals


def _build_stats_column(
    tokens: Tokens,
    old_topics: np.ndarray,
    new_topics: np.ndarray,
    log_likelihood: float | None,
) -> pa.Array:
    packed_keys, counts = np.unique(
        tokens.terms.astype(np.int64) << 32 | new_topics, return_counts=True
    )
    stats = {
        "topic": (packed_keys & 0xFFFFFFFF).astype(np.int32),
        "term_no": (packed_keys >> 32).astype(np.int32),
        "n": counts,
        "changed": np.count_nonzero(new_topics != old_topics),
        "log_likelihood": log_likelihood,
    }
    return pa.concat_arrays(
        [
            pa.array([stats], SWEEP_STATS_TYPE),
            pa.nulls(len(tokens.lengths) - 1, SWEEP_STATS_TYPE),
        ]
    )


def _select_partial_counts(sweep_df: DataFrame) -> DataFrame:
    return sweep_df.selectExpr("tally.topic", "tally.term_no", "tally.n")


def _aggregate_sweep_counts(sweep_df: DataFrame) -> DataFrame:
    return merge_topic_counts(
        _select_partial_counts(sweep_df).selectExpr(
            "inline(arrays_zip(topic, term_no, n))"
        )
    )
