"""Broadcast and join strategies for looking up term vectors while processing documents.

Documents have a unique numeric key and a ``terms`` array. A step takes a batch of documents and a
lookup function that maps an array of terms to a matrix of their vectors, and returns a batch. It
may return another type if ``combine`` converts the results of consecutive steps into batches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, size, xxhash64
from pyspark.sql.types import StructType

from lexmill.kernels.arrays import as_matrix
from lexmill.kernels.tokens import look_up, split_batch
from lexmill.plans.joins import fits_broadcast
from lexmill.plans.partitioning import task_count
from lexmill.plans.workspace import materialize

Lookup = Callable[[np.ndarray], np.ndarray]
Step = Callable[[pa.RecordBatch, Lookup], Any]
Combine = Callable[[Iterator[Any]], Iterator[pa.RecordBatch]]

# Limits on token count * vector width, per step call and per shuffled block respectively.
VALUES_PER_SLICE = 4_000_000
VALUES_PER_BLOCK = 16_000_000


class BroadcastVectors:
    """Term vectors broadcast to every executor. The caller must check that they fit."""

    def __init__(self, spark: SparkSession, terms: np.ndarray, matrix: np.ndarray):
        self.width = matrix.shape[1]
        self.shared = spark.sparkContext.broadcast((terms, matrix))

    def map_documents(
        self,
        documents: DataFrame,
        key: str,
        step: Step,
        schema: StructType | str,
        combine: Combine = iter,
    ) -> DataFrame:
        """Apply ``step`` to the documents without a shuffle."""
        broadcast = self.shared
        max_tokens = VALUES_PER_SLICE // self.width

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = partial(look_up, *broadcast.value)
            slices = (
                batch_slice
                for batch in batches
                for batch_slice in split_batch(batch, max_tokens)
            )
            return combine(step(batch_slice, lookup) for batch_slice in slices)

        return documents.mapInArrow(process_partition, schema)

    def release(self) -> None:
        """Unpersist the broadcast on the executors. Retried tasks fetch it again."""
        self.shared.unpersist()


@dataclass(frozen=True)
class Blocks:
    """An assignment of documents to blocks of bounded size.

    ``number`` is each document's block id, and ``wanted`` lists the terms each block needs. Terms
    are deduplicated per block to limit skew: even the most frequent has at most one row per block.
    """

    number: Column
    wanted: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, key: str, width: int) -> "Blocks":
        """Build blocks for the given vector width, reusable while keys and terms are unchanged."""
        total_size = documents.agg(F.sum(size("terms") + 1)).first()[0] or 0
        num_blocks = max(
            total_size * width // VALUES_PER_BLOCK + 1, task_count(documents)
        )
        block_id = pmod(xxhash64(key), lit(num_blocks))
        terms = documents.select(
            block_id.alias("_wanted_by"), explode("terms").alias("term_no")
        )
        return cls(block_id, materialize(terms.distinct()))


@dataclass(frozen=True)
class JoinedVectors:
    """Term vectors kept in a distributed ``table`` (``term_no``, ``vector``) of any size."""

    table: DataFrame
    width: int
    blocks: Blocks | None = None

    def map_documents(
        self,
        documents: DataFrame,
        key: str,
        step: Step,
        schema: StructType | str,
        combine: Combine = iter,
    ) -> DataFrame:
        """Apply ``step`` to each block of documents, cogrouped with the vectors of its terms."""
        width = self.width
        blocks = self.blocks or Blocks.of(documents, key, self.width)
        block_vectors = blocks.wanted.join(self.table.hint("merge"), "term_no")

        def process_block(document_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
            vector_rows = vector_rows.sort_by("term_no")
            matrix = as_matrix(vector_rows["vector"], width)
            lookup = partial(look_up, vector_rows["term_no"].to_numpy(), matrix)
            batch = (
                document_rows.drop_columns("_block").combine_chunks().to_batches()[0]
            )
            slices = split_batch(batch, VALUES_PER_SLICE // width)
            return pa.Table.from_batches(
                combine(step(batch_slice, lookup) for batch_slice in slices)
            )

        grouped = documents.withColumn("_block", blocks.number).groupBy("_block")
        return grouped.cogroup(block_vectors.groupBy("_wanted_by")).applyInArrow(
            process_block, schema
        )

    def release(self) -> None:
        """Do nothing, as there is no broadcast to unpersist."""


TermVectors = BroadcastVectors | JoinedVectors


def vectors_fit_broadcast(spark: SparkSession, terms: int, width: int) -> bool:
    """Return whether ``terms`` vectors of ``width`` doubles can be collected and broadcast."""
    return fits_broadcast(spark, terms * (width + 1) * 8)


def term_vectors(table: DataFrame, width: int, terms: int) -> TermVectors:
    """Broadcast a table of ``term_no`` and ``vector`` if it fits, or fall back to a join.

    ``terms`` is an upper bound on the table's row count.
    """
    spark = table.sparkSession
    table = table.select("term_no", col("vector").cast("array<double>"))
    if not (
        vectors_fit_broadcast(spark, terms, width)
        or vectors_fit_broadcast(spark, table.count(), width)
    ):
        return JoinedVectors(table, width)
    vector_rows = table.toArrow().sort_by("term_no")
    matrix = as_matrix(vector_rows["vector"], width)
    return BroadcastVectors(spark, vector_rows["term_no"].to_numpy(), matrix)
