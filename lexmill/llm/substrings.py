"""Substring deduplication: remove passages that already appear in an earlier document.

Documents are shuffled once, into blocks of a few megabytes, and that shuffle is read three times:

1. Each block builds a sketch of its windows. The sketches are merged by shard, and each block gets
   back those of its windows that are likely duplicates. No task ever holds the whole sketch.
2. Only those candidates are grouped exactly, by 128-bit fingerprint, to find their first document.
   Blocks deduplicate locally first, so a window found in every document is sent once per block.
3. Each block removes the windows that were found in an earlier document.

Merging and grouping use as many tiers as needed to limit each task's fan-in to a few thousand
blocks: by default one tier for up to 50 GB of text, and two for up to 200 TB.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lexmill.kernels.arrays import lengths_to_offsets
from lexmill.llm.batches import ROW_BYTES, other_columns, releasing_memory, iter_slices
from lexmill.llm.sketch_routes import SKETCHES_SCHEMA, Routes, filter_repeated_entries
from lexmill.llm.words import (
    Words,
    spans_to_mask,
    mix64,
    find_runs,
    window_hashes,
    window_starts,
)
from lexmill.plans.workspace import materialize

# Only used to size the sketch's shards; results do not depend on it.
BYTES_PER_WORD = 6
# A window's ``place`` packs its block number above its word position, which uses this many bits.
POSITION_BITS = 32

CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys(["high", "low", "place", "doc_id", "further"], pa.int64())
)


@dataclass(frozen=True)
class PassageSettings:
    """Window length in words and per-task size limits for passage deduplication.

    A sketch is split into at most ``sketch_parts`` rows. Only ``window`` affects the result.
    """

    window: int = 50
    block_bytes: int = 4 * 2**20
    shard_windows: int = 2 * 2**20
    sketch_parts: int = 4096

    def __post_init__(self) -> None:
        if min(self.window, self.block_bytes, self.shard_windows) < 1:
            raise ValueError("window, block_bytes and shard_windows must be positive")
        if self.sketch_parts < 2:
            raise ValueError("sketch_parts must be at least 2")


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove from ``text`` every word window also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on
    the original input, and the remaining text keeps its spacing. Adds ``n_words`` and ``n_removed``.

    Null or empty text has no words and is unchanged; long text is not truncated. Rows with equal
    ids are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    rows, total_bytes = _assign_blocks(documents, settings.block_bytes)
    num_shards = _partition_count(
        documents, total_bytes / BYTES_PER_WORD / settings.shard_windows
    )
    routes = Routes.to(num_shards, settings.sketch_parts)
    sketch_hits = filter_repeated_entries(
        _build_sketches(rows, settings.window, routes), routes
    )
    candidates = _candidate_windows(rows, sketch_hits, settings.window, routes)
    duplicates = _find_duplicate_windows(candidates, routes)
    deduplicated = _remove_windows(rows, duplicates, settings.window).select(
        "others.*", "text", "n_words", "n_removed"
    )
    return deduplicated.select(
        *other_columns(documents, ["n_words", "n_removed"]), "n_words", "n_removed"
    )


def _assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return rows of ``block``, ``doc_id``, ``text`` and ``others``, and their total byte size."""
    passthrough = struct(
        *other_columns(documents, ["text", "n_words", "n_removed"])
    ).alias("others")
    rows = documents.select(
        col("doc_id").cast("long").alias("doc_id"), "text", passthrough
    )
    content_hash = xxhash64("doc_id", "text")
    group_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES).alias(
        "bytes"
    )
    group_sizes = rows.groupBy(content_hash).agg(
        group_bytes, count("*").alias("copies")
    )
    total_bytes, max_duplicate_bytes = (
        group_sizes.selectExpr("sum(bytes)", "max(if(copies > 1, bytes, 0))")
        .fillna(0)
        .first()
    )
    num_blocks = lit(_partition_count(documents, total_bytes / block_bytes))
    if max_duplicate_bytes <= block_bytes:
        return (
            rows.select(pmod(content_hash, num_blocks).alias("block"), "*"),
            total_bytes,
        )
    # Hash by row id so identical rows don't skew a block, and materialize to keep the ids stable.
    row_id_hash = xxhash64(monotonically_increasing_id())
    return (
        materialize(rows.select(pmod(row_id_hash, num_blocks).alias("block"), "*")),
        total_bytes,
    )


def _partition_count(df: DataFrame, min_partitions: float) -> int:
    """Return a partition count of at least four per core, so hash partitioning stays balanced."""
    return max(
        math.ceil(min_partitions), 4 * df.sparkSession.sparkContext.defaultParallelism
    )


def _build_sketches(rows: DataFrame, window: int, routes: Routes) -> DataFrame:
    """Build a sketch of each block's windows, with the block number as its ``sender``."""

    def build_sketch(key: tuple, block: pa.Table) -> pa.Table:
        with releasing_memory():
            return _sketch_block(key[0].as_py(), block, window, routes)

    return _group_by_block(rows).applyInArrow(
        build_sketch, from_arrow_schema(SKETCHES_SCHEMA)
    )


def _sketch_block(
    number: int, block: pa.Table, window: int, routes: Routes
) -> pa.Table:
    hashes = (
        window_hashes(words.hashes()[0], window)[window_starts(words.offsets, window)]
        for _, words, _ in _iter_block_slices(block)
    )
    return routes.sketch(
        number, np.concatenate([routes.addresses(chunk) for chunk in hashes])
    )


def _candidate_windows(
    rows: DataFrame, sketch_hits: DataFrame, window: int, routes: Routes
) -> DataFrame:
    """Return the fingerprint, position and document id of each potential duplicate window.

    Windows found in an earlier document of the same block need no grouping. They are emitted as
    runs of ``further`` more windows, with a null ``doc_id`` and a dummy fingerprint to avoid skew.
    """

    def select_candidates(
        key: tuple, block: pa.Table, block_hits: pa.Table
    ) -> pa.Table:
        with releasing_memory():
            return _block_candidates(key[0].as_py(), block, block_hits, window, routes)

    cogrouped = _group_by_block(rows).cogroup(sketch_hits.groupBy("sender"))
    return cogrouped.applyInArrow(
        select_candidates, from_arrow_schema(CANDIDATES_SCHEMA)
    )


def _block_candidates(
    number: int, block: pa.Table, sketch_hits: pa.Table, window: int, routes: Routes
) -> pa.Table:
    block = _sort_block(block)[: len(block) - block["doc_id"].null_count]
    if not len(block):
        return CANDIDATES_SCHEMA.empty_table()

    def fingerprint_windows(words: Words) -> tuple[np.ndarray, ...]:
        starts = window_starts(words.offsets, window)
        return words.counts(), *(
            window_hashes(half, window)[starts] for half in words.hashes()
        )

    chunks = (fingerprint_windows(words) for _, words, _ in _iter_block_slices(block))
    word_counts, high, low = map(np.concatenate, zip(*chunks))
    offsets = lengths_to_offsets(word_counts)
    is_candidate = routes.holds(sketch_hits, routes.addresses(high))
    high = high[is_candidate]
    low = low[is_candidate]
    starts = window_starts(offsets, window)[is_candidate]
    doc_ids = np.repeat(block["doc_id"].to_numpy(), word_counts)[starts]
    is_local_duplicate = np.zeros(offsets[-1], bool)
    is_local_duplicate[starts] = _occurs_in_earlier_document(high, low, doc_ids)

    block_offset = number << POSITION_BITS
    unresolved = np.flatnonzero(~is_local_duplicate[starts])
    fingerprints = high[unresolved].view(np.int64), low[unresolved].view(np.int64)
    unresolved_columns = [
        *fingerprints,
        block_offset + starts[unresolved],
        doc_ids[unresolved],
        np.zeros_like(unresolved),
    ]
    run_starts, run_stops = find_runs(is_local_duplicate, offsets)
    salt = mix64((block_offset + run_starts).view(np.uint64)).view(np.int64)
    run_columns = [
        salt,
        salt,
        block_offset + run_starts,
        pa.nulls(len(run_starts)),
        run_stops - run_starts - 1,
    ]
    return pa.concat_tables(
        pa.table(columns, schema=CANDIDATES_SCHEMA)
        for columns in (unresolved_columns, run_columns)
    )


def _find_duplicate_windows(candidates: DataFrame, routes: Routes) -> DataFrame:
    """Find candidates that also occur under a smaller id, first per tier and then globally."""
    block = shiftright("place", POSITION_BITS)
    for tier in range(1, routes.tiers):
        candidates = _mark_duplicates(candidates, floor(block / routes.fan**tier))
    duplicates = _mark_duplicates(candidates).where(col("doc_id").isNull())
    start = col("place") % 2**POSITION_BITS
    return duplicates.select(block.alias("block"), start.alias("start"), "further")


def _mark_duplicates(candidates: DataFrame, *partition_cols: Column) -> DataFrame:
    """Null ``doc_id`` for all but a window's first document, and re-key those rows to avoid skew."""
    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("high", "low", *partition_cols)
    )
    marked = candidates.withColumn(
        "doc_id", when(col("doc_id") == min_doc_id, col("doc_id"))
    )
    return marked.withColumn("high", nvl2("doc_id", "high", "place"))


def _remove_windows(rows: DataFrame, duplicates: DataFrame, window: int) -> DataFrame:
    def deduplicate_block(block: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        with releasing_memory():
            return pa.concat_tables(
                _remove_windows_by_slice(block, block_duplicates, window)
            )

    schema = StructType.fromDDL("text string, n_words long, n_removed long")
    cogrouped = _group_by_block(rows).cogroup(duplicates.groupBy("block"))
    return cogrouped.applyInArrow(deduplicate_block, schema.add(rows.schema["others"]))


def _remove_windows_by_slice(
    block: pa.Table, duplicates: pa.Table, window: int
) -> Iterator[pa.Table]:
    """Remove duplicate windows per slice. A run lies within one text, so it never spans slices."""
    starts = duplicates["start"].to_numpy()
    stops = starts + duplicates["further"].to_numpy() + window
    for rows, words, word_offset in _iter_block_slices(_sort_block(block)):
        in_slice = (starts >= word_offset) & (starts < word_offset + len(words.starts))
        removal_mask = spans_to_mask(
            len(words.starts),
            starts[in_slice] - word_offset,
            stops[in_slice] - word_offset,
        )
        deduplicated_text = words.without(removal_mask).cast(pa.string())
        yield pa.table(
            {
                "text": pc.if_else(rows["text"].is_valid(), deduplicated_text, None),
                "n_words": words.counts(),
                "n_removed": words.count_marked(removal_mask),
                "others": rows["others"],
            }
        )


def _iter_block_slices(block: pa.Table) -> Iterator[tuple[pa.Table, Words, int]]:
    """Yield each slice of rows with its words and the offset of its first word in the block."""
    word_offset = 0
    for row_slice in iter_slices(block["text"]):
        words = Words.split(block["text"][row_slice].combine_chunks())
        yield block[row_slice], words, word_offset
        word_offset += len(words.starts)


def _group_by_block(rows: DataFrame) -> GroupedData:
    # Every pass reads all columns, because Spark reuses a shuffle only if none are pruned from it.
    return rows.toDF(*rows.columns).groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block, null ids last, so word positions are stable across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _occurs_in_earlier_document(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of windows that also occur under a smaller id. Input must be sorted by id."""
    fingerprints = np.column_stack([high, low]).view("V16").ravel()
    _, first_indices, group_ids = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    return doc_ids > doc_ids[first_indices][group_ids]
