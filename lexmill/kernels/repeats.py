"""Count character n-grams that occur more than once within a text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits memory use: intermediate arrays take tens of bytes per character in a slice.
CHARACTERS_PER_SLICE = 2**19
CODE_POINT_BITS = 21
SPACE = ord(" ")


def count_repeats(texts: pa.Array, ngram_sizes: range) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``term`` and ``repeats``, its occurrences after the first in each text.

    A term may appear in multiple rows; sum them to get its total.
    """
    lengths = pc.utf8_length(texts).to_numpy() + 1
    slice_ids = np.cumsum(lengths, dtype=np.int64) // CHARACTERS_PER_SLICE
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, stop in zip(starts, starts + counts):
        joined = " ".join([*texts[start:stop].to_numpy(zero_copy_only=False), ""])
        yield from _count_ngram_repeats(joined, lengths[start:stop], ngram_sizes)


def _count_ngram_repeats(
    joined: str, lengths: np.ndarray, ngram_sizes: range
) -> Iterator[pa.RecordBatch]:
    """Count repeated n-grams by extending them one character at a time.

    N-grams that do not repeat are pruned, since they cannot be the prefix of one that does.
    """
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    positions, ngram_ids = np.arange(len(code_points)), np.zeros(
        len(code_points), np.int64
    )
    for size in range(1, ngram_sizes[-1] + 1):
        last_chars = code_points[positions + (size - 1)]
        in_word = last_chars != SPACE
        positions, ngram_ids = (
            positions[in_word],
            (ngram_ids << CODE_POINT_BITS | last_chars)[in_word],
        )
        ngram_ids = (
            pa.array(ngram_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        if size not in ngram_sizes:
            continue
        sorted_keys = np.sort(ngram_ids << 32 | positions)
        positions, ngram_ids = sorted_keys & 0xFFFFFFFF, sorted_keys >> 32
        is_repeat = np.zeros(len(positions) + 1, bool)
        is_repeat[1:-1] = (ngram_ids[1:] == ngram_ids[:-1]) & (
            np.diff(text_ids[positions]) == 0
        )
        repeat_indices = np.flatnonzero(is_repeat)
        group_starts = np.flatnonzero(np.diff(ngram_ids[repeat_indices], prepend=-1))
        terms = [
            joined[start : start + size]
            for start in positions[repeat_indices[group_starts]].tolist()
        ]
        repeat_counts = np.diff(group_starts, append=len(repeat_indices))
        yield pa.record_batch(
            {"term": pa.array(terms, pa.string()), "repeats": repeat_counts}
        )
        has_duplicate = is_repeat[:-1] | is_repeat[1:]
        positions, ngram_ids = positions[has_duplicate], ngram_ids[has_duplicate]
