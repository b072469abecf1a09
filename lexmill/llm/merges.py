"""Vectorized byte-pair encoding (BPE) merges, with pieces batched as rows of padded matrices."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lexmill.llm.words import GOLDEN_RATIO_64

# Sentinel for row padding and for the rank of an unmergeable pair. Sorts after every valid rank.
NO_TOKEN = np.iinfo(np.int32).max
# Matrix widths for length bucketing. Each piece goes into the narrowest bucket that fits it.
BUCKET_WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Maximum cells per matrix. Merging uses tens of bytes per cell, so larger buckets are split.
MATRIX_CELLS = 2**17
EMPTY = -1


@dataclass(frozen=True)
class PairTable:
    """A linear-probing hash table that maps a token pair to the rank of the merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "PairTable":
        """Build the table from every split of a token into two vocabulary tokens."""
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        capacity = 4 << len(pairs).bit_length()
        table = cls(
            np.full(capacity, EMPTY, np.int64), np.full(capacity, NO_TOKEN, np.int32)
        )
        while len(keys):
            slots = table._slots(keys)
            table.keys[slots] = keys
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
        return table

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32) | right
        return self.ranks[self._slots(keys.ravel())].reshape(keys.shape)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or the empty slot where it would be inserted."""
        mask = len(self.keys) - 1
        slots = (
            (keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - mask.bit_length())
        ).view(np.int64)
        stored_keys = self.keys.take(slots)
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != EMPTY))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & mask
            stored_keys = self.keys.take(next_slots)
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != EMPTY)]
        return slots


def merge_pieces(
    tokens: np.ndarray, offsets: np.ndarray, pair_table: PairTable
) -> np.ndarray:
    """Apply BPE merges to each piece ``tokens[offsets[i]:offsets[i + 1]]`` until none remain.

    Pieces keep their offsets in the result, and positions freed by merges hold ``NO_TOKEN``.
    """
    merged = np.full_like(tokens, NO_TOKEN)
    starts, lengths = offsets[:-1], np.diff(offsets)
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    for rows, columns in _iter_matrix_indices(buckets):
        token_mask = columns < lengths[rows, None]
        positions = (starts[rows, None] + columns)[token_mask]
        matrix = np.full(token_mask.shape, NO_TOKEN, np.int32)
        matrix[token_mask] = tokens[positions]
        merged[positions] = _merge_rows(matrix, pair_table)[token_mask]
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        piece = _merge_long_piece(tokens[offsets[row] : offsets[row + 1]], pair_table)
        merged[starts[row] : starts[row] + len(piece)] = piece
    return merged


def _iter_matrix_indices(
    buckets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the piece indices (one per row) and the column indices of each matrix."""
    for bucket, width in enumerate(BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        max_rows = MATRIX_CELLS // width
        for start in range(0, len(rows), max_rows):
            yield rows[start : start + max_rows], np.arange(width)


def _merge_rows(matrix: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Repeatedly merge the leftmost lowest-rank pair in each row.

    ``ranks[r, c]`` is the rank of the pair starting at column ``c``. Only the two ranks adjacent
    to a merge are recomputed. Tokens stay in place, and a doubly linked list skips the gaps.
    """
    matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = np.full_like(matrix, NO_TOKEN)
    tokens = matrix.reshape(-1)
    flat_ranks = ranks.reshape(-1)
    prev_pos = np.arange(-1, matrix.size - 1)
    next_pos = np.arange(1, matrix.size + 1)
    pos = np.flatnonzero((tokens[:-1] != NO_TOKEN) & (tokens[1:] != NO_TOKEN))
    flat_ranks[pos] = pair_table.lookup(tokens[pos], tokens[pos + 1])
    rows = np.arange(len(matrix))
    while len(rows):
        pos = rows * matrix.shape[1] + ranks.take(rows, axis=0).argmin(axis=1)
        active = flat_ranks[pos] != NO_TOKEN
        rows, pos = rows[active], pos[active]
        merged = flat_ranks[pos]
        left = prev_pos[pos]
        removed = next_pos[pos]
        right = next_pos[removed]
        tokens[pos], next_pos[pos], prev_pos[right] = merged, right, pos
        tokens[removed] = flat_ranks[removed] = NO_TOKEN
        flat_ranks[left] = pair_table.lookup(tokens[left], merged)
        flat_ranks[pos] = pair_table.lookup(merged, tokens[right])
    return matrix[:, 1:-1]


def _merge_long_piece(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge all lowest-rank pairs in each pass, from left to right, to avoid quadratic time.

    In a trained vocabulary a merge never creates a lower-rank pair, so the result is the same as
    merging one pair at a time.
    """
    tokens = np.pad(tokens, 1, constant_values=NO_TOKEN)
    ranks = pair_table.lookup(tokens[:-1], tokens[1:])
    while (min_rank := ranks.min()) != NO_TOKEN:
        pos = np.flatnonzero(ranks == min_rank)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(pos, prepend=-1) > 1, pos, 0)
        )
        pos = pos[(pos - run_starts) % 2 == 0]
        tokens[pos] = min_rank
        tokens = np.delete(tokens, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        pos -= np.arange(len(pos))
        adjacent = np.concatenate([pos - 1, pos])
        ranks[adjacent] = pair_table.lookup(tokens[adjacent], tokens[adjacent + 1])
    return tokens[1:-1]
