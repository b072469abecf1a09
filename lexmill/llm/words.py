"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lexmill.kernels.arrays import lengths_to_offsets
from lexmill.llm.batches import to_python_objects

# Translation tables that map word bytes to 1. NON_SPACE matches everything but ASCII whitespace;
# ALPHANUMERIC matches ASCII letters, digits and all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and contains the words from ``offsets[t]`` up to
    ``offsets[t + 1]``. Word ``w`` is ``values[w]`` and begins at byte ``starts[w]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    values: pa.LargeBinaryArray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into maximal runs of word bytes. Null texts produce no words."""
        data, bounds = concat_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        values = binary_array(data[in_word], lengths_to_offsets(stops - starts))
        return cls(data, bounds, np.searchsorted(starts, bounds), starts, values)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two 64-bit halves of each word's 128-bit hash."""
        encoded = self.values.dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_python_objects(encoded.dictionary))
        )
        halves = np.frombuffer(digests, "<u8")
        codes = encoded.indices.to_numpy()
        return halves[0::2][codes], halves[1::2][codes]

    def without(self, mask: np.ndarray) -> pa.LargeStringArray:
        """Return the texts without the words selected by ``mask`` or their trailing separators."""
        indices = np.flatnonzero(mask)
        next_starts = np.append(self.starts, len(self.data))[indices + 1]
        stops = np.minimum(
            next_starts, self.bounds[np.searchsorted(self.offsets, indices, "right")]
        )
        sizes = stops - self.starts[indices]
        remaining_data = np.delete(
            self.data, concat_ranges(self.starts[indices], sizes)
        )
        bytes_removed = lengths_to_offsets(sizes)[
            np.searchsorted(indices, self.offsets)
        ]
        return binary_array(remaining_data, self.bounds - bytes_removed).view(
            pa.large_string()
        )


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`concat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeatedly doubling shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all ``width``-word windows that fit within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = lengths_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def spans_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal runs of true values, split at ``offsets``."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )
