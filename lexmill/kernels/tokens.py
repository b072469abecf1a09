"""Flat array representation of a batch of tokenized documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lexmill.kernels.arrays import flatten, lengths_to_offsets, unflatten

# The increment and the shift-and-multiply steps of the SplitMix64 generator (Steele et al., 2014).
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class Tokens:
    """The ``terms`` of a batch of documents, flattened into a single array."""

    def __init__(self, batch: pa.RecordBatch):
        self.lengths = batch["terms"].value_lengths().to_numpy()
        self.terms = flatten(batch["terms"])
        self.offsets = lengths_to_offsets(self.lengths)
        self.document = np.repeat(np.arange(len(batch)), self.lengths)

    def per_document(self, values: np.ndarray) -> pa.ListArray:
        """Group per-token values into one list per document."""
        return unflatten(values, self.lengths)

    def count_by_document(self, values: np.ndarray, num_bins: int) -> np.ndarray:
        """Count the occurrences of each value in ``range(num_bins)`` per document."""
        flat_indices = self.document * num_bins + values
        return np.bincount(
            flat_indices, minlength=len(self.lengths) * num_bins
        ).reshape(-1, num_bins)

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each document."""
        return np.bincount(self.document, values, len(self.lengths)).astype(float)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the distinct (document, term) pairs, in sorted order.

        Returns each pair's document, each pair's term, and each token's pair index.
        """
        pairs, pair_indices = np.unique(
            self.document << 32 | self.terms, return_inverse=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, pair_indices

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and each token's index into them."""
        encoded = pa.array(self.terms).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)

    def first_occurrences(self) -> np.ndarray:
        """For each token, return the index of its term's first occurrence in the same document."""
        first_indices = np.arange(len(self.terms))
        sorted_keys = np.sort(self.terms.astype(np.int64) << 32 | first_indices)
        order = sorted_keys & 0xFFFFFFFF
        duplicates = np.flatnonzero(
            np.diff(sorted_keys - order + self.document[order]) == 0
        )
        run_starts = np.maximum.accumulate(
            np.where(np.diff(duplicates, prepend=-2) > 1, duplicates, 0)
        )
        first_indices[order[duplicates + 1]] = order[run_starts]
        return first_indices

    def weight_rows(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Map tokens to rows of the weight matrix used in a Gibbs sweep.

        Returns each row's term, each token's row index, and the number of shared rows. Shared rows
        come first, one per distinct term. A document gets a private row for each term it repeats,
        since only then does a later sample read an earlier update to the row.
        """
        (terms, term_indices), first_indices = self.distinct(), self.first_occurrences()
        is_repeated = np.bincount(first_indices, minlength=len(first_indices)) > 1
        private_rows = len(terms) + np.cumsum(is_repeated) - 1
        rows = np.where(
            is_repeated[first_indices], private_rows[first_indices], term_indices
        )
        return np.concatenate([terms, self.terms[is_repeated]]), rows, len(terms)

    def uniforms(self, keys: np.ndarray, seed: int, step: int) -> np.ndarray:
        """Generate a uniform random number in [0, 1) for each token.

        Values depend only on the seed, step, document key and token position, so they are
        independent of partitioning and reproducible across task retries.
        """
        stream = _splitmix64(
            _splitmix64(np.array([seed]).astype(np.uint64)) + np.uint64(step)
        )
        starts = _splitmix64(keys.astype(np.uint64) ^ stream) - self.offsets[
            :-1
        ].astype(np.uint64)
        counters = starts[self.document] + np.arange(len(self.terms), dtype=np.uint64)
        return (_splitmix64(counters) >> np.uint64(11)) * 2.0**-53


def split_batch(batch: pa.RecordBatch, chunk_size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch at document boundaries into chunks of about ``chunk_size`` tokens."""
    chunk_ids = np.cumsum(batch["terms"].value_lengths().to_numpy() + 1) // chunk_size
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        yield batch.slice(start, size)


def look_up(
    vocabulary: np.ndarray, matrix: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return each term's row of ``matrix``, or zeros if it is not in the sorted ``vocabulary``."""
    if len(vocabulary) == 0:
        return np.zeros((len(terms), matrix.shape[1]))
    encoded = pa.array(terms).dictionary_encode()
    distinct_terms = encoded.dictionary.to_numpy()
    indices = np.minimum(
        np.searchsorted(vocabulary, distinct_terms), len(vocabulary) - 1
    )
    rows = np.where(
        (vocabulary[indices] == distinct_terms)[:, None], matrix[indices], 0.0
    )
    return rows.take(encoded.indices.to_numpy(), axis=0)


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    bits = (counters + np.uint64(1)) * np.uint64(SPLITMIX_INCREMENT)
    for shift, factor in SPLITMIX_STEPS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits
