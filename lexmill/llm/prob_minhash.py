"""Weighted shingles, probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", 2020, and Moulton and Jiang, "Maximally Consistent Sampling", 2018.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmill.kernels.arrays import lengths_to_offsets
from lexmill.llm.words import GOLDEN_RATIO_64, Words, mix64, window_hashes

# Bits of each 64-bit random draw used for the slot. The rest determine the waiting time.
SLOT_BITS = 24
MAX_ARRIVALS_PER_PASS = 32


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[ShingleBag]:
    """Build a bag of lowercased word shingles for each text.

    A text with fewer than ``shingle_size`` words is padded to a single shingle.
    """
    words = Words.split(pc.utf8_lower(texts))
    padding = np.maximum(shingle_size - words.counts(), 0)
    padded = np.insert(words.hashes()[0], np.repeat(words.offsets[1:], padding), 0)
    hashes = window_hashes(padded, shingle_size)
    offsets = lengths_to_offsets(words.counts() + padding)
    return [
        ShingleBag(
            *np.unique(hashes[start : stop - shingle_size + 1], return_counts=True)
        )
        for start, stop in itertools.pairwise(offsets.tolist())
    ]


def compute_signatures(bags: list[ShingleBag], num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_slots`` 16-bit values for each bag.

    The fraction of matching slots in two signatures estimates the similarity of their bags.

    Each shingle is a Poisson process with its weight as the rate. Arrivals are assigned to random
    slots, and each slot keeps the shingle that arrives first. Sampling stops for a shingle once its
    arrival time reaches the largest slot minimum of its bag, so a long text needs about two draws
    per shingle regardless of the signature size.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    rates = np.concatenate([bag.weights for bag in bags]).astype(float)
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    last_times = np.zeros(len(shingles))
    min_times = np.full(len(bags) * num_slots, np.inf)
    slot_shingles = np.zeros(len(bags) * num_slots, np.uint64)
    num_draws = 0
    while len(shingles):
        num_arrivals = min(num_draws // 2 + 1, MAX_ARRIVALS_PER_PASS)
        steps = np.arange(num_draws + 1, num_draws + num_arrivals + 1, dtype=np.uint64)
        wait_times, slots = _sample_arrivals(
            shingles + GOLDEN_RATIO_64 * steps[:, None], num_slots
        )
        times = last_times + np.cumsum(wait_times, axis=0) / rates
        slots = slots + bag_ids * num_slots
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = times == min_times[slots]
        slot_shingles[slots[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[bag_ids]
        )
        shingles = shingles[active]
        rates = rates[active]
        bag_ids = bag_ids[active]
        last_times = times[-1, active]
        num_draws += num_arrivals
    return mix64(
        slot_shingles.reshape(-1, num_slots) + np.arange(num_slots, dtype=np.uint64)
    ).astype(np.uint16)


def probability_jaccard(first: ShingleBag, second: ShingleBag) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    Without repeated shingles this equals the standard Jaccard index. After sorting by ``x / y``,
    the maximum is the ``y`` term before ``i`` and the ``x`` term from ``i`` onward, so all terms
    can be computed from cumulative sums.
    """
    indices = np.searchsorted(second.shingles, first.shingles) % len(second.shingles)
    is_shared = second.shingles[indices] == first.shingles
    x = first.weights[is_shared]
    y = second.weights[indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = first.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sums = second.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def _sample_arrivals(
    seeds: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an exponential waiting time and a slot in ``[0, num_slots)`` for each seed."""
    bits = mix64(seeds)
    uniform = ((bits >> SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (SLOT_BITS - 64)
    slots = ((bits & (2**SLOT_BITS - 1)) * num_slots) >> SLOT_BITS
    return -np.log(uniform), slots.view(np.int64)
