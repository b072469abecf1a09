"""A sharded count-min sketch that scales with the data.

An item's hash determines a shard and a 31-bit probe, and the probe selects one counter in each of
that shard's rows. The sketch of a single data block is far too sparse to send as dense counters,
so it is encoded as entries: each distinct address with its count, saturating at two. Entries are
grouped into partitions of ``shards_per_partition`` shards and omit the bits implied by the
partition ID.
"""

from collections.abc import Iterator

import numpy as np

from lexmill.llm.words import GOLDEN_RATIO_64, mix64

# With these settings, about 1% of the items that occur only once are overestimated.
DEPTH = 3
COUNTERS_PER_ENTRY = 4
PROBE_BITS = 31
# Hash entries in batches, since hashing needs several times the memory of its input.
HASH_BATCH_SIZE = 2**16


def addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a single integer encoding its shard and probe."""
    return hashes % np.uint64(n_shards << PROBE_BITS)


def entry_type(shards_per_partition: int) -> type:
    """Return the entry dtype. Single-shard entries need no shard bits, so they are half as wide."""
    return np.uint32 if shards_per_partition == 1 else np.uint64


def sparse_sketch(
    item_addresses: np.ndarray, shards_per_partition: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(partition_id, entries)`` for each partition containing any of the addresses."""
    unique_addresses, counts = np.unique(item_addresses, return_counts=True)
    partition_ids, offsets = np.divmod(
        unique_addresses, np.uint64(shards_per_partition << PROBE_BITS)
    )
    entries = ((offsets << 1) | (counts > 1)).astype(entry_type(shards_per_partition))
    unique_ids = np.unique(partition_ids)
    return zip(
        unique_ids.tolist(),
        np.split(entries, np.searchsorted(partition_ids, unique_ids[1:])),
    )


def entry_addresses(
    partition_ids: np.ndarray, entries: np.ndarray, shards_per_partition: int = 1
) -> np.ndarray:
    """Reconstruct full addresses from entries and their partition IDs."""
    return partition_ids.astype(np.uint64) * np.uint64(
        shards_per_partition << PROBE_BITS
    ) + (entries >> 1)


def entry_counts(entries: np.ndarray) -> np.ndarray:
    """Return the saturating count (1 or 2) of each entry."""
    return ((entries & 1) + 1).astype(np.uint32)


def merged_estimates(entries: np.ndarray) -> np.ndarray:
    """Merge all entries of one shard and estimate the total count of each.

    Collisions only inflate counts, so an item that occurs at least twice is never estimated below
    two.
    """
    width = max(COUNTERS_PER_ENTRY * len(entries), 1)
    counters = np.empty(width, np.uint32)
    buckets = np.empty(len(entries), np.min_scalar_type(width))
    estimates = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
    batches = [
        slice(i, i + HASH_BATCH_SIZE) for i in range(0, len(entries), HASH_BATCH_SIZE)
    ]
    for seed in GOLDEN_RATIO_64 * np.arange(1, DEPTH + 1, dtype=np.uint64):
        counters.fill(0)
        for batch in batches:
            buckets[batch] = mix64(
                (entries[batch] >> 1).astype(np.uint64) + seed
            ) % np.uint64(width)
            np.add.at(counters, buckets[batch], entry_counts(entries[batch]))
        for batch in batches:
            np.minimum(estimates[batch], counters[buckets[batch]], out=estimates[batch])
    return estimates
