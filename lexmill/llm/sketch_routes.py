"""Tree aggregation of count-min sketches to find each sender's repeated items.

A sketch is shuffled as one row per non-empty partition (``part``), which is a range of shards.
With millions of shards and one partition per shard, each row would hold a single entry, and a hot
item's shard would receive a row from every sender. To avoid this, sketches are merged through tiers
of intermediate aggregators (relays). Each relay sums one partition from a few senders, about one
full sketch's worth of data, and splits the result into finer partitions.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm import count_min
from lexmill.llm.batches import to_record_batches, releasing_memory
from lexmill.llm.words import binary_array, concat_bytes

SKETCHES_SCHEMA = pa.schema(
    {"sender": pa.int64(), "part": pa.int64(), "entries": pa.binary()}
)


@dataclass(frozen=True)
class Routes:
    """A routing plan for ``fan ** tiers`` shards, with at most ``fan`` partitions per sketch."""

    fan: int
    tiers: int

    @classmethod
    def to(cls, num_shards: int, max_fanout: int) -> "Routes":
        """Build a plan that covers ``num_shards`` with the fewest tiers and a uniform fan-out."""
        tiers = next(n for n in itertools.count(1) if max_fanout**n >= num_shards)
        return cls(next(n for n in itertools.count(1) if n**tiers >= num_shards), tiers)

    @property
    def span(self) -> int:
        """The number of shards in each partition of a sender's sketch."""
        return self.fan ** (self.tiers - 1)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map item hashes to count-min sketch addresses."""
        return count_min.addresses(hashes, self.fan * self.span)

    def sketch(self, sender: int, addresses: np.ndarray) -> pa.Table:
        """Build a sparse sketch of a sender's items as ``SKETCHES_SCHEMA`` rows."""
        partitions = count_min.sparse_sketch(addresses, self.span)
        rows = (
            (sender, partition_id, entries.tobytes())
            for partition_id, entries in partitions
        )
        return pa.Table.from_batches(
            to_record_batches(rows, SKETCHES_SCHEMA), SKETCHES_SCHEMA
        )

    def holds(self, sketches: pa.Table, addresses: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the addresses that have an entry in ``sketches``."""
        sketch_addresses = pa.array(_SketchBatch(sketches, self.span).addresses())
        return pc.is_in(addresses, sketch_addresses).to_numpy(zero_copy_only=False)


def filter_repeated_entries(sketches: DataFrame, routes: Routes) -> DataFrame:
    """Filter ``SKETCHES_SCHEMA`` rows to the entries whose merged count estimate is at least 2."""
    schema = from_arrow_schema(SKETCHES_SCHEMA)
    next_routes = Routes(routes.fan, routes.tiers - 1)

    def merge_and_filter(rows: pa.Table) -> pa.Table:
        shard = _SketchBatch(rows, routes.span)
        with releasing_memory():
            return shard.only(count_min.merged_estimates(shard.entries) > 1)

    def merge_and_split(key: tuple, rows: pa.Table) -> pa.Table:
        batch = _SketchBatch(rows, routes.span)
        addresses = np.repeat(batch.addresses(), count_min.entry_counts(batch.entries))
        return next_routes.sketch(key[0].as_py(), addresses)

    def keep_repeated(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        batch = _SketchBatch(rows, routes.span)
        return batch.only(next_routes.holds(repeated, batch.addresses()))

    def group_by_relay() -> GroupedData:
        keyed_df = sketches.selectExpr("*", f"sender div {routes.fan} AS relay")
        return keyed_df.toDF(*keyed_df.columns).groupBy("relay", "part")

    if not next_routes.tiers:
        return sketches.groupBy("part").applyInArrow(merge_and_filter, schema)
    repeated_df = filter_repeated_entries(
        group_by_relay().applyInArrow(merge_and_split, schema), next_routes
    )
    repeated_df = repeated_df.selectExpr("*", f"part div {routes.fan} AS whole")
    return (
        group_by_relay()
        .cogroup(repeated_df.groupBy("sender", "whole"))
        .applyInArrow(keep_repeated, schema)
    )


class _SketchBatch:
    """A batch of ``SKETCHES_SCHEMA`` rows with their entries concatenated into one array."""

    def __init__(self, rows: pa.Table, span: int):
        data, byte_offsets = concat_bytes(rows["entries"].combine_chunks())
        self.entries = data.view(count_min.entry_type(span))
        self._rows, self._span, self._bounds = (
            rows,
            span,
            byte_offsets // self.entries.itemsize,
        )

    def addresses(self) -> np.ndarray:
        partition_ids = np.repeat(self._rows["part"].to_numpy(), np.diff(self._bounds))
        return count_min.entry_addresses(partition_ids, self.entries, self._span)

    def only(self, mask: np.ndarray) -> pa.Table:
        indices = np.flatnonzero(mask)
        byte_offsets = self.entries.itemsize * np.searchsorted(indices, self._bounds)
        entries = binary_array(self.entries[indices].view(np.uint8), byte_offsets)
        rows = pa.table(
            [self._rows["sender"], self._rows["part"], entries], schema=SKETCHES_SCHEMA
        )
        return rows.filter(np.diff(byte_offsets) > 0)
