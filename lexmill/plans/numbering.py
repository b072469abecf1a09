"""Distributed assignment of row numbers and surrogate keys."""

import itertools
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from lexmill.plans.workspace import materialize_and_clean_shuffle

# ``monotonically_increasing_id`` uses this many low bits for the row index within a partition.
# The high bits hold the partition id.
ROW_BITS = 33


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a surrogate key that is unique even for duplicate rows and stable across actions."""
    return materialize_and_clean_shuffle(
        df.withColumn(output_col, monotonically_increasing_id())
    )


def number_rows(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive 0-based row numbers. ``order_by`` should order the rows without ties.

    Rows are range-partitioned and sorted, then offset by the row count of all earlier partitions.
    """
    ordered = with_row_key(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), "_key"
    )
    partition_id = shiftright("_key", ROW_BITS).cast("int")
    row_index = col("_key") % 2**ROW_BITS
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    preceding_counts = [row_counts.get(i, 0) for i in range(max(row_counts, default=0))]
    offsets = itertools.accumulate(preceding_counts, initial=0)
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<long>"), partition_id)
    return ordered.select((offset + row_index).alias(output_col), *df.columns)
