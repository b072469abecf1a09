"""Group totals, ranking and deduplication that avoid shuffling a whole group to one task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from lexmill.plans.joins import join_lookup
from lexmill.plans.workspace import materialize


def with_group_total(
    df: DataFrame, keys: list[str], value_col: Column | str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` per non-null key, or the grand total if ``keys`` is empty.

    A window would sort each group in a single task. Aggregating separately and joining the totals
    back keeps large groups distributed.
    """
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    if not keys:
        return df.withColumn(output_col, totals.scalar())
    return join_lookup(df, totals, keys, "left").select(*df.columns, output_col)


def top_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit both before and after the shuffle, so each map task sends at most
    ``top_n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top_n)


def top_overall(df: DataFrame, order_by: list[Column | str], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(top_n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def dedupe_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Unlike ``distinct``, streaming ``dropDuplicates`` has no partial aggregation, so all duplicates
    of a frequent row would otherwise be shuffled to one task.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(dedupe_batches, df.schema)
