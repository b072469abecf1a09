"""Skew-aware joins against lookup tables that are usually small enough to broadcast."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, floor, lit, log2
from pyspark.sql.types import ArrayType, NumericType, StringType

from lexmill.plans.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.lexmill.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
# A join key is hot if it accounts for more than 1 / KEY_SHARES of the rows.
KEY_SHARES = 100_000


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is below the configured broadcast limit."""
    return size < int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def materialize_sized(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an expensive lookup table and estimate its in-memory bytes in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, _total_bytes(df).alias("size")))
    return materialized, observation.get["size"]


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits, or a sort-merge join otherwise."""
    materialized, size = materialize_sized(df)
    return materialized.hint(
        "broadcast" if fits_broadcast(df.sparkSession, size) else "merge"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    size: int | None = None,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with unique keys, using an inner, left, semi or anti join.

    The lookup table is broadcast if it fits. Pass ``size``, an upper bound in bytes, to skip
    measuring it. For a larger table, only the hot keys' entries are broadcast. Rows with hot or
    null keys, the bulk of a skewed input, then avoid the shuffle, and the unskewed remainder uses
    a sort-merge join. Pass ``uses``, a table of the join keys with their row counts in a ``uses``
    column, to skip the counting pass.
    """
    spark = rows.sparkSession
    keys = [on] if isinstance(on, str) else on
    if fits_broadcast(spark, table_bytes(lookup) if size is None else size):
        return rows.join(broadcast(lookup), keys, how)

    if uses is None:
        uses = materialize(rows.groupBy(*keys).agg(count("*").alias("uses")))
    hot_threshold = (uses.agg(F.sum("uses")).first()[0] or 0) // KEY_SHARES + 1
    hot_keys = uses.filter(col("uses") > hot_threshold).select(
        *keys, lit(True).alias("_hot")
    )
    hot_keys = materialize_for_join(hot_keys)
    hot_lookup = materialize_for_join(lookup.join(hot_keys, keys, "left_semi"))
    flagged = rows.join(hot_keys, keys, "left")
    is_hot_or_null = reduce(
        or_, (col(key).isNull() for key in keys), col("_hot").isNotNull()
    )
    hot_joined = flagged.filter(is_hot_or_null).join(hot_lookup, keys, how)
    cold_joined = flagged.filter(~is_hot_or_null).join(lookup.hint("merge"), keys, how)
    return hot_joined.union(cold_joined).drop("_hot")


def select_hot_rows(df: DataFrame) -> DataFrame:
    """Select the rows with the highest ``uses`` that fit in a broadcast, in whole log2 buckets."""
    bucket = floor(log2("uses"))
    bucket_sizes = df.groupBy(bucket).agg(_total_bytes(df)).collect()
    total_bytes = 0
    selected_buckets = []
    for exponent, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if fits_broadcast(df.sparkSession, total_bytes):
            selected_buckets.append(exponent)
    return broadcast(df.filter(bucket.isin(selected_buckets)).drop("uses"))


def table_bytes(df: DataFrame) -> int:
    """Scan a table to estimate its in-memory size in bytes."""
    return df.agg(_total_bytes(df)).first()[0]


def _total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the total bytes of scalar, string and array columns."""
    size_exprs = [f"{16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            length = f"coalesce(array_size(`{field.name}`), 0)"
            if isinstance(field.dataType.elementType, NumericType):
                size_exprs.append(f"8L * {length}")
            else:
                size_exprs.append(
                    f"32L * {length} + coalesce(octet_length(string(`{field.name}`)), 0)"
                )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
