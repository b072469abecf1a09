"""Salted joins and aggregations that spread hot keys across all tasks without broadcasting.

Each input row is assigned a salt. Lookup rows are replicated only for the salts that occur with
their key, so rare keys add no overhead. The input is scanned twice, so it should be materialized
or cheap to recompute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Perform a salted inner or left join to a lookup table with one row per join key.

    ``spread_by`` is the column hashed to derive the salt. Its values should vary within each key.
    """
    salted_df = _with_salt(df, spread_by)
    key_salts_df = salted_df.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    return _join_on_salted_key(salted_df, lookup_df.join(key_salts_df, key), key, how)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``key``.

    Rows with a null key are dropped, as are groups that fail the ``having`` condition.
    """
    salted_df = _with_salt(df, spread_by)
    agg_df = salted_df.groupBy(key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    return _join_on_salted_key(
        salted_df, agg_df if having is None else agg_df.filter(having), key, "inner"
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)).cast("int"))


def _join_on_salted_key(
    salted_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    replicated_df = lookup_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
