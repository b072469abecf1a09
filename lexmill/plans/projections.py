"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(output_col, explode(array(expr)))
