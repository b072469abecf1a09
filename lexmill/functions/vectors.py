"""Vector arithmetic on array columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    forall,
    from_json,
    lit,
    size,
    sqrt,
    zip_with,
)

MAX_UNROLLED_WIDTH = 32


def double_array(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` from a single literal, regardless of its length."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def dot(left: str, right: str, dim: int | None = None) -> Column:
    """Compute the dot product of two array columns in double precision.

    The expression is unrolled when ``dim`` is known and small, because Spark generates code for
    plain arithmetic but interprets lambda functions.
    """
    if dim and dim <= MAX_UNROLLED_WIDTH:
        return expr(
            " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim))
        )
    return _array_sum(f"zip_with({left}, {right}, (a, b) -> double(a) * b)")


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector))


def distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(_array_sum(f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"))


def aggregate_elementwise(agg_func: str, vectors: str, dim: int) -> Column:
    """Apply a SQL aggregate function, such as ``avg``, element-wise to a vector column."""
    return expr(
        f"array({', '.join(f'{agg_func}({vectors}[{i}])' for i in range(dim))})"
    )


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-empty and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce((size(vector) > 0) & all_finite, lit(False))


def format_sparse(indices: Column | str, values: Column | str) -> Column:
    """Format a sparse vector as space-separated ``index:value`` pairs."""
    return array_join(zip_with(indices, values, lambda i, v: concat_ws(":", i, v)), " ")


def _array_sum(array_expr: str) -> Column:
    return expr(f"aggregate({array_expr}, 0D, (total, value) -> total + value)")
