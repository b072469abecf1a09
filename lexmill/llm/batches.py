"""Helpers for running NumPy and Arrow code over text in size-bounded slices."""

import contextlib
import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per input byte, plus a fixed overhead per row.
SLICE_BYTES = 2**20
ROW_BYTES = 256
BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stay below a power of two: a batch overshoots its limit by one row, and buffers grow by doubling.
BATCH_BYTES = 7 * 2**20


def text_or_empty(column: Column | str) -> Column:
    """Coerce a string column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns without downstream filters re-evaluating it."""
    fields = inline(array(struct_col))
    return df.select(*other_columns(df, df.select(fields).columns), fields)


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Iterable[Sequence]],
    schema: str,
    *inputs: Column,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply ``compute`` to the inputs as Arrow arrays and add the result columns in ``schema``.

    Only the input columns are serialized to Python, in batches capped by
    :func:`limit_arrow_batch_size`. Each batch is then sliced by the size of the first input.
    """
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch.field(0), slice_bytes):
                outputs = zip(compute(*batch[rows].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            yield from process_batches(batches)

    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, arrow_udf(compute_columns, return_type)(input_struct))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, unless a limit is already configured.

    By default Spark sends up to 64 MB per batch, and a task holds several copies off-heap. The
    setting is read at execution time, so it must remain set for the session.
    """
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, BATCH_BYTES)


@contextlib.contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the operating system after the block completes.

    Spark reuses Python workers across tasks, and their allocators retain freed pages. An executor
    would otherwise hold the peak memory of every worker it has started, including idle ones.
    """
    yield
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and only glibc needs an explicit trim.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def iter_slices(values: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield row slices of about ``size`` (default ``SLICE_BYTES``) over a string or list array.

    Individual values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // (size or SLICE_BYTES), prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(values)]))


def to_python_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or binaries to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most ``size`` rows."""
    for batch in itertools.batched(rows, size):
        yield pa.record_batch(list(zip(*batch)), schema=schema)
