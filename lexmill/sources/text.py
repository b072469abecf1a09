"""Read and write text files as lines or multi-line records."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from lexmill.plans.joins import join_lookup
from lexmill.plans.numbering import ROW_BITS, with_row_key

# Record delimiter used in advert exports.
RECORD_TERMINATOR = "@endline\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    where: Column | None = None,
    number_as: str | None = None,
    partitions: int | None = None,
    terminator: str | None = None,
) -> DataFrame:
    """Read a file or directory into the column ``raw_text``.

    ``number_as`` names an extra column for the line number, counted from 0 across all files in
    file name order. The ``where`` filter is applied before numbering.
    If ``partitions`` is set, the result is repartitioned into that many partitions.
    """
    lines_df = spark.read.text(path, lineSep=terminator).withColumnRenamed(
        "value", "raw_text"
    )
    if where is not None:
        lines_df = lines_df.filter(where)
    if number_as:
        lines_df = _number_lines(lines_df, number_as)
    return lines_df.repartition(partitions) if partitions else lines_df


def read_records(
    spark: SparkSession, path: str, *, number_as: str | None = None
) -> DataFrame:
    """Read an advert export, whose records may span lines, into the column ``raw_text``."""
    return read_lines(spark, path, number_as=number_as, terminator=RECORD_TERMINATOR)


def write_lines(
    df: DataFrame,
    line_col: Column | str,
    path: str,
    terminator: str = "\n",
    *,
    gzip: bool = False,
) -> None:
    """Write one line of UTF-8 text per row to a new directory, preserving row order.

    Nulls become empty lines. ``gzip`` compresses the files; readers decompress them transparently.
    """
    # Readers strip a byte order mark (BOM) from the start of a file, so a first line that begins
    # with that character needs an extra BOM to preserve it.
    is_first_in_file = monotonically_increasing_id() % 2**ROW_BITS == 0
    needs_extra_bom = is_first_in_file & col("line").startswith(BYTE_ORDER_MARK)
    lines_df = df.withColumn("line", concat_ws("", line_col))
    escaped_line = concat(when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), "line")
    options = FAST_GZIP if gzip else {}
    lines_df.select(escaped_line).write.options(**options).text(
        path, lineSep=terminator
    )


def _number_lines(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add global line numbers from cumulative file split offsets, without sorting the lines.

    Collects one row per split to the driver, as Spark itself does to plan the scan.
    """
    with_metadata_df = scan_df.selectExpr(
        "*", "_metadata.file_path file", "_metadata.file_block_start start"
    )
    lines_df = with_row_key(with_metadata_df, "position")
    # Spark pads part numbers to five digits only, so part-100000 would sort before part-20000.
    file_sort_key = regexp_replace("file", r"/part-(\d{5})\b", "/part-0$1")
    split_stats_df = lines_df.groupBy("file", "start").agg(
        file_sort_key.alias("order"),
        F.min("position").alias("first"),
        count("*").alias("size"),
    )
    splits = split_stats_df.toArrow().sort_by(
        [("order", "ascending"), ("start", "ascending")]
    )
    splits = splits.drop_columns("order").append_column(
        "stop", pc.cumulative_sum(splits["size"])
    )
    offsets_df = scan_df.sparkSession.createDataFrame(splits)
    joined_df = join_lookup(lines_df, offsets_df, ["file", "start"], size=splits.nbytes)
    return joined_df.select(
        expr("stop - size + position - first").alias(output_col), *scan_df.columns
    )
