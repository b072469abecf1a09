"""Test helpers for building small DataFrames and inspecting results."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.operators.corpus import TextCorpus
from lexmill.sources.profiles import parse_language_profiles

# Two synthetic profiles: "le" is detected as French and "the" as English.
PROFILE_LINES = [
    '{"name":"fr","freq":{"e":6,"l":4,"le":4},"n_words":[10,4,1]}',
    '{"name":"en","freq":{"e":2,"t":4,"h":4,"th":4,"the":1},"n_words":[10,4,1]}',
]


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(spark: SparkSession, texts, id_col: str = "line_id") -> DataFrame:
    """Build a DataFrame of ``raw_text`` lines with IDs starting at 0."""
    return make_df(spark, enumerate(texts), f"{id_col} long, raw_text string")


def make_corpus(spark: SparkSession, texts) -> TextCorpus:
    """Build a corpus from texts with IDs starting at 0."""
    return TextCorpus(make_lines_df(spark, texts).toDF("line_id", "text"))


def make_profiles_df(spark: SparkSession, lines=PROFILE_LINES) -> DataFrame:
    """Build a DataFrame of validated language profiles from JSON lines."""
    return parse_language_profiles(make_lines_df(spark, lines))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_text_lines(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
