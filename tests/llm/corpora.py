"""Synthetic test documents: random words, injected duplicates and edge-case rows."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one"]
EDGE_CASE_TEXTS += ["a\x00b c\u00a0d \x1c e\u2028f", "😀 İß ǅ 漢字 e\u0301"]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, such that texts from different seeds share no word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgkmnpvzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def text_of(*parts: list[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of documents with IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return df.withColumns({name: lit(name) for name in col_names})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.collect()}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
