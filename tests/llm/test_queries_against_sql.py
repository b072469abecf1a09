"""Compare queries that have a SQL equivalent against DuckDB, with synthetic edge cases added."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexmill.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_table_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries.REPEATED_PASSAGES_SQL,
    queries.archive_round_trip: queries.ARCHIVED_RECORDS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
KEY_AND_TEXT_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "html"),
    "benchmark": ("item_id", "text"),
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, tmp_path, query):
    with duckdb.connect() as connection:
        for name, (key_col, text_col) in KEY_AND_TEXT_COLUMNS.items():
            rows, path = read_table_rows(data_dir, name), tmp_path / f"{name}.parquet"
            extra_rows = enumerate(
                [*EDGE_CASE_TEXTS, *(row[text_col] for row in rows[:5])], 2**40
            )
            pq.write_table(
                pa.Table.from_pylist(
                    rows + [{key_col: n, text_col: t} for n, t in extra_rows]
                ),
                path,
            )
            connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), expected)
