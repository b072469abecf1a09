import pytest

from lexmill.llm import queries
from tests.faults import assert_survives_lost_shuffles

SHUFFLE_QUERIES = [
    queries.substring_dedup,
    queries.near_dedup,
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.page_texts,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_task_retries_produce_identical_rows(spark, data_dir, query):
    assert_survives_lost_shuffles(spark, lambda: query(spark, data_dir))
