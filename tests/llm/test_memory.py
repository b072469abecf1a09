"""Test Python worker memory usage during and after a task. All texts are synthetic."""

import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lexmill.llm import bpe, count_min, substrings
from lexmill.llm.batches import iter_slices, with_arrow_columns
from lexmill.llm.sketch_routes import Routes
from tests.llm.corpora import make_documents_df, generate_words, text_of

MEGABYTE = 2**20


@pytest.fixture(scope="module")
def texts():
    """Generate enough text to fill one block of documents."""
    return pa.array(text_of(generate_words(seed, 500)) for seed in range(1_200))


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_pass_peak_memory_is_bounded(texts):
    ids, routes = np.arange(len(texts)), Routes(64, 1)
    block = pa.table({"doc_id": ids, "text": texts, "others": ids})
    sketch_results = substrings._sketch_block(0, block[:100], 50, routes)
    duplicate_windows = pa.table({"start": [0, 500_000], "further": [10, 0]})
    max_bytes = 8 * texts.nbytes
    assert (
        measure_peak_bytes(substrings._sketch_block, 0, block, 50, routes) < max_bytes
    )
    assert (
        measure_peak_bytes(
            substrings._block_candidates, 0, block, sketch_results, 50, routes
        )
        < max_bytes
    )
    assert (
        measure_peak_bytes(
            list, substrings._remove_windows_by_slice(block, duplicate_windows, 50)
        )
        < max_bytes / 2
    )


def test_shard_merge_peak_memory_is_bounded():
    entries = np.random.default_rng(0).integers(0, 2**32, 2**20, np.uint32)
    counter_bytes = count_min.COUNTERS_PER_ENTRY * entries.nbytes
    assert measure_peak_bytes(count_min.merged_estimates, entries) < 2 * counter_bytes


def test_slice_encoding_peak_memory_is_bounded(texts):
    texts = texts[next(iter_slices(texts, bpe.ENCODED_SLICE_BYTES))]
    assert measure_peak_bytes(bpe.Vocabulary.load().encode, texts) < 16 * texts.nbytes


@pytest.mark.parametrize(
    ("own_limit", "most"), [(None, 8 * MEGABYTE), ("1m", 2 * MEGABYTE)]
)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_limit, most):
    def get_batch_bytes(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    documents = session.range(3_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    rows = (
        with_arrow_columns(documents, get_batch_bytes, "held long", col("text"))
        .drop("text")
        .collect()
    )
    assert len(rows) == 3_000 and max(row.held for row in rows) < most


def test_idle_worker_releases_freed_memory(spark):
    def get_anon_rss_bytes(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status)[1])

    def allocate_temp_arrays(texts):
        rss_before = get_anon_rss_bytes(os.getpid())
        arrays = [np.ones(MEGABYTE // 16, np.uint8) for _ in range(1_600)]
        pa.concat_arrays([pa.array(values) for values in arrays])
        return [os.getpid()], [rss_before]

    usage_df = with_arrow_columns(
        make_documents_df(spark, ["a"]),
        allocate_temp_arrays,
        "pid long, before long",
        col("text"),
    )
    (row,) = usage_df.collect()
    assert get_anon_rss_bytes(row.pid) < row.before + 30 * MEGABYTE
