import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, floor, spark_partition_id

from lexmill.llm.batches import SLICE_BYTES, iter_slices
from lexmill.llm.components import connected_components
from lexmill.llm.samples import labelled_sample
from lexmill.llm.skew import with_group_aggregates
from lexmill.llm.words import Words, window_hashes
from tests.frames import make_df, rows_of
from tests.llm.corpora import make_documents_df

TEXTS = st.lists(st.none() | st.text("ab é\n\t\u00a0", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_bytes_split(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.values.to_pylist() == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))


@settings(deadline=None)
@given(TEXTS)
def test_word_removal_preserves_unmasked_words(texts):
    words = Words.split(pa.array(texts, pa.string()))
    remove_mask = np.array([b"a" in word for word in words.values.to_pylist()], bool)
    for text, remaining in zip(
        texts, words.without(remove_mask).to_pylist(), strict=True
    ):
        assert remaining.encode().split() == [
            w for w in (text or "").encode().split() if b"a" not in w
        ]
        assert remaining == (text or "") or "a" in text


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_window_hashes_are_equal_iff_windows_are_equal(values, width):
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_slices_cover_all_values_with_bounded_size():
    values = pa.array(
        ["x" * (SLICE_BYTES // 3), None, "y" * 3 * SLICE_BYTES, *["z"] * 10_000]
    )
    chunks = [values[row_slice] for row_slice in iter_slices(values)]
    assert pa.concat_arrays(chunks) == values and max(map(len, chunks)) < 5_000
    assert not list(iter_slices(values[:0]))


def test_components_match_union_find(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1_000, 1_060), 60)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [*zip(chain, chain[1:]), *((9_999, leaf) for leaf in range(2_000, 2_100))]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    degenerate_edges = [(5_000, 5_000), (None, 1), (5_001, None), edges[0]]
    result_df = connected_components(
        make_df(spark, edges + degenerate_edges, "a long, b long")
    )
    assert rows_of(result_df) == sorted(
        (n, min(c)) for n, c in components.items() if n > min(c)
    )


def test_long_chain_forms_single_component(spark):
    result_df = connected_components(
        spark.range(0, 5_000, 1, 2).selectExpr("id", "id + 1")
    )
    assert rows_of(result_df) == [(node, 0) for node in range(1, 5_001)]


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8_000).withColumn("key", floor(col("id") / 7_990))
    joined_df = with_group_aggregates(
        skewed_df, "key", count("*").alias("size"), spread_by="id"
    )
    partition_sizes = (
        joined_df.filter("size = 7990").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 7_990
        and max(n for _, n in partition_sizes) < 2_500
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    documents = make_documents_df(spark, ["a", "b", "c", None, "e", "f"])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 1),
        (None, 1),
        (4, 0),
        (5, 0),
    ]
    labels = make_df(spark, label_rows, "doc_id long, toxic int")
    sample_df = labelled_sample(documents.union(documents), labels, "toxic", 10)
    assert rows_of(sample_df, "text", "label") == [
        ("a", True),
        ("e", False),
        ("f", False),
    ]
    assert labelled_sample(documents, labels, "toxic", 2).count() <= 2
