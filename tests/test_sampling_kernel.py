"""Tests that the batched Gibbs sampler exactly matches a token-by-token reference sampler."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lexmill.kernels.gibbs import redraw
from lexmill.kernels.tokens import Tokens, look_up, split_batch
from lexmill.operators.topics import sampling
from lexmill.operators.topics.model import TopicModel
from lexmill.sources.tables import SCHEMAS
from tests import brute_force as plain
from tests.frames import make_df

corpora = st.lists(st.lists(st.integers(0, 7), max_size=25), min_size=1, max_size=40)


def make_batch(documents):
    return pa.record_batch({"terms": pa.array(documents, pa.list_(pa.int32()))})


def make_random_state(documents, num_topics):
    tokens = Tokens(make_batch(documents))
    keys = np.arange(len(documents))
    topics = (tokens.uniforms(keys, 1, 0) * num_topics).astype(np.int32)
    counts = plain.build_count_matrix(
        [(k, w, 1) for k, w in zip(topics, tokens.terms)], num_topics, 8
    )
    return tokens, topics, tokens.uniforms(keys, 1, 1), counts


def split_by_document(tokens, *arrays):
    return zip(
        *(np.split(array, tokens.offsets[1:-1]) for array in (tokens.terms, *arrays))
    )


@pytest.mark.parametrize("width", [1, 10, 40, 200])
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(corpora)
def test_training_sweep_matches_reference(width, documents):
    tokens, topics, draws, counts = make_random_state(documents, width)
    _, terms, rows = tokens.cells()
    resampled = redraw(
        tokens, topics, draws, counts[terms] + 0.01, rows, 0.1, counts.sum(0) + 0.08
    )
    for terms, old, uniforms, new in split_by_document(
        tokens, topics, draws, resampled
    ):
        assert list(new) == plain.run_training_sweep(
            terms, old, uniforms, counts.copy(), counts.sum(0)
        )


@pytest.mark.parametrize("width", [1, 10, 40, 200])
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(corpora)
def test_inference_sweep_matches_reference(width, documents):
    tokens, topics, draws, counts = make_random_state(documents, width)
    phi = plain.compute_phi(counts)
    resampled = redraw(tokens, topics, draws, phi, tokens.terms, 0.1)
    for terms, old, uniforms, new in split_by_document(
        tokens, topics, draws, resampled
    ):
        assert list(new) == plain.run_inference_sweep(terms, old, uniforms, phi)


def test_draws_are_uniform_and_uncorrelated():
    tokens = Tokens(make_batch([[0] * 100] * 1_000))
    keys = np.arange(1_000)
    draws = tokens.uniforms(keys, 42, 1)
    assert np.histogram(draws, 10, (0, 1))[0] == pytest.approx([10_000] * 10, rel=0.05)
    other_draws = [tokens.uniforms(keys, 42, 2), tokens.uniforms(keys, 43, 1)]
    other_draws += [np.roll(draws, 1), np.roll(draws, 100)]
    assert np.abs(np.corrcoef(draws, other_draws)[0, 1:]).max() < 0.02


def test_draws_are_independent_of_other_documents_in_batch():
    batch_draws = Tokens(make_batch([[1, 2], [3, 4, 5]])).uniforms(
        np.array([7, -(2**62)]), 0, 3
    )
    single_doc_draws = Tokens(make_batch([[3, 4, 5]])).uniforms(
        np.array([-(2**62)]), 0, 3
    )
    assert list(batch_draws[2:]) == list(single_doc_draws)


def test_split_batch_preserves_document_boundaries():
    documents = [[1] * length for length in (0, 3, 50, 0, 2, 2, 9)]
    chunks = [
        chunk["terms"].to_pylist() for chunk in split_batch(make_batch(documents), 8)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == documents


def test_unknown_terms_have_zero_vectors():
    rows = look_up(
        np.array([2, 5]), np.array([[1.0], [2.0]]), np.array([5, 0, 2, 3, 9, 5])
    )
    assert rows.ravel().tolist() == [2, 0, 1, 0, 0, 2]


def test_kernels_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['lexmill'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps((Tokens, redraw))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )


@pytest.mark.parametrize("width", [1, 10, 300])
def test_large_batch_training_sweep_matches_reference(width):
    rng = np.random.default_rng(0)
    documents = [rng.integers(0, 8, size) for size in rng.integers(0, 12, 600)]
    tokens, topics, draws, counts = make_random_state(documents, width)
    (terms, term_indices), rows = tokens.distinct(), tokens.first_occurrences()
    weights = counts[terms][term_indices] + 0.01
    resampled = redraw(tokens, topics, draws, weights, rows, 0.1, counts.sum(0) + 0.08)
    for terms, old, uniforms, new in split_by_document(
        tokens, topics, draws, resampled
    ):
        assert list(new) == plain.run_training_sweep(
            terms, old, uniforms, counts.copy(), counts.sum(0)
        )


def test_inference_sorts_documents_by_length_within_partitions(spark):
    model = TopicModel.from_counts(
        make_df(spark, [(0, 0, 1.0)], SCHEMAS["saved_model"]), 2
    )
    corpus = spark.range(90).selectExpr(
        "id AS doc_id", "array_repeat(0, int(id % 7)) AS terms"
    )
    df = sampling.infer_topics(corpus, model).selectExpr(
        "spark_partition_id()", "-n_known"
    )
    rows = df.collect()
    assert len(rows) == 90 and rows == sorted(rows)
