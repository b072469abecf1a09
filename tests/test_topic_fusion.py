"""Tests for merging similar topics and converting a model to and from MLlib vectors."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import DenseVector, SparseVector

from lexmill.operators.topics.fusion import merge_similar_topics, group_by_cosine
from lexmill.operators.topics.model import TopicModel, TopicVectors
from lexmill.operators.topics.sampling import infer_topics
from lexmill.queries import inputs, topic_models
from lexmill.sources.models import load_topic_model
from lexmill.sources.tables import SCHEMAS
from tests.frames import make_df, rows_of

# Topics 0 and 3 have cosine similarity 1, topic 2 is empty, and no topic contains the last term.
TOPIC_TERM_COUNTS = [(0, 0, 3.0), (0, 1, 1.0), (1, 2, 5.0), (3, 0, 6.0), (3, 1, 2.0)]


def make_topic_vectors(spark, rows, num_terms=None):
    counts = make_df(spark, rows, SCHEMAS["saved_model"])
    return TopicVectors.of(TopicModel.from_counts(counts, 4, num_terms))


@pytest.fixture(scope="module")
def vectors(spark):
    return make_topic_vectors(spark, TOPIC_TERM_COUNTS, num_terms=4)


def group_topics_brute_force(topics, num_groups):
    def cosine_similarity(pair):
        a, b = (topics[group].sum(axis=0) for group in pair)
        return round(a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1), 9)

    groups = [[topic] for topic in range(len(topics))]
    while len(groups) > num_groups:
        a, b = max(combinations(groups, 2), key=cosine_similarity)
        groups = sorted(
            [sorted(a + b), *(group for group in groups if group not in (a, b))]
        )
    return groups


@settings(deadline=None)
@given(arrays(np.int64, (7, 3), elements=st.integers(0, 3)), st.integers(1, 7))
def test_group_by_cosine_matches_brute_force(topics, num_groups):
    assert group_by_cosine(topics @ topics.T, num_groups) == group_topics_brute_force(
        topics, num_groups
    )


def test_model_round_trips_through_mllib_transformer(vectors):
    assert vectors.totals == DenseVector([4, 5, 0, 8])
    assert all(
        isinstance(row.features, SparseVector) for row in vectors.topics.collect()
    )
    normalized = Normalizer(p=1, inputCol="features", outputCol="shares").transform(
        vectors.topics
    )
    transformed = TopicVectors(
        vectors.totals, normalized.selectExpr("topic", "shares AS features")
    )
    model = transformed.to_model(alpha=0.5, beta=0.25)
    assert model.totals.tolist() == [1, 1, 0, 1]
    assert (model.num_terms, model.alpha, model.beta) == (4, 0.5, 0.25)


def test_merge_sums_similar_topics_and_retains_empty_topic(vectors):
    merged = merge_similar_topics(vectors, 3)
    assert merged.members == [[0, 3], [1], [2]]
    expected = [(0, 0, 9, 12, [0, 3]), (0, 1, 3, 12, [0, 3]), (1, 2, 5, 5, [1])]
    assert rows_of(merged.cells()) == expected
    assert rows_of(merged.renumbering()) == [(0, 0), (1, 1), (2, 2), (3, 0)]


def test_empty_model_merges_lowest_topic_ids(spark):
    merged = merge_similar_topics(make_topic_vectors(spark, []), 2)
    assert merged.members == [[0, 1, 2], [3]] and merged.cells().isEmpty()


@pytest.mark.parametrize("num_topics", [0, 5])
def test_out_of_range_num_topics_raises_error(vectors, num_topics):
    with pytest.raises(ValueError, match="cannot fuse 4 topics"):
        merge_similar_topics(vectors, num_topics)


def test_saved_merged_model_supports_inference(spark, data_dir, tmp_path):
    output = str(tmp_path / "model")
    counts = topic_models.fuse_similar_topics(spark, data_dir, output)
    model = load_topic_model(spark, output)
    assert (model.num_topics, model.alpha, model.beta) == (8, 0.1, 0.01)
    assert rows_of(model.counts) == rows_of(counts, "topic", "term_no", "n")
    inferred = infer_topics(
        inputs.load_id_corpus(spark, data_dir), model, "line_id"
    ).collect()
    assert {len(row.mean_counts) for row in inferred} == {8}
    assert all(sum(row.mean_counts) == pytest.approx(row.n_known) for row in inferred)
