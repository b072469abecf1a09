"""Test topic models on small corpora with known results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array

from lexmill.jobs import model_store
from lexmill.jobs.model_store import ModelStore
from lexmill.operators.topics import evaluation, sampling, sweeps
from lexmill.operators.topics.counts import average_topic_counts, count_topics
from lexmill.operators.topics.model import (
    TopicModel,
    counts_from_ml_vectors,
    counts_from_vectors,
    to_ml_vectors,
    topic_term_probs,
    topic_vectors,
)
from lexmill.operators.topics.states import (
    document_topic_probs,
    count_documents_by_status,
    token_topic_weights,
)
from lexmill.operators.topics.training import (
    Training,
    TrainingSettings,
    start_training,
    train_lda,
)
from lexmill.sources.models import (
    load_topic_model,
    save_topic_model,
    save_topic_vectors,
)
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.versions import VersionedFolder
from tests import brute_force as plain
from tests.frames import make_df, rows_of

SHORT_TRAINING_SETTINGS = TrainingSettings(3, sweeps=3, burn_in=1)


@pytest.fixture(scope="module")
def states(spark):
    rows = [(0, [0, 0, 1], [0, 0, 0]), (1, [2, 3, 3], [1, 1, 1]), (2, [0, 2], [0, 1])]
    return make_df(spark, rows, SCHEMAS["topic_states"])


@pytest.fixture(scope="module")
def model(states):
    return TopicModel.from_counts(count_topics(states), 2)


@pytest.fixture(scope="module")
def planted(spark):
    """Build a corpus of three ten-term topics, plus empty, null and very large ID documents."""
    rng = np.random.default_rng(0)
    rows = [(i, (i % 3 * 10 + rng.integers(10, size=30)).tolist()) for i in range(90)]
    rows += [(90, []), (91, None), (2**62, [5])]
    return make_df(spark, rows, "doc_id long, terms array<int>")


@pytest.fixture(scope="module")
def briefly_trained(planted):
    return train_lda(planted, SHORT_TRAINING_SETTINGS)


def test_probabilities_of_a_known_state(states, model):
    phi = [
        row[2] for row in rows_of(topic_term_probs(model), "topic", "term_no", "phi")
    ]
    assert phi == pytest.approx(
        np.array([3.01, 1.01, 0.01, 0.01, 0.01, 0.01, 2.01, 2.01]) / 4.04
    )
    theta = [
        row[2]
        for row in rows_of(document_topic_probs(states, 2), "doc_id", "topic", "theta")
    ]
    assert theta == pytest.approx([0.96875, 0.03125, 0.03125, 0.96875, 0.5, 0.5])


def test_weights_and_perplexity_of_a_known_state(states, model, either_join):
    first_token_df = token_topic_weights(states, model).filter("doc_id = 2 AND pos = 0")
    weights = rows_of(first_token_df, "topic", "train_weight", "infer_weight")
    expected = [(0, 0.066118, 0.819554), (1, 0.002723, 0.002723)]
    np.testing.assert_allclose(weights, expected, atol=1e-6)
    metrics = tuple(evaluation.perplexity(states, model).first())
    assert metrics == pytest.approx((3, 8, 2.290208, 1.619421))


def test_counts_invalid_states_separately(spark):
    rows = [
        (0, [], []),
        (1, [1], None),
        (2, [1], [-1]),
        (3, [1, 2], [0]),
        (4, None, None),
    ]
    assert rows_of(
        count_documents_by_status(make_df(spark, rows, SCHEMAS["topic_states"]), 2)
    ) == [(1, 1, 3)]


@pytest.mark.parametrize("sweeps, burn_in", [(5, 5), (5, 0), (0, -1)])
def test_rejects_invalid_sweeps_and_burn_in(states, model, sweeps, burn_in):
    for call in (
        lambda: TrainingSettings(2, sweeps, burn_in),
        lambda: sampling.infer_topics(states, model, "doc_id", sweeps, burn_in),
        lambda: average_topic_counts(model.counts, states, sweeps, burn_in),
    ):
        with pytest.raises(ValueError, match="sweeps > burn-in > 0"):
            call()


def test_training_recovers_synthetic_topics(planted):
    trained = train_lda(planted, TrainingSettings(3, sweeps=30, burn_in=20))
    confusion_matrix = (
        plain.build_count_matrix(rows_of(trained.model.counts), 3)
        .reshape(3, 10, 3)
        .sum(axis=1)
    )
    assert sorted(confusion_matrix.argmax(axis=1)) == [0, 1, 2]
    assert confusion_matrix.max(axis=1).sum() > 0.98 * confusion_matrix.sum()


@pytest.mark.parametrize(
    "limit", [0, 2_000], ids=["joined counts", "aggregated tallies"]
)
def test_training_is_independent_of_broadcast_limit_and_partitioning(
    planted, briefly_trained, limit_broadcast, limit
):
    limit_broadcast(limit)
    trained = train_lda(planted.repartition(5), SHORT_TRAINING_SETTINGS)
    assert rows_of(trained.model.counts) == rows_of(briefly_trained.model.counts)
    assert rows_of(trained.states) == rows_of(briefly_trained.states)


def test_training_recovers_from_cache_eviction(spark, planted, briefly_trained):
    training = start_training(planted, SHORT_TRAINING_SETTINGS).advance(2)
    spark.catalog.clearCache()
    assert rows_of(training.finish().model.counts) == rows_of(
        briefly_trained.model.counts
    )


def test_model_averages_counts_after_burn_in(planted, briefly_trained):
    training = start_training(planted, SHORT_TRAINING_SETTINGS)
    counts = [rows_of(count_topics(training.advance(sweep).states)) for sweep in (2, 3)]
    count_matrices = [plain.build_count_matrix(cells, 3) for cells in counts]
    mean_counts = plain.build_count_matrix(rows_of(briefly_trained.model.counts), 3)
    np.testing.assert_array_equal(mean_counts, np.mean(count_matrices, axis=0))


def test_training_caches_few_blocks_and_matches_row_based_sweep(planted):
    documents_df = planted.selectExpr("*", "nullif(string(doc_id), '3') AS name")
    training = start_training(documents_df, SHORT_TRAINING_SETTINGS)
    initial_df = training.states
    expected_df = sweeps.gibbs_sweep(
        initial_df, TopicModel.from_counts(count_topics(initial_df), 3)
    )
    assert rows_of(training.advance(1).states) == rows_of(expected_df)
    assert training.states.dtypes == expected_df.dtypes
    assert training._cached.count() <= 6
    training.release()


def test_partition_count_aligns_with_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    documents_df = spark.range(
        0, 1_000 * (parallelism + 1), numPartitions=parallelism + 1
    )
    corpus_df = documents_df.selectExpr("id AS doc_id", "sequence(1, 100) AS terms")
    assert (
        start_training(corpus_df, SHORT_TRAINING_SETTINGS).states.rdd.getNumPartitions()
        == parallelism
    )


def test_handles_large_sparse_term_ids(spark):
    corpus_df = make_df(spark, [(0, [999_999_999, 0])], "doc_id long, terms array<int>")
    trained = train_lda(corpus_df, SHORT_TRAINING_SETTINGS).model
    assert (trained.num_terms, trained.totals.sum()) == (10**9, 2)
    assert sampling.infer_topics(corpus_df, trained).first().n_known == 2


def test_empty_initial_model_gives_uniform_initialization(
    spark, planted, briefly_trained
):
    empty_model = TopicModel.from_counts(make_df(spark, [], SCHEMAS["saved_model"]), 3)
    trained = train_lda(planted, SHORT_TRAINING_SETTINGS, initial=empty_model)
    assert rows_of(trained.states) == rows_of(briefly_trained.states)


def test_resume_ignores_partial_checkpoints_and_rejects_changed_settings(
    spark, planted, tmp_path
):
    settings = TrainingSettings(3, sweeps=7, burn_in=3)
    checkpoint_dir = str(tmp_path)
    uninterrupted = train_lda(planted, settings, progress=checkpoint_dir)
    spark.range(1).write.parquet(f"{checkpoint_dir}/v00000002/states")
    with pytest.raises(ValueError, match="other settings"):
        Training.resume(spark, checkpoint_dir, replace(settings, seed=1))
    resumed = Training.resume(spark, checkpoint_dir, settings)
    assert resumed.sweeps_done == 5
    assert rows_of(resumed.finish().model.counts) == rows_of(uninterrupted.model.counts)


def test_resumed_warm_start_preserves_vocabulary_size(spark, states, model, tmp_path):
    settings = TrainingSettings(2, sweeps=6)
    large_vocab_model = replace(model, num_terms=50)
    uninterrupted = train_lda(
        states, settings, initial=large_vocab_model, progress=str(tmp_path)
    ).model
    resumed = Training.resume(spark, str(tmp_path), settings).finish().model
    assert resumed.num_terms == 50 and rows_of(resumed.counts) == rows_of(
        uninterrupted.counts
    )


@pytest.mark.parametrize(
    "sample",
    [sampling.infer_topics, sampling.warm_start_topics, sampling.resample_documents],
)
def test_fixed_model_sampling_matches_with_and_without_broadcast(
    briefly_trained, limit_broadcast, sample
):
    expected = rows_of(sample(briefly_trained.states, replace(briefly_trained.model)))
    limit_broadcast(0)
    assert (
        rows_of(sample(briefly_trained.states, replace(briefly_trained.model)))
        == expected
    )


def test_drops_unknown_and_null_tokens_and_preserves_positions(spark, model):
    rows = [
        (0, [9, 0, None, 3], [0, 0, 1, 1]),
        (1, [1, 2], [0]),
        (2, None, None),
        (3, [9], [0]),
    ]
    documents_df = make_df(spark, rows, SCHEMAS["topic_states"])
    expected = [(0, [1, 3], [0, 3]), (1, [0, 1], [1, 2]), (2, [], []), (3, [], [])]
    resampled_df = sampling.resample_documents(documents_df, model)
    for result_df in (resampled_df, sampling.warm_start_topics(documents_df, model)):
        assert rows_of(result_df, "doc_id", "positions", "terms") == expected
        assert result_df.filter("size(topics) = size(terms)").count() == 4
    assert rows_of(resampled_df.filter("had_state"), "doc_id") == [(0,), (3,)]


def test_inferred_counts_sum_to_known_token_count(spark, model):
    corpus_df = make_df(
        spark, [(0, [2, 3] * 10 + [9]), (1, [9])], "doc_id long, terms array<int>"
    )
    single_topic_doc, oov_doc = (
        sampling.infer_topics(corpus_df, model).orderBy("doc_id").collect()
    )
    assert (
        sum(single_topic_doc.mean_counts) == pytest.approx(20)
        and single_topic_doc.mean_counts[1] > 19
    )
    assert (oov_doc.n_known, oov_doc.n_unknown, oov_doc.mean_counts) == (0, 1, [0, 0])


@pytest.mark.parametrize("save", [save_topic_model, save_topic_vectors])
def test_saved_models_round_trip_and_cannot_be_overwritten(
    spark, states, tmp_path, save
):
    model = TopicModel.from_counts(count_topics(states), 3, 7, alpha=0.5, beta=0.25)
    save(model, str(tmp_path / "model"))
    loaded = load_topic_model(spark, str(tmp_path / "model"))
    assert rows_of(loaded.counts) == rows_of(model.counts)
    assert list(loaded.totals) == [4, 4, 0]
    assert (loaded.num_terms, loaded.alpha, loaded.beta) == (7, 0.5, 0.25)
    with pytest.raises(FileExistsError):
        save(model, str(tmp_path / "model"))


def test_long_topic_vectors_are_split_into_rows(model):
    vectors_df = topic_vectors(model, span=1)
    assert vectors_df.filter("size(indices) > 1").isEmpty()
    assert rows_of(counts_from_vectors(vectors_df)) == rows_of(model.counts)


def test_applies_inserts_updates_and_deletes_exactly_once(spark, tmp_path):
    def make_updates(*rows):
        return make_df(spark, rows, SCHEMAS["model_updates"])

    store = ModelStore(spark, str(tmp_path))
    store.initialize(make_df(spark, [(0, 0, 1.0), (0, 1, 0.1)], SCHEMAS["saved_model"]))
    delete_row = (1, 1, 0, 0, -1)
    incomplete_row = (5, None, 0, 1, 9)
    assert store.apply(
        make_updates(delete_row, delete_row, (3, 1, 0, 1, 1), incomplete_row)
    )
    assert store.apply(
        make_updates(delete_row, incomplete_row, (2, 2, 0, 1, -1), (4, 2, 1, 7, -1))
    )
    assert not store.apply(make_updates(delete_row)) and not store.apply(make_updates())
    assert rows_of(ModelStore(spark, str(tmp_path)).counts()) == [
        (0, 1, 0.1),
        (1, 7, -1.0),
    ]
    assert rows_of(store.quarantined()) == [incomplete_row]


def test_model_round_trips_through_mllib_vectors(model):
    sparse_df = to_ml_vectors(model)
    dense_df = sparse_df.withColumn(
        "features", array_to_vector(vector_to_array("features"))
    )
    assert [list(row.features) for row in sorted(sparse_df.collect())] == [
        [3, 1, 0, 0],
        [0, 0, 2, 2],
    ]
    for vectors_df in (sparse_df, dense_df):
        assert rows_of(counts_from_ml_vectors(vectors_df)) == rows_of(model.counts)


def test_every_sweep_unpersists_its_broadcast(states, monkeypatch):
    unpersisted = []
    monkeypatch.setattr(
        Broadcast, "unpersist", lambda broadcast: unpersisted.append(broadcast)
    )
    train_lda(states, SHORT_TRAINING_SETTINGS)
    assert len(set(unpersisted)) == SHORT_TRAINING_SETTINGS.sweeps


def test_deduplicates_updates_after_log_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_PARTS", 2)
    store = ModelStore(spark, str(tmp_path))
    store.initialize(make_df(spark, [(0, 0, 0.5)], SCHEMAS["saved_model"]))
    updates = [(1, 1, 0, 0, 1), (9, 1, 0, None, 1), (5, 1, 0, 0, 1)]
    applied = [
        store.apply(make_df(spark, [row], SCHEMAS["model_updates"]))
        for row in updates + updates[:2]
    ]
    assert applied == [True, True, True, False, False]
    assert rows_of(store.counts()) == [(0, 0, 2.5)] and rows_of(
        store.quarantined()
    ) == [updates[1]]
    assert VersionedFolder(spark, str(tmp_path)).facts()["earlier"] == []
