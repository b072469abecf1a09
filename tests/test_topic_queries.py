"""Test topic sampling queries for exact counts and for quality against Python reference samplers."""

import math
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest

from lexmill.operators.topics import evaluation
from lexmill.operators.topics.training import TrainingSettings
from lexmill.queries import inputs, shared_sql, streams, topic_documents, topic_training
from lexmill.queries.language import FRENCH_SECTIONS_SQL
from lexmill.sources.models import load_topic_model
from lexmill.sources.tables import SCHEMAS, load_table
from lexmill.sources.versions import VersionedFolder
from lexmill.streaming.arrivals import StreamRun, read_parquet_stream
from lexmill.streaming.topics import retraining_stream
from tests import brute_force as plain


@pytest.fixture(scope="module")
def documents(data_dir):
    return plain.load_id_documents(data_dir)


@pytest.fixture(scope="module")
def saved(data_dir):
    return plain.load_saved_counts(data_dir)


@pytest.fixture(scope="module")
def known(documents, saved):
    return {
        line_id: [w for w in terms if w < len(saved)]
        for line_id, terms in documents.items()
    }


@pytest.fixture(scope="module")
def inferred_perplexity(known, saved):
    """Return the reference inference perplexity, averaged over enough runs to be stable."""
    phi = plain.compute_phi(saved)
    rng = np.random.default_rng(0)
    perplexities = []
    for _ in range(math.ceil(400 / len(known))):
        doc_topic_counts = []
        for terms in known.values():
            history = [rng.integers(10, size=len(terms))]
            for _ in range(9):
                draws = rng.random(len(terms))
                history.append(
                    plain.run_inference_sweep(terms, history[-1], draws, phi)
                )
            doc_topic_counts.append(count_topic_assignments(chain(*history[5:])) / 5)
        perplexities.append(plain.perplexity(known.values(), doc_topic_counts, phi))
    return np.mean(perplexities)


@pytest.fixture(scope="module")
def french_words(data_dir):
    """Return a ``(record_id, words)`` pair for each French section."""
    sql = (
        f"WITH {shared_sql.REPLACEMENTS_CTE} SELECT term, replacement FROM replacements"
    )
    replacements = dict(plain.table(sql, data_dir))
    stopwords = {word for _, word in plain.table("FROM stopword_lines", data_dir)}
    sections = []
    for record_id, text, _ in plain.table(FRENCH_SECTIONS_SQL, data_dir):
        words = [
            replacements.get(word, word) for word in text.split(" ") if len(word) > 1
        ]
        sections.append((record_id, [word for word in words if word not in stopwords]))
    return sections


def count_topic_assignments(topics):
    return np.bincount(np.fromiter(topics, int), minlength=10)


def assert_counts_match_corpus(cells, texts, averaged_sweeps):
    assert len({cell[:2] for cell in cells}) == len(cells)
    totals = defaultdict(float)
    for topic, term, n in cells:
        assert 0 <= topic < 10 and n > 0
        assert n * averaged_sweeps == pytest.approx(round(n * averaged_sweeps))
        totals[term] += n
    assert totals == pytest.approx(dict(Counter(chain(*texts))))


def compute_perplexity_ratio(cells, texts):
    """Return the ratio of topic model perplexity to unigram baseline perplexity on the texts."""
    term_ids = {term: i for i, term in enumerate(set(chain(*texts)))}
    counts = plain.build_count_matrix(
        [(topic, term_ids[term], n) for topic, term, n in cells]
    )
    encoded = [[term_ids[term] for term in text] for text in texts if text]
    topic_probs = counts / counts.sum(axis=1, keepdims=True)
    doc_topic_counts = [topic_probs[terms].sum(axis=0) for terms in encoded]
    perplexity = plain.perplexity(
        encoded, doc_topic_counts, plain.compute_phi(counts, 1e-12), alpha=0
    )
    return perplexity / plain.unigram_perplexity([list(chain(*texts))])


def assert_near_expected(counts, expected, num_std_devs):
    assert (np.abs(counts - expected) <= 5 + num_std_devs * np.sqrt(expected)).all()


def count_aligned_topics(counts, previous_counts):
    """Count topics whose nearest previous topic by cosine similarity has the same index."""
    similarities = counts[: len(previous_counts)].T @ (
        previous_counts / np.linalg.norm(previous_counts, axis=0)
    )
    return (similarities.argmax(axis=1) == np.arange(10)).sum()


def test_model_topics(spark, data_dir, documents):
    cells = topic_training.model_topics(spark, data_dir).collect()
    assert_counts_match_corpus(cells, documents.values(), 10)
    assert compute_perplexity_ratio(cells, documents.values()) < 0.7


def test_model_topics_from_text(spark, data_dir):
    texts = plain.load_word_documents(data_dir).values()
    cells = topic_training.model_topics_from_text(spark, data_dir).collect()
    assert_counts_match_corpus(cells, texts, 10)
    assert compute_perplexity_ratio(cells, texts) < 0.7


def test_model_raw_advert_topics(spark, data_dir, french_words):
    texts = [words for _, words in french_words]
    cells = topic_training.model_raw_advert_topics(spark, data_dir).collect()
    assert_counts_match_corpus(cells, texts, 10)
    assert compute_perplexity_ratio(cells, texts) < 0.8


def test_train_lda(spark, data_dir):
    rows = topic_training.train_lda(spark, data_dir).collect()
    by_topic = plain.group_values_by_key(
        (row.topic, row.place, row.phi) for row in rows
    )
    assert sorted(by_topic) == list(range(10))
    assert all(
        len(phis) == 20 and phis == sorted(phis, reverse=True)
        for phis in by_topic.values()
    )
    assert np.mean([row.term_share for row in rows]) > 0.4


def test_train_topic_assignments(spark, data_dir, documents):
    rows = topic_training.train_topic_assignments(spark, data_dir).collect()
    assert plain.group_values_by_key(row[:3] for row in rows) == documents
    topics = plain.group_values_by_key(
        (row.line_id, row.pos, row.topic) for row in rows
    )
    phi = plain.compute_phi(
        plain.build_count_matrix([(row.topic, row.term_no, 1) for row in rows])
    )
    perplexity = plain.perplexity(
        documents.values(),
        [count_topic_assignments(topics[line_id]) for line_id in documents],
        phi,
    )
    assert perplexity < 0.6 * plain.unigram_perplexity(
        [list(chain(*documents.values()))]
    )


def test_initial_topics_are_uniform_and_concentrate_after_one_sweep(
    spark, data_dir, documents
):
    initial = topic_training.init_topics(spark, data_dir).collect()
    resampled = topic_training.gibbs_sweep(spark, data_dir).collect()
    assert plain.group_values_by_key(row[:3] for row in initial) == documents
    assert plain.group_values_by_key(row[:3] for row in resampled) == documents
    assert_near_expected(
        count_topic_assignments(row.topic for row in initial), len(initial) / 10, 5
    )
    assert len({row[::3] for row in resampled}) < 0.9 * len(
        {row[::3] for row in initial}
    )


def test_resume_topic_training(spark, data_dir, documents):
    rows = topic_training.resume_topic_training(spark, data_dir).collect()
    assert all(row.n == row.n_unbroken and row.resumed_after == 10 for row in rows)
    assert_counts_match_corpus([row[:3] for row in rows], documents.values(), 10)


def test_retrain_topics(spark, data_dir, known, saved):
    cells = topic_training.retrain_topics(spark, data_dir).collect()
    assert_counts_match_corpus(cells, known.values(), 5)
    assert (
        count_aligned_topics(plain.build_count_matrix(cells, 10, len(saved)), saved)
        >= 8
    )


def test_stream_retrain_topics(spark, data_dir, documents, saved):
    rows = streams.stream_retrain_topics(spark, data_dir).collect()
    assert {row.version for row in rows} == {0, 1, 2, 3}
    versions = [
        [row[1:] for row in rows if row.version == version] for version in range(4)
    ]
    totals = [sum(n for _, _, n in cells) for cells in versions]
    num_tokens = sum(map(len, documents.values()))
    assert (
        totals == sorted(totals)
        and (1 - math.log(2)) * num_tokens <= totals[3] - totals[0] < num_tokens
    )
    assert {term for _, term, _ in versions[3]} >= set(chain(*documents.values()))
    assert all(
        count_aligned_topics(plain.build_count_matrix(cells), saved) >= 8
        for cells in versions
    )


def test_retraining_handles_single_document_batch_and_restarts(
    spark, data_dir, documents, saved, tmp_path
):
    lines_df = load_table(spark, data_dir, "id_lines")
    median_id = sorted(documents)[len(documents) // 2]
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    initial_model = inputs.saved_model(spark, data_dir)
    settings = TrainingSettings.following(initial_model, sweeps=10)
    for operator in "<=>":
        lines_df.filter(f"line_id {operator} {median_id}").coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, SCHEMAS["id_lines"])
        run = StreamRun(checkpoint_dir)
        retraining_stream(
            stream, initial_model, settings, output_dir, run
        ).awaitTermination()
    history = VersionedFolder(spark, output_dir).history()
    assert len(history) == 3
    for version in history:
        cells = load_topic_model(spark, f"{version.path}/model").counts.collect()
        assert count_aligned_topics(plain.build_count_matrix(cells), saved) >= 8


def test_cluster_text_by_topic(spark, data_dir):
    texts = plain.load_word_documents(data_dir)
    rows = topic_training.cluster_text_by_topic(spark, data_dir).collect()
    lengths = [(line_id, len(words)) for line_id, words in texts.items()]
    assert sorted((row.line_id, row.n_tokens) for row in rows) == sorted(lengths)
    for row in rows:
        count = row.theta * (row.n_tokens + 0.1) - 0.01
        assert (
            count == pytest.approx(round(count)) and round(count) >= row.n_tokens / 10
        )

    def compute_grouped_perplexity(topics):
        groups = defaultdict(list)
        for row, topic in zip(rows, topics):
            groups[topic] += texts[row.line_id]
        return plain.unigram_perplexity(groups.values())

    topics = [row.topic for row in rows]
    rng = np.random.default_rng(0)
    assert compute_grouped_perplexity(topics) < 0.9 * np.mean(
        [compute_grouped_perplexity(rng.permutation(topics)) for _ in range(20)]
    )


def test_weekly_topic_trends(spark, data_dir, french_words):
    rows = topic_training.weekly_topic_trends(spark, data_dir).collect()
    assert sum(row.tokens for row in rows) == sum(map(len, dict(french_words).values()))
    assert all(
        row.week.weekday() == 0 and len(row.top_terms.split(" ")) == 5 for row in rows
    )
    by_week_and_label = plain.group_values_by_key(
        ((row.week, row.label), row.topic, row.share) for row in rows
    )
    for shares in by_week_and_label.values():
        assert len(shares) == 10 and sum(shares) == pytest.approx(1)


def test_topic_training_curve(spark, data_dir, documents):
    curve = sorted(topic_training.topic_training_curve(spark, data_dir).collect())
    tokens = list(chain(*documents.values()))
    baseline = plain.unigram_perplexity([tokens])
    assert [(row.sweep, row.tokens) for row in curve] == [
        (i, len(tokens)) for i in range(31)
    ]
    assert all(row.baseline == pytest.approx(baseline) for row in curve)
    assert curve[0].changed == 0 and 0 < curve[30].changed < curve[1].changed
    assert curve[0].perplexity == pytest.approx(baseline, rel=0.1)
    assert curve[30].perplexity < 0.65 * baseline


def test_choose_topic_count(spark, data_dir, documents):
    rows = sorted(topic_training.choose_topic_count(spark, data_dir).collect())
    train_counts = Counter(
        term for line_id, terms in documents.items() if line_id % 5 for term in terms
    )
    heldout_tokens = [
        term
        for line_id, terms in documents.items()
        if line_id % 5 == 0
        for term in terms
    ]
    smoothed_total = train_counts.total() + 0.01 * (
        max(chain(train_counts, heldout_tokens)) + 1
    )
    baseline = math.exp(
        -np.mean(
            [
                math.log((train_counts[term] + 0.01) / smoothed_total)
                for term in heldout_tokens
            ]
        )
    )
    assert [row[:3] for row in rows] == [
        (k, train_counts.total(), len(heldout_tokens)) for k in (5, 10, 20)
    ]
    assert all(row.baseline == pytest.approx(baseline) for row in rows)
    assert all(0.1 * baseline < row.perplexity < 0.9 * baseline for row in rows)
    assert rows[2].perplexity < rows[0].perplexity
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: row.perplexity)
    ]


def test_advance_topic_sampling_is_close_to_a_sequential_sweep(spark, data_dir):
    rows = topic_training.advance_topic_sampling(spark, data_dir).collect()
    stored = plain.table(
        f"WITH {shared_sql.TOPIC_STATES_CTE} FROM assignments", data_dir
    )
    assert sorted(row[:4] for row in rows) == sorted(stored)
    terms = plain.group_values_by_key(row[:3] for row in stored)
    old_topics = plain.group_values_by_key(
        (doc_id, pos, topic) for doc_id, pos, _, topic in stored
    )
    rng = np.random.default_rng(0)
    counts = plain.build_count_matrix([(k, w, 1) for *_, w, k in stored])
    totals = counts.sum(axis=0)
    sequential_topics = {
        doc_id: plain.run_training_sweep(
            terms[doc_id], topics, rng.random(len(topics)), counts, totals
        )
        for doc_id, topics in old_topics.items()
    }

    def compute_metrics(new_topics):
        cells = [
            (k, w, 1)
            for doc_id in terms
            for w, k in zip(terms[doc_id], new_topics[doc_id])
        ]
        change_rate = np.mean(
            [
                a != b
                for doc_id in terms
                for a, b in zip(old_topics[doc_id], new_topics[doc_id])
            ]
        )
        phi = plain.compute_phi(plain.build_count_matrix(cells))
        return change_rate, plain.perplexity(
            terms.values(),
            [count_topic_assignments(new_topics[doc_id]) for doc_id in terms],
            phi,
        )

    change_rate, perplexity = compute_metrics(
        plain.group_values_by_key((row.doc_id, row.pos, row.topic) for row in rows)
    )
    assert change_rate == pytest.approx(compute_metrics(sequential_topics)[0], abs=0.1)
    assert perplexity == pytest.approx(compute_metrics(sequential_topics)[1], rel=0.15)


def load_saved_documents(data_dir, num_terms):
    """Yield each document's ID, in-vocabulary ``(pos, term)`` pairs and topics (None if invalid)."""
    for doc_id, terms, topics in plain.table(
        "FROM topic_states WHERE terms IS NOT NULL", data_dir
    ):
        is_valid = (
            topics is not None
            and len(topics) == len(terms)
            and set(topics) <= set(range(10))
        )
        tokens = [
            (pos, w) for pos, w in enumerate(terms) if w is not None and w < num_terms
        ]
        yield doc_id, tokens, topics if is_valid else None


def test_warm_start_topics(spark, data_dir, saved):
    rows = topic_documents.warm_start_topics(spark, data_dir).collect()
    phi, topic_probs = plain.compute_phi(saved), {}
    for doc_id, tokens, topics in load_saved_documents(data_dir, len(saved)):
        weights = count_topic_assignments(topics or []) + 0.1
        topic_probs |= {
            (doc_id, pos, term): phi[term] * weights / (phi[term] @ weights)
            for pos, term in tokens
        }
    assert sorted(row[:3] for row in rows) == sorted(topic_probs)
    groups = defaultdict(list)
    for row in rows:
        for group_key in ("all", ("term", row.term_no), ("document", row.doc_id)):
            groups[group_key].append(row)
    for group_rows in groups.values():
        expected = sum(topic_probs[row[:3]] for row in group_rows)
        assert_near_expected(
            count_topic_assignments(row.topic for row in group_rows), expected, 6
        )


def test_resample_documents(spark, data_dir, saved):
    rows = topic_documents.resample_documents(spark, data_dir).collect()
    phi, rng, old_topics, simulated = (
        plain.compute_phi(saved),
        np.random.default_rng(0),
        {},
        [],
    )
    for doc_id, tokens, topics in load_saved_documents(data_dir, len(saved)):
        old_topics |= {
            (doc_id, pos, term, bool(topics)): topics and topics[pos]
            for pos, term in tokens
        }
        if topics and tokens:
            terms = [term for _, term in tokens]
            initial_topics = [topics[pos] for pos, _ in tokens]
            for _ in range(5):
                draws = rng.random(len(terms))
                simulated += zip(
                    initial_topics,
                    plain.run_inference_sweep(terms, initial_topics, draws, phi),
                )
    assert sorted(row[:4] for row in rows) == sorted(old_topics)
    initialized = [row.topic for row in rows if not row.had_state]
    resampled = [(old_topics[row[:4]], row.topic) for row in rows if row.had_state]
    assert_near_expected(count_topic_assignments(initialized), len(initialized) / 10, 5)
    assert_near_expected(
        count_topic_assignments(k for _, k in resampled),
        count_topic_assignments(k for _, k in simulated) / 5,
        5,
    )
    assert_near_expected(
        sum(a != b for a, b in resampled), sum(a != b for a, b in simulated) / 5, 5
    )


def test_batch_and_streaming_inference_match_reference(
    spark, data_dir, known, saved, inferred_perplexity
):
    rows = sorted(topic_documents.infer_topics(spark, data_dir).collect())
    assert sorted(streams.stream_infer_topics(spark, data_dir).collect()) == rows
    expected = [
        (line_id, topic, len(known[line_id]))
        for line_id in sorted(known)
        for topic in range(10)
    ]
    assert [row[:3] for row in rows] == expected
    mean_counts = plain.group_values_by_key(
        (row.line_id, row.topic, row.mean_count) for row in rows
    )
    doc_topic_counts = np.array([mean_counts[line_id] for line_id in known])
    np.testing.assert_allclose(
        doc_topic_counts.sum(axis=1), [len(terms) for terms in known.values()]
    )
    np.testing.assert_allclose(doc_topic_counts * 5, np.rint(doc_topic_counts * 5))
    perplexity = plain.perplexity(
        known.values(), doc_topic_counts, plain.compute_phi(saved)
    )
    assert perplexity == pytest.approx(inferred_perplexity, rel=0.01)


def test_heldout_perplexity(
    spark, data_dir, documents, known, saved, inferred_perplexity
):
    (row,) = topic_documents.heldout_perplexity(spark, data_dir).collect()
    assert row.tokens == sum(map(len, known.values()))
    assert row.tokens + row.unknown_tokens == sum(map(len, documents.values()))
    assert row.perplexity == pytest.approx(inferred_perplexity, rel=0.01)
    uniform_perplexity = plain.perplexity(
        known.values(), np.zeros((len(known), 10)), plain.compute_phi(saved)
    )
    assert row.uniform_perplexity == pytest.approx(uniform_perplexity, rel=1e-9)


def test_resampling_lowers_perplexity_and_covers_all_documents(spark, data_dir, saved):
    (row,) = topic_documents.perplexity(spark, data_dir).collect()
    ((_, _, initial_perplexity, _),) = plain.table(
        topic_documents.PERPLEXITY_SQL, data_dir
    )
    known_count_expr = f"len([term FOR term IN terms IF term < {len(saved)}])"
    counts_sql = f"SELECT count(*), sum({known_count_expr}) FROM topic_states WHERE {known_count_expr} > 0"
    assert [(row.documents, row.tokens)] == plain.table(counts_sql, data_dir)
    assert row.repeat_weighted < row.perplexity < initial_perplexity


@pytest.mark.parametrize("resample", [False, True])
def test_perplexity_infers_topics_for_unsampled_documents(spark, data_dir, resample):
    unsampled_df = load_table(spark, data_dir, "topic_states").filter("topics IS NULL")
    model = inputs.saved_model(spark, data_dir)
    inferred = evaluation.heldout_perplexity(unsampled_df, model).first()
    row = evaluation.perplexity(unsampled_df, model, resample=resample).first()
    assert row.tokens == inferred.tokens > 0
    assert row.perplexity == pytest.approx(inferred.perplexity)


def test_infer_raw_advert_topics(spark, data_dir, french_words, tmp_path):
    rows = topic_training.infer_raw_advert_topics(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(spark.read.parquet(str(tmp_path / "adverts")).collect()) == sorted(
        rows
    )
    vocabulary = set(chain(*plain.load_word_documents(data_dir).values()))
    words = dict(french_words)
    known_words = {
        record_id: [w for w in text if w in vocabulary]
        for record_id, text in words.items()
    }
    labels = {
        record_id: label
        for record_id, _, label in plain.table(FRENCH_SECTIONS_SQL, data_dir)
    }
    assert sorted(row[:5] for row in rows) == [
        (
            record_id,
            topic,
            labels[record_id],
            len(text),
            len(words[record_id]) - len(text),
        )
        for record_id, text in sorted(known_words.items())
        for topic in range(10)
    ]
    mean_counts = plain.group_values_by_key(
        (row.record_id, row.topic, row.mean_count) for row in rows
    )
    assert all(
        sum(mean_counts[record_id]) == pytest.approx(len(text))
        for record_id, text in known_words.items()
    )

    def compute_grouped_perplexity(topics):
        groups = defaultdict(list)
        for topic, text in zip(topics, known_words.values()):
            groups[topic] += text
        return plain.unigram_perplexity(groups.values())

    dominant_topics = [np.argmax(mean_counts[record_id]) for record_id in known_words]
    shuffled_topics = np.random.default_rng(0).permutation(dominant_topics)
    # Small groups overfit even with random assignments, so expect less improvement on small data.
    max_ratio = 0.8 if len(known_words) > 1000 else 1
    assert compute_grouped_perplexity(
        dominant_topics
    ) < max_ratio * compute_grouped_perplexity(shuffled_topics)
