"""Tests for exactly-once output when a stream crashes between writing and committing a batch."""

from datetime import date, datetime

import pytest

from lexmill.jobs.model_store import ModelStore
from lexmill.jobs.vocabulary_store import FrequencyStore
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.training import TrainingSettings
from lexmill.sources.models import load_topic_model
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.versions import VersionedFolder
from lexmill.streaming import adverts, text, topics
from lexmill.streaming.arrivals import StreamRun, read_appended, read_parquet_stream
from tests.frames import make_df, make_profiles_df, rows_of

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)
JUNE = datetime(2024, 6, 1)
# Synthetic adverts. The second batch has a duplicate, a repost of its text and a late record.
ADVERT_BATCHES = [
    [
        (1, 1, MONDAY, TUESDAY, "Poste\tdescription"),
        (2, 1, MONDAY, MONDAY, "Poste\tsalaire"),
    ],
    [
        (1, 1, MONDAY, TUESDAY, "Poste\tdescription"),
        (3, 1, MONDAY, JUNE, "POSTE\tdescription"),
        (4, None, None, JUNE, "Autre\tdescription"),
    ],
]
ID_LINE_BATCHES = [[(0, "1\t0;0;1"), (1, "broken")], [(2, "1\t2;3;7")]]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def model(spark):
    counts = [(0, 0, 50.0), (0, 1, 50.0), (1, 2, 50.0), (1, 3, 50.0)]
    return TopicModel.from_counts(make_df(spark, counts, SCHEMAS["saved_model"]), 2)


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a runner that streams two batches, restarting between them to replay the first."""

    def run(table, batches, start_query):
        input_dir = str(tmp_path / "arrivals")
        checkpoint_dir = tmp_path / "checkpoint"
        for batch_index, rows in enumerate(batches):
            make_df(spark, rows, SCHEMAS[table]).write.mode("append").parquet(input_dir)
            stream = read_parquet_stream(spark, input_dir, SCHEMAS[table])
            start_query(stream, StreamRun(str(checkpoint_dir))).awaitTermination()
            if batch_index == 0:
                for commit_file in ("0", ".0.crc"):
                    (checkpoint_dir / "commits" / commit_file).unlink()

    return run


def test_cleaning(spark, run_with_crash, output):
    run_with_crash(
        "advert_records",
        ADVERT_BATCHES,
        lambda s, run: adverts.clean_stream(s, output, run),
    )
    cleaned = read_appended(spark, output, adverts.CLEANED_SCHEMA)
    assert rows_of(cleaned, "record_id") == [(1,), (1,), (3,), (4,)]


def test_deduplication(spark, run_with_crash, output):
    run_with_crash(
        "advert_records",
        ADVERT_BATCHES,
        lambda s, run: adverts.dedupe_stream(s, output, run),
    )
    lines = read_appended(spark, output, adverts.DISTINCT_SCHEMA)
    assert rows_of(lines, "line") == [("autre\tdescription",), ("poste\tdescription",)]


def test_daily_counts(spark, run_with_crash, output):
    run_with_crash(
        "advert_records",
        ADVERT_BATCHES,
        lambda s, run: adverts.daily_counts_stream(s, output, run),
    )
    expected = [(None, "description", 1, 0), (date(2024, 1, 1), "description", 2, 1)]
    assert rows_of(adverts.read_daily_counts(spark, output)) == expected


def test_language_routing(spark, run_with_crash, output):
    batches = [[(0, "le"), (1, "12"), (2, "the")], [(3, "le"), (4, None)]]
    profiles = make_profiles_df(spark)
    run_with_crash(
        "labeled_lines",
        batches,
        lambda s, run: text.language_stream(s, profiles, output, run),
    )
    for subdir, expected_ids in {"fr": [(0,), (3,)], "undetected": [(1,)]}.items():
        routed = read_appended(spark, f"{output}/{subdir}", text.TAGGED_SCHEMA)
        assert rows_of(routed, "line_id") == expected_ids


def test_document_frequencies(spark, run_with_crash, output):
    store = FrequencyStore(spark, output)
    batches = [[(0, "web web\tx"), (1, "web")], [(2, "web sql\tx")]]
    run_with_crash(
        "labeled_lines", batches, lambda s, run: text.frequency_stream(s, store, run)
    )
    assert (rows_of(store.frequencies()), store.documents()) == (
        [("sql", 1), ("web", 2)],
        2,
    )


def test_inference(spark, run_with_crash, output, model):
    run_with_crash(
        "id_lines",
        ID_LINE_BATCHES,
        lambda s, run: topics.inference_stream(s, model, output, run),
    )
    inferred = read_appended(spark, f"{output}/topics", topics.INFERRED_SCHEMA)
    assert rows_of(inferred, "line_id", "n_known") == [(0, 3), (0, 3), (2, 2), (2, 2)]
    assert rows_of(read_appended(spark, f"{output}/rejected", "raw_text string")) == [
        ("broken",)
    ]


def test_model_updates(spark, run_with_crash, output):
    store = ModelStore(spark, output)
    store.initialize(make_df(spark, [(0, 0, 0.5)], SCHEMAS["saved_model"]))
    batches = [[(1, 1, 0, 0, 1)], [(1, 1, 0, 0, 1), (2, 1, 0, 0, 2)]]
    run_with_crash(
        "model_updates", batches, lambda s, run: topics.update_stream(s, store, run)
    )
    assert rows_of(store.counts()) == [(0, 0, 3.5)]


def test_retraining(spark, run_with_crash, output, model):
    def start_query(stream, run):
        settings = TrainingSettings.following(model, sweeps=2, burn_in=1)
        return topics.retraining_stream(stream, model, settings, output, run)

    run_with_crash("id_lines", ID_LINE_BATCHES, start_query)
    history = VersionedFolder(spark, output).history()
    models = [load_topic_model(spark, f"{version.path}/model") for version in history]
    first_total = 200 * 0.5 ** (3 / 200) + 3
    assert [retrained.num_terms for retrained in models] == [4, 8]
    for retrained, total in zip(
        models, [first_total, first_total * 0.5 ** (3 / first_total) + 3]
    ):
        count_sum = sum(row.n for row in retrained.counts.collect())
        assert [retrained.totals.sum(), count_sum] == pytest.approx([total, total])
