"""Tests that the files a query writes to ``output`` are consistent with the rows it returns."""

import pytest

from lexmill.operators.topics.states import explode_assignments
from lexmill.queries import (
    cleaning,
    language,
    ngrams,
    streams,
    topic_models,
    topic_training,
    words,
)
from lexmill.sources.models import load_topic_model
from lexmill.sources.profiles import read_language_profiles
from lexmill.sources.tables import load_table
from tests.frames import rows_of, read_text_lines

COUNT_COLUMNS = "topic", "term_no", "n"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    "query, part, layout",
    [
        (cleaning.dedupe_clean_records, "", "{line}"),
        (ngrams.index_row_labels, "", "({row_id},{label})"),
        (language.prepare_french_corpus, "text", "{text}\t{label}"),
        (words.encode_id_corpus, "corpus", "{doc_id}\t{terms}"),
    ],
)
def test_saved_lines_match_result(spark, data_dir, output, query, part, layout):
    rows = query(spark, data_dir, output).collect()
    assert sorted(read_text_lines(f"{output}/{part}")) == sorted(
        layout.format_map(row) for row in rows
    )


@pytest.mark.parametrize("query", [ngrams.ngram_vocabulary, words.word_vocabulary])
def test_saved_vocabulary_matches_result(spark, data_dir, output, query):
    rows = rows_of(query(spark, data_dir, output), "term_id", "term", "df")
    assert read_text_lines(output) == [
        f"{term}\t{doc_freq}" for _, term, doc_freq in rows
    ]


@pytest.mark.parametrize(
    "query", [language.train_language_profiles, language.update_language_profiles]
)
def test_saved_profiles_match_result(spark, data_dir, output, query):
    expected = rows_of(query(spark, data_dir, output), "lang", "gram", "freq")
    profiles = read_language_profiles(spark, output).collect()
    assert (
        sorted((row.name, *entry) for row in profiles for entry in row.freq.items())
        == expected
    )


@pytest.mark.parametrize(
    "query", [topic_models.count_topics, topic_models.merge_topic_counts]
)
def test_saved_model_matches_result(spark, data_dir, output, query):
    expected = rows_of(query(spark, data_dir, output), *COUNT_COLUMNS)
    assert rows_of(load_topic_model(spark, output).counts, *COUNT_COLUMNS) == expected


def test_saved_retrained_model_matches_result(spark, data_dir, output):
    expected = rows_of(
        topic_training.retrain_topics(spark, data_dir, output), *COUNT_COLUMNS
    )
    assert (
        rows_of(load_topic_model(spark, f"{output}/model").counts, *COUNT_COLUMNS)
        == expected
    )


def test_backfill_does_not_overwrite_existing_output(spark, data_dir, output):
    rows = rows_of(streams.stream_clean_records(spark, data_dir, output))
    with pytest.raises(FileExistsError):
        streams.stream_clean_records(spark, data_dir, output)
    assert rows_of(spark.read.parquet(output)) == rows


def test_choose_topic_count_saves_best_model(spark, data_dir, output):
    best_row = (
        topic_training.choose_topic_count(spark, data_dir, output)
        .filter("best")
        .first()
    )
    assert load_topic_model(spark, output).num_topics == best_row[0]


def test_saved_sampling_state_matches_result(spark, data_dir, output):
    tokens = topic_training.advance_topic_sampling(spark, data_dir, output).drop(
        "old_topic"
    )
    assert rows_of(
        explode_assignments(spark.read.parquet(output), "doc_id")
    ) == rows_of(tokens)


def test_quarantined_record_counts_match_audit_report(spark, data_dir, output):
    report = cleaning.audit_rejected_records(spark, data_dir, output).filter(
        "outcome != 'kept'"
    )
    quarantined = spark.read.parquet(output).groupBy("employer_id", "outcome").count()
    assert rows_of(quarantined) == rows_of(report, "employer_id", "outcome", "records")


def test_every_replacement_line_is_parsed_or_quarantined(spark, odd_data_dir, output):
    rules = words.load_replacements(spark, odd_data_dir, output).collect()
    line_count = load_table(spark, odd_data_dir, "replacement_lines").count()
    assert (
        sum(rule.entries for rule in rules) + spark.read.parquet(output).count()
        == line_count
    )


def test_every_tagged_line_is_parsed_or_quarantined(spark, odd_data_dir, output):
    parsed = words.read_tagged_text(spark, odd_data_dir, f"{output}/read").select(
        "line_id"
    )
    rejected = spark.read.parquet(f"{output}/read").select("line_id")
    lines = load_table(spark, odd_data_dir, "tagged_lines")
    assert rows_of(parsed.union(rejected)) == rows_of(lines, "line_id")
    assert lines.filter("raw_text IS NULL").count() > 0
    topic_training.model_topics_from_text(spark, odd_data_dir, f"{output}/job")
    assert spark.read.parquet(f"{output}/job/rejected").count() == rejected.count()


def test_every_id_line_is_used_for_training_or_quarantined(spark, data_dir, output):
    lines = load_table(spark, data_dir, "id_lines").union(spark.sql("SELECT -1L, NULL"))
    lines.write.parquet(f"{output}/id_lines.parquet")
    expected = rows_of(
        topic_training.model_topics(spark, output, f"{output}/job"), *COUNT_COLUMNS
    )
    assert (
        rows_of(load_topic_model(spark, f"{output}/job/model").counts, *COUNT_COLUMNS)
        == expected
    )
    paths = (f"{output}/job/model/assignments", f"{output}/job/rejected")
    assert sum(spark.read.parquet(path).count() for path in paths) == lines.count()
