"""Tests for language detection, language profiles and the jobs that use them."""

import math

import pytest

from lexmill.jobs import preparation
from lexmill.operators.language import (
    UNDETECTED,
    LanguageDetector,
    cross_validate,
    language_margins,
)
from lexmill.operators.profiles import pack_profiles, train_profiles, update_profiles
from lexmill.queries import language
from lexmill.sources.profiles import read_language_profiles, write_language_profiles
from tests.frames import (
    PROFILE_LINES,
    make_df,
    make_lines_df,
    make_profiles_df,
    rows_of,
    read_text_lines,
)

SAMPLES_SCHEMA = "sample_id long, lang string, raw_text string"


def compute_log_score(*probabilities):
    return sum(math.log1p(p / 0.00005) for p in probabilities)


def test_tags_lines_with_most_likely_language(spark, either_join):
    detector = LanguageDetector.from_profiles(make_profiles_df(spark))
    lines_df = make_lines_df(
        spark, ["le", "THE", "12\\tle,le the", "1234", "", "漢字", None]
    )
    tags = [
        tag
        for _, tag in rows_of(
            preparation.tag_lines(lines_df, detector), "line_id", "tag"
        )
    ]
    assert tags == ["fr", "en", "fr", UNDETECTED, UNDETECTED, UNDETECTED]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_profiles_df = make_profiles_df(
        spark, [PROFILE_LINES[0], PROFILE_LINES[0].replace("fr", "be", 1)]
    )
    detector = LanguageDetector.from_profiles(tied_profiles_df)
    margins_df = language_margins(make_lines_df(spark, ["le"]), detector, "raw_text")
    assert rows_of(margins_df, "lang", "runner_up", "doubtful") == [("be", "fr", True)]


def test_single_profile_has_no_runner_up(spark):
    detector = LanguageDetector.from_profiles(
        make_profiles_df(spark, PROFILE_LINES[:1])
    )
    score = pytest.approx(compute_log_score(0.6, 0.4, 1.0))
    margins_df = language_margins(
        make_lines_df(spark, ["le", "x"]), detector, "raw_text"
    )
    assert rows_of(margins_df) == [(0, "fr", score, None, None, 7, False)]


def test_long_text_without_spaces_is_scored_in_full(spark):
    lines_df = make_lines_df(spark, ["th" * 50_000 + "le" * 60_000])
    detector = LanguageDetector.from_profiles(make_profiles_df(spark))
    margins_df = language_margins(lines_df, detector, "raw_text")
    en_score = 50_000 * compute_log_score(0.4, 0.4, 1.0) + 60_000 * compute_log_score(
        0.2
    )
    fr_score = 60_000 * compute_log_score(0.6, 0.4, 1.0)
    assert tuple(margins_df.first()) == pytest.approx(
        (0, "en", en_score, "fr", fr_score, 660_001, False)
    )


def test_profile_training_pads_words_with_spaces(spark):
    samples_df = make_df(spark, [(0, "xx", "A1a"), (1, None, "b")], SAMPLES_SCHEMA)
    profiles_df = pack_profiles(train_profiles(samples_df))
    assert tuple(profiles_df.first()) == (
        "xx",
        {"a": 2, " a": 2, "a ": 2, " a ": 2},
        [2, 4, 2],
    )


def test_profile_update_preserves_totals_of_unlisted_ngrams(spark, tmp_path):
    merged_df = update_profiles(
        make_profiles_df(spark), make_df(spark, [(0, "en", "e")], SAMPLES_SCHEMA)
    )
    write_language_profiles(pack_profiles(merged_df), str(tmp_path / "new"))
    profiles_df = read_language_profiles(spark, str(tmp_path / "new"))
    profiles_by_lang = {row.name: row for row in profiles_df.collect()}
    assert (
        profiles_by_lang["fr"] == make_profiles_df(spark).filter("name = 'fr'").first()
    )
    assert (profiles_by_lang["en"].freq["e"], profiles_by_lang["en"].n_words) == (
        3,
        [11, 6, 2],
    )


def test_cross_validation_excludes_test_fold_from_training(spark):
    samples_df = make_df(
        spark, [(0, "a", "aa"), (1, "a", "aa"), (-1, "b", "bb")], SAMPLES_SCHEMA
    )
    expected = [(0, "a", "a", 1), (1, "a", "a", 1), (4, "b", UNDETECTED, 1)]
    assert rows_of(cross_validate(samples_df)) == expected


def test_rerun_overwrites_language_partitions(spark, tmp_path):
    def run_split(*texts):
        preparation.split_languages(
            make_lines_df(spark, texts), make_profiles_df(spark), str(tmp_path)
        )
        return {
            partition.name: read_text_lines(partition)
            for partition in tmp_path.glob("languages/tag=*")
        }

    expected = {"tag=fr": ["fr\tle"], "tag=en": ["en\tthe"]}
    assert run_split("le", "the") == expected and run_split("le", "the") == expected
    assert len(list(tmp_path.rglob("part-*"))) == 2
    assert run_split("le", "1") == {
        "tag=fr": ["fr\tle"],
        f"tag={UNDETECTED}": [f"{UNDETECTED}\t1"],
    }
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_split_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "languages").mkdir()
    with pytest.raises(FileExistsError):
        preparation.split_languages(
            make_lines_df(spark, ["le"]), make_profiles_df(spark), str(tmp_path)
        )


def test_lines_are_grouped_by_tag_in_input_order(spark, data_dir):
    rows = [
        (row.tag, row.line_id)
        for row in language.group_by_language(spark, data_dir).collect()
    ]
    assert rows == sorted(rows) and len({tag for tag, _ in rows}) > 2


def test_prepare_corpus_keeps_duplicates_and_separates_undetected_records(
    spark, tmp_path
):
    z_only_profile_df = make_profiles_df(
        spark, ['{"name":"fr","freq":{"z":1},"n_words":[1,1,1]}']
    )
    rows = [
        (1, "Zoo\tLyon\tdescription"),
        (1, "Zoo\tLyon\tdescription"),
        (2, "a\tdescription"),
    ]
    records_df = make_df(spark, rows, "record_id long, raw_text string")
    preparation.prepare_corpus(records_df, z_only_profile_df, str(tmp_path / "out"))
    assert read_text_lines(tmp_path / "out/text") == ["zoo\tdescription"] * 2
    assert read_text_lines(tmp_path / "out/undetected") == ["a\tdescription"]
