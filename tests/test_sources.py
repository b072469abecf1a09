"""Tests for file readers, file writers and versioned storage."""

import random

import pytest

from lexmill.sources import exports, files, layouts
from lexmill.sources.profiles import ProfileError, parse_language_profiles
from lexmill.sources.text import read_lines, read_records, write_lines
from lexmill.sources.versions import VersionedFolder
from tests.frames import PROFILE_LINES, make_df, make_lines_df, rows_of, read_text_lines


def test_read_records_splits_only_on_full_delimiter(spark, tmp_path):
    (tmp_path / "export").write_bytes(
        b"a\nb@endline\nc@endline\r\nd@@endline\ne@endline"
    )
    records = read_records(spark, str(tmp_path), number_as="n")
    assert rows_of(records) == [(0, "a\nb"), (1, "c@endline\r\nd@"), (2, "e@endline")]


@pytest.mark.parametrize("split_bytes", [4_099, 2**20])
def test_read_records_handles_split_and_buffer_boundaries(spark, tmp_path, split_bytes):
    fragments = ["@", "@end", "@endline", "@endline\r\n", "é\n"]
    choices = random.Random(0).choices
    records = [f"{i}" + "".join(choices(fragments, k=3)) for i in range(30_000)]
    (tmp_path / "export").write_bytes(
        "".join(f"{r}@endline\n" for r in records).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        numbered = read_records(spark, str(tmp_path), number_as="n")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_of(numbered) == list(enumerate(records))


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(900)]
    for name, part in {
        "00007": lines[:10],
        "20000": lines[10:700],
        "100000": lines[700:],
    }.items():
        (tmp_path / f"part-{name}.txt").write_text("\n".join(part))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered = read_lines(spark, str(tmp_path), number_as="n", partitions=3)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_of(numbered) == list(enumerate(lines))
    assert numbered.rdd.getNumPartitions() == 3


def test_leading_byte_order_mark_is_preserved(spark, tmp_path):
    texts = ["\ufeffa", "\ufeffb", ""]
    write_lines(
        make_lines_df(spark, texts).coalesce(1), "raw_text", str(tmp_path / "out")
    )
    lines = read_lines(spark, str(tmp_path / "out"), number_as="n")
    assert rows_of(lines) == list(enumerate(texts))


@pytest.mark.parametrize(
    "write, read, schema, rows, expected",
    [
        (
            exports.write_factors,
            exports.read_factors,
            "id long, features array<float>",
            [(7, [0.5, -(2.0**-14)])],
            ["7;0.5;-6.1035156E-5"],
        ),
        (
            exports.write_matrix,
            exports.read_matrix,
            "row_id long, term_id int, tf long",
            [(2**40, 3, 2)],
            ["((1099511627776,3),2)"],
        ),
        (
            exports.write_labels,
            exports.read_labels,
            "row_id long, label string",
            [(7, "description"), (8, "(a,\u2028b)")],
            ["(7,description)", "(8,(a,\u2028b))"],
        ),
        (
            exports.write_vocabulary,
            exports.read_vocabulary,
            "term_id int, term string, df long",
            [(1, "a\t1", 3), (0, "jav", 2)],
            ["jav\t2", "a\t1\t3"],
        ),
        (
            exports.write_language_split,
            exports.read_language_split,
            "tag string, line string",
            [("en", ""), ("fr", "le\tla\t")],
            ["en\t", "fr\tle\tla\t"],
        ),
    ],
)
def test_export_formats_round_trip(
    spark, tmp_path, write, read, schema, rows, expected
):
    output_dir = str(tmp_path / "out")
    write(make_df(spark, rows, schema), output_dir)
    assert read_text_lines(output_dir) == expected
    assert rows_of(read(spark, output_dir)) == sorted(rows)


def test_invalid_vectors_are_counted_and_skipped(spark, tmp_path):
    vectors = enumerate([[1.0], None, [], [1.0, None], [float("nan")], [float("inf")]])
    df = make_df(spark, vectors, "id long, features array<float>")
    assert exports.export_finite_factors(df, str(tmp_path / "out")) == 5
    assert read_text_lines(tmp_path / "out") == ["0;1.0"]


def test_labeled_text_requires_exactly_two_fields(spark):
    lines = make_lines_df(spark, ["a\tx\t", "no label", "fr\ta\tx", "\tx", None])
    assert rows_of(layouts.parse_labeled_text(lines)) == [(0, "a", "x"), (3, "", "x")]


def test_tagged_lines_are_parsed_or_quarantined(spark, tmp_path):
    lines = make_lines_df(spark, ["fr\ta b\tx", "fr\ta\t\tlyon", "fr\ta\t\t", None])
    assert rows_of(layouts.parse_tagged_text(lines)) == [
        (0, "fr", "a b", "x"),
        (1, "fr", "a", ""),
    ]
    assert (
        exports.quarantine_rows(
            layouts.get_malformed_tagged_lines(lines), str(tmp_path / "bad")
        )
        == 2
    )


def test_validate_id_lines_assigns_first_matching_status(spark):
    statuses = {
        "07\t1;02;1;;\textra": "ok",
        None: "empty",
        "\t\t": "empty",
        "x\t": "no_terms",
        "\t1": "bad_doc_id",
        "-7\tx": "bad_doc_id",
        "7\t1;;2": "bad_term",
        "7\t1234567890": "bad_term",
    }
    lines = make_lines_df(spark, statuses)
    assert (
        dict(rows_of(layouts.validate_id_lines(lines), "raw_text", "status"))
        == statuses
    )
    assert rows_of(layouts.parse_id_corpus(lines)) == [(0, 7, [1, 2, 1])]
    assert layouts.get_malformed_id_lines(lines).count() == 7


def test_parse_replacements_keeps_last_rule_per_word(spark):
    texts = ["dev codeur", "dev   développeur extra", " dev x", "dev", "dev\tx", None]
    lines = make_lines_df(spark, texts, "line_no")
    assert rows_of(layouts.parse_replacements(lines)) == [("dev", "développeur", 2)]
    assert layouts.get_malformed_replacement_lines(lines).count() == 4


@pytest.mark.parametrize(
    "line, complaint",
    [
        (PROFILE_LINES[0], "repeated language profile: fr"),
        ('{"name":"de","freq":{"e":1}', "malformed"),
        ('{"name":"de","freq":{"e":1},"n_words":[1,1]}', "malformed"),
        ('{"name":"de","freq":{"e":1},"n_words":[0,1,1]}', "malformed"),
        ('{"name":"de","freq":{"e":"x"},"n_words":[1,1,1]}', "malformed"),
        ('{"name":"de","freq":{"long":1},"n_words":[1,1,1]}', "malformed"),
        ('{"freq":{"e":1},"n_words":[1,1,1]}', "malformed"),
    ],
)
def test_invalid_profiles_raise_error(spark, line, complaint):
    with pytest.raises(ProfileError, match=complaint):
        parse_language_profiles(make_lines_df(spark, [*PROFILE_LINES, line]))


def test_missing_profiles_raise_error(spark):
    with pytest.raises(ProfileError, match="no language profiles"):
        parse_language_profiles(make_lines_df(spark, [""]))


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    assert versions.read_or_empty("numbers", "id long").count() == 0
    versions.add_tables({"numbers": spark.range(1)}, {"step": 1})

    def write_then_fail(path):
        spark.range(2).write.parquet(f"{path}/numbers")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        versions.add(write_then_fail, {"step": 2})
    assert (versions.facts(), versions.read("numbers").count()) == ({"step": 1}, 1)
    versions.add_tables({"numbers": spark.range(3)}, {"step": 3})
    assert [version.facts["step"] for version in versions.history()] == [1, 3]
    assert versions.read("numbers").count() == 3


def test_write_if_absent_skips_existing_path(spark, tmp_path):
    path = str(tmp_path / "out")
    assert files.write_if_absent(spark, path, spark.range(2).write.parquet)
    assert not files.write_if_absent(spark, path, spark.range(5).write.parquet)
    assert spark.read.parquet(path).count() == 2
