"""Tests for text and vector column expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.functions import text, vectors
from lexmill.operators.corpus import explode_ngrams
from tests import brute_force as plain
from tests.frames import make_df, make_lines_df, rows_of

edge_case_texts = st.lists(
    st.text("abÉnt \t\n\\1’\u0301\U0001d49c", max_size=30), min_size=20
)


def evaluate(spark, column_fn, texts):
    df = make_lines_df(spark, texts).select("line_id", column_fn("raw_text"))
    return [value for _, value in rows_of(df)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
def test_normalization_matches_python_reference(spark, texts):
    def normalize(raw):
        chars = (
            c if c.isalpha() or c == "\t" else " " for c in re.sub(r"\\[nt]", " ", raw)
        )
        return re.sub(" +", " ", "".join(chars)).lower()

    assert evaluate(spark, text.normalize_text, texts) == [
        normalize(raw) for raw in texts
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
def test_ngrams_match_python_reference(spark, texts):
    expected = [plain.extract_ngrams(raw) for raw in texts]
    assert evaluate(spark, text.char_ngrams, texts) == expected
    assert evaluate(spark, text.ngram_count, texts) == [
        len(ngrams) for ngrams in expected
    ]
    exploded = explode_ngrams(make_lines_df(spark, texts).toDF("line_id", "word"))
    assert rows_of(exploded, "line_id", "term") == [
        (i, ngram) for i, ngrams in enumerate(expected) for ngram in sorted(ngrams)
    ]


def test_ngrams_of_single_words(spark):
    words = ["de", "java", "aaaa", "développeur"]
    short, java, repeated, long = evaluate(spark, text.char_ngrams, words)
    assert (short, java, repeated) == (
        [],
        ["jav", "ava", "java"],
        ["aaa", "aaa", "aaaa"],
    )
    assert len(long) == 44 and "développeur" not in long


def test_only_trailing_empty_fields_are_dropped(spark):
    fields = evaluate(
        spark, text.split_fields, ["a\t\tb\t\t", "\ta", "a\t\n", "\t", None]
    )
    assert fields == [["a", "", "b"], ["", "a"], ["a", "\n"], [""], None]


def test_tokenize_splits_only_on_ascii_spaces(spark):
    def extract_words(column):
        return text.filter_short_tokens(text.tokenize(column))

    texts = [" chef  d a\u00a0b \U0001d49c", ""]
    assert evaluate(spark, extract_words, texts) == [["chef", "a\u00a0b"], []]


def test_vector_arithmetic(spark):
    df = make_df(spark, [([3.0, 4.0], [0.0, 8.0])], "x array<float>, y array<double>")
    result = df.select(
        vectors.dot("x", "y"),
        vectors.dot("x", "y", 2),
        vectors.norm("x"),
        vectors.distance("x", "y"),
    )
    assert tuple(result.first()) == pytest.approx((32, 32, 5, 5))
