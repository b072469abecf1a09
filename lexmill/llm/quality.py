"""Quality filtering on text statistics, using two fixed rules and a learned decision list."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from lexmill.llm.batches import to_python_objects, text_or_empty, with_arrow_columns
from lexmill.llm.decision_lists import DecisionList, learn_decision_list
from lexmill.llm.samples import labelled_sample
from lexmill.llm.words import Words, spans_to_mask, window_starts
from lexmill.plans.partitioning import ensure_min_parallelism

REPEAT_WINDOW = 3
# Byte values to count for each column. Counting bytes works for characters because each UTF-8
# code point has exactly one byte outside 0x80 to 0xBF.
COUNTED_BYTES = {
    "word_chars": bytes(
        b for b in range(256) if not (0x80 <= b < 0xC0 or bytes([b]).isspace())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = [
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
]
# Features available to rules in addition to ``n_words``, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    """

    def compute_counts(texts: pa.Array) -> list:
        words = Words.split(texts)
        encoded = to_python_objects(texts.cast(pa.large_binary()))
        byte_counts = [
            [len(text) - len(text.translate(None, byte_values)) for text in encoded]
            for byte_values in COUNTED_BYTES.values()
        ]
        return [
            words.counts(),
            *byte_counts,
            *zip(*map(_line_counts, encoded)),
            *_repetition_counts(words),
        ]

    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_arrow_columns(documents, compute_counts, schema, text_or_empty("text"))


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, *, sample_size: int = 50_000
) -> DecisionList:
    """Learn rules predicting ``quality = 0`` from the statistics of up to ``sample_size`` texts.

    The decision list is empty unless the sample contains both classes.
    """
    sample_df = with_text_counts(
        labelled_sample(documents, labels, "quality", sample_size)
    )
    feature_columns = (
        column.alias(name) for name, column in _statistic_columns().items()
    )
    train_pdf = (
        sample_df.select(xxhash64("text").alias("order"), "label", *feature_columns)
        .toArrow()
        .to_pandas()
    )
    train_pdf = train_pdf.sort_values(["order", "label"])
    return learn_decision_list(
        train_pdf[list(_statistic_columns())], ~train_pdf["label"].to_numpy(bool)
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the text counts, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    The fixed rules reject texts with fewer than ``min_words`` words (including null or empty ones)
    or more than ``max_repeat_percent`` percent repeated words. Requires no shuffle.
    """
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    evaluated_df = with_text_counts(ensure_min_parallelism(documents)).withColumns(
        {"base_failed": base_failed, "rule": rules.first_match(_statistic_columns())}
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _statistic_columns() -> dict[str, Column]:
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
    return {"n_words": col("n_words"), **ratios}


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repetition_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct and repeated words per text, using exact n-gram ids rather than hashes."""
    encoded = words.values.dictionary_encode()
    text_ids = words.owners()
    word_ids = encoded.indices.to_numpy()
    vocab_size = max(len(encoded.dictionary), 1)
    ngram_ids, distinct_keys = pd.factorize(text_ids * vocab_size + word_ids)
    starts = window_starts(words.offsets, REPEAT_WINDOW)
    ngram_ids = ngram_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(ngram_ids * vocab_size + word_ids[starts + offset])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    repeat_counts = words.count_marked(
        spans_to_mask(len(word_ids), starts, starts + REPEAT_WINDOW)
    )
    return (
        np.bincount(distinct_keys // vocab_size, minlength=len(repeat_counts)),
        repeat_counts,
    )
