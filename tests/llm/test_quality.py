import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from lexmill.llm import queries
from lexmill.llm.decision_lists import DecisionList, learn_decision_list
from lexmill.llm.quality import fit_quality_rules, apply_quality_rules
from lexmill.llm.samples import is_held_out
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    read_table_rows,
    text_of,
    with_extra_columns,
)


def compute_expected_quality(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
        not failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é  \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        text_of(generate_words(0, 200_000), generate_words(0, 9)),
    ]
    texts += [
        text_of(generate_words(1, 25), generate_words(2, size), generate_words(1, 25))
        for size in (49, 50)
    ]
    documents = with_extra_columns(make_documents_df(spark, texts), "kept", "n_words")
    result_df = apply_quality_rules(documents, DecisionList())
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = [
        (doc_id, *compute_expected_quality(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert rows_of(result_df, "doc_id", *columns) == expected


def test_learns_conjunctions_from_noisy_labels_and_applies_them_in_spark(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    labels = (
        ((features.a > 0.6) & (features.b <= 0.4)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = labels ^ (rng.random(len(labels)) < 0.02)
    model = learn_decision_list(features[:3_000], noisy_labels[:3_000])
    rule_features = sorted(
        sorted({condition.statistic for condition in rule}) for rule in model.rules[:2]
    )
    assert rule_features == [["a", "b"], ["c"]]
    held_out_df = spark.createDataFrame(features.assign(bad=labels)[3_000:])
    prediction = model.first_match({name: col(name) for name in features}).isNotNull()
    assert held_out_df.where(prediction != col("bad")).count() < 30


def test_learns_no_rules_from_single_class_or_empty_input(spark):
    documents = make_documents_df(spark, ["a", "b c"])
    labels = make_df(spark, [(0, 0), (1, 0)], "doc_id long, quality int")
    assert fit_quality_rules(documents, labels) == DecisionList()
    assert fit_quality_rules(documents.limit(0), labels) == DecisionList()
    assert rows_of(apply_quality_rules(documents.limit(0), DecisionList())) == []


def test_held_out_accuracy(spark, large_data_dir):
    result_df = queries.quality_verdicts(spark, large_data_dir)
    rows = collect_by_id(result_df.where(is_held_out() & ~col("base_failed")))
    labels = [
        row
        for row in read_table_rows(large_data_dir, "labels")
        if row["doc_id"] in rows
    ]
    confusion_matrix = Counter(
        (row["quality"], rows[row["doc_id"]].kept) for row in labels
    )
    assert confusion_matrix[0, False] >= 20 * max(
        confusion_matrix[0, True], confusion_matrix[1, False], 1
    )
