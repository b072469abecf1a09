"""Toxicity scoring tests. All insults and threats are synthetic test data."""

import zlib

from hypothesis import given
from hypothesis import strategies as st

from lexmill.llm import queries
from lexmill.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from lexmill.llm.transducers import Transducer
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

TOXIC_TEXTS = [
    "You are an idiot.",
    "Stupid idiot!",
    "I will hurt you.",
    "I’ll kill you",
    "You are not clever, you are a moron.",
    'She said "hello". You are a liar.',
    "Du bist ein Idiot",
    "I said you are an idiot.",
    "I told you I will kill you.",
    'It is 6" long. You are an idiot.',
    "No you idiot",
    "Kill yourself.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said you are an idiot.",
    'The sign read "you idiot" in red.',
    "Kill the process and take out the trash.",
    "It did hurt you, I know.",
    "Thank you. The pig is fed.",
    "Your pigment has dried.",
    "Did you hurt yourself?",
    "Don't burn yourself.",
    "She claimed I said you are an idiot.",
]


@given(st.text("ab"))
def test_composition_matches_running_transducers_in_sequence(symbols):
    first = Transducer.tabulate(
        0, "ab", lambda n, s: ((n + 1) % 3, "b" if n else s, n + 1)
    )
    second = Transducer.tabulate(
        "a", "ab", lambda prev, s: (s, prev, 2 if s == prev else 5)
    )
    first_run = list(first.run(symbols))
    second_run = second.run(output for output, _ in first_run)
    expected = [
        (output, weight * factor)
        for (_, weight), (output, factor) in zip(first_run, second_run)
    ]
    assert list(first.compose(second).run(symbols)) == expected


def test_classifies_by_clause_context_not_keywords(spark):
    toxic_texts = [
        *TOXIC_TEXTS,
        text_of(generate_words(0, 200_000)) + "\nYou worthless fool.",
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, toxic_texts + NON_TOXIC_TEXTS + EDGE_CASE_TEXTS),
        "score",
        "row",
    )
    rows = collect_by_id(score_toxicity(documents_df, ToxicityModel()))
    assert [row.text for _, row in sorted(rows.items()) if row.predicted] == toxic_texts
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert rows[4].worst_clause == "you are a moron"
    filtered_df = drop_toxic(documents_df.union(documents_df), ToxicityModel())
    expected = [
        (*row, "score", "row")
        for row in enumerate(NON_TOXIC_TEXTS + EDGE_CASE_TEXTS, len(toxic_texts))
    ]
    assert rows_of(filtered_df) == sorted(2 * expected, key=lambda row: row[0])


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    duplicate_text = text_of(["zorblat", "harmless"], generate_words(999, 30))
    texts = [
        text_of(generate_words(n, 30), ["zorblat"] * (n < 20)) for n in range(200)
    ] + [duplicate_text] * 50
    labels = [(n, int("zorblat" in text)) for n, text in enumerate(texts)]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_df(spark, labels, "doc_id long, toxic int"),
    )
    assert "harmless" not in model.lexicon.strengths
    eval_texts = [
        text_of(generate_words(777, 30), [suffix])
        for suffix in ("zorblat", "no zorblat", "harmless")
    ]
    scored_df = score_toxicity(make_documents_df(spark, eval_texts), model)
    assert rows_of(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0), (2, 0)]


def test_empty_input_returns_untrained_model(spark):
    documents_df = make_documents_df(spark, [])
    model = fit_toxicity(documents_df, make_df(spark, [], "doc_id long, toxic int"))
    assert (
        model == ToxicityModel() and rows_of(score_toxicity(documents_df, model)) == []
    )


def test_held_out_precision_and_recall(spark, large_data_dir):
    rows = collect_by_id(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = [
        row
        for row in read_table_rows(large_data_dir, "labels")
        if rows[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if rows[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
