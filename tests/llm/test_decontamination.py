import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexmill.llm import decontamination
from lexmill.llm.decontamination import (
    OverlapThresholds,
    decontaminate,
    find_benchmark_text,
)
from lexmill.llm.suffix_automaton import SuffixAutomaton
from lexmill.plans.workspace import materialize
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    text_of,
    with_extra_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=14))
def test_automaton_tracks_longest_match(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    for end, (_, match_length) in enumerate(automaton.scan(text.encode()), 1):
        lengths = (
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        )
        assert match_length == max(lengths, default=0)


@pytest.mark.parametrize(
    "automaton_bytes", [2**20, 250], ids=["one pass", "several passes"]
)
def test_matches_brute_force(spark, automaton_bytes):
    rng, window = random.Random(0), 5
    items = [
        (n, text_of(rng.choices("abcDé", k=rng.randint(3, 12)))) for n in range(30)
    ]
    items += [
        (100, None),
        (101, "..."),
        (102, "One!"),
        (None, "c c c"),
        (3, "a a a"),
        items[4],
    ]
    texts = [
        rng.choice([" ", ", ", "_"]).join(rng.choices("AbcdéÉ", k=n))
        for n in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    thresholds = OverlapThresholds(window, automaton_bytes=automaton_bytes)
    result_df = find_benchmark_text(
        make_documents_df(spark, texts),
        make_df(spark, items, BENCHMARK_SCHEMA),
        thresholds,
    )
    rows = collect_by_id(result_df)

    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item in ((item_id, words_of(text)) for item_id, text in items):
            size = min(window, len(item))
            windows = [item[i : i + size] for i in range(len(item) - size + 1) if size]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        row = rows[doc_id]
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert {i for span in row.spans for i in range(*span)} == hit_positions
        assert row.item_ids == sorted(map(str, matched_ids - {None}))
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        )


def test_drops_documents_by_coverage_and_removes_spans_by_length(spark):
    item = generate_words(0, 20)
    filler = generate_words(1, 200_000)
    benchmark = make_df(
        spark, [(1, text_of(item)), (2, "short item")], BENCHMARK_SCHEMA
    )
    texts = [
        text_of(item, filler[:380]),
        text_of(filler[:381], item),
        text_of(filler, item, ["z"]),
    ]
    texts += [
        text_of(item[:12]),
        text_of(["short", "item"], filler[:50]),
        *EDGE_CASE_TEXTS,
    ]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "spans", "row", "contaminated"
    )
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.columns == documents.columns
    expected = [text_of(filler[:381], [""]), text_of(filler, ["z"]), *texts[3:]]
    assert rows_of(clean_df) == [
        (*row, "spans", "row", "contaminated") for row in enumerate(expected, 1)
    ]
    assert (
        collect_by_id(find_benchmark_text(documents, benchmark))[1].longest_match == 20
    )


def test_large_benchmark_materializes_only_hits(spark, either_join, monkeypatch):
    materialized = []

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    items = [generate_words(n, 20) for n in range(8)]
    benchmark = make_df(spark, enumerate(map(text_of, items)), BENCHMARK_SCHEMA)
    texts = [*[text_of(*items)] * 50, text_of(generate_words(9, 100)), *EDGE_CASE_TEXTS]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "digest", "row", "spans"
    )
    multi_pass_df = find_benchmark_text(
        documents, benchmark, OverlapThresholds(automaton_bytes=500)
    )
    assert collect_by_id(multi_pass_df) == collect_by_id(
        find_benchmark_text(documents, benchmark)
    )
    assert materialized and all(
        "text" not in hits.columns and hits.count() <= 1 for hits in materialized
    )


def test_empty_tables(spark):
    benchmark = make_df(spark, [(1, "one")], BENCHMARK_SCHEMA)
    documents = make_documents_df(spark, ["one"] * 2)
    assert decontaminate(documents, benchmark.limit(0)).count() == 2
    assert decontaminate(documents.limit(0), benchmark).count() == 0
