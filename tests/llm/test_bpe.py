import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm import bpe, merges, pieces, queries
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    text_of,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("aabl's 0.=\n\r\t\x1c\x85\u00a0\u2028é漢"), max_size=5)
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))


def test_token_ids_are_independent_of_slice_and_matrix_size(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "SPLIT_SLICE_BYTES", 600)
    monkeypatch.setattr(merges, "MATRIX_CELLS", merges.BUCKET_WIDTHS[-1])
    texts = [
        "",
        "",
        "",
        *(text_of(generate_words(n % 50, n % 40)) for n in range(200)),
        "a" * 900,
        "",
    ]
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))


def test_encodes_long_pieces(vocabulary, expected_ids):
    rng = random.Random(0)
    texts = [
        " " + char * size for char in "a=0 漢" for size in (1_023, 1_024, 1_025, 20_001)
    ]
    for letters in ("ab", "etaoin"):
        texts += ["".join(rng.choices(letters, k=size)) for size in (900, 9_000)]
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))


def test_exact_match_uses_token_unreachable_by_merges():
    vocabulary = bpe.Vocabulary.of(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert encode_texts(vocabulary, ["abc", "abcd"]) == [[300], [97, 98, 99, 100]]
    for unknown_id in (-1, 299, 301):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            vocabulary.decode(np.array([unknown_id]), np.array([0, 1]))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "word " * 300_000]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "ids", "decoded", "input0"
    )
    rows = bpe.decode(
        bpe.encode(documents.union(documents), vocabulary), vocabulary
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.ids == expected_ids(row.text or "") and row.n_tokens == len(row.ids)
        assert row.decoded == (row.text or "").encode() and row.input0 == "input0"
    null_ids_df = make_df(spark, [(None,)], "ids array<int>")
    assert rows_of(bpe.decode(null_ids_df, vocabulary)) == [(None, b"")]
    assert rows_of(bpe.encode(make_documents_df(spark, []), vocabulary)) == []


def test_round_trip_query_hashes_ids_and_text(spark, data_dir, expected_ids):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids, text = (
            np.array(expected_ids(row["text"] or ""), "<u4"),
            (row["text"] or "").encode(),
        )
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text))
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows_of(queries.bpe_round_trip(spark, data_dir)) == sorted(expected)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text() | st.text("'''strevmlld  \n\x1c\u3000٣9.é𝒜"), max_size=5))
def test_split_pieces_matches_regex_findall(texts):
    for pattern in (bpe.SPLIT_PATTERN, r"\w+"):
        flat_pieces, offsets = pieces.split_pieces(
            pa.array(texts, pa.string()), pattern
        )
        pieces_by_text = pa.ListArray.from_arrays(
            offsets, flat_pieces.cast(pa.string())
        )
        assert pieces_by_text.to_pylist() == [
            regex.findall(pattern, text) for text in texts
        ]


def test_encoding_does_not_compile_full_split_pattern(
    vocabulary, expected_ids, monkeypatch
):
    compiled, original = [], regex.compile
    monkeypatch.setattr(
        regex, "compile", lambda pattern: compiled.append(pattern) or original(pattern)
    )
    assert encode_texts(vocabulary, ["we'll  see"]) == [expected_ids("we'll  see")]
    assert bpe.SPLIT_PATTERN not in compiled
