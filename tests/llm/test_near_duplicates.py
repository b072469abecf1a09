import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm import queries
from lexmill.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lexmill.llm.prob_minhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    text_of,
    with_extra_columns,
)


def count_shingles(text, width=5):
    words = text.lower().encode().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(x, y):
    """Compute probability Jaccard similarity from its definition, grouping identical terms."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def cluster_brute_force(texts):
    clusters = {n: {n} for n in texts}
    bags = {n: count_shingles(text) for n, text in texts.items()}
    for (left_id, x), (right_id, y) in itertools.combinations(bags.items(), 2):
        if not x.keys().isdisjoint(y) and similarity(x, y) >= 0.8 - 1e-9:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, min(cluster), len(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    )


def mutate_words(words, seed, n_edits):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [f"x{seed}" if i in positions else word for i, word in enumerate(words)]


def test_signatures_approximate_exact_similarity():
    rng = random.Random(0)
    for _ in range(12):
        texts = [
            text_of(rng.choices("abcdef", rng.sample(range(1, 30), 6), k=25))
            for _ in "xy"
        ]
        bags = build_shingle_bags(pa.array(texts), 2)
        exact = similarity(*(count_shingles(text, 2) for text in texts))
        assert probability_jaccard(*bags) == pytest.approx(exact)
        assert np.equal(*compute_signatures(bags, 2_000)).mean() == pytest.approx(
            exact, abs=0.04
        )


def test_signatures_are_independent_of_batching():
    bags = build_shingle_bags(
        pa.array(["", "one two", text_of(generate_words(0, 3_000)), "a " * 40]), 5
    )
    assert (
        compute_signatures(bags, 128)
        == np.vstack([compute_signatures([bag], 128) for bag in bags])
    ).all()


def test_clusters_match_brute_force_with_small_tiles(spark):
    tight_base = generate_words(1, 200)
    loose_base = generate_words(2, 110)
    chain = generate_words(3, 300)
    passage = generate_words(4, 80)
    texts = [text_of(mutate_words(tight_base, seed, 1)) for seed in range(30)]
    texts += [
        text_of(mutate_words(loose_base, seed, 1 + seed % 3)) for seed in range(50)
    ]
    texts += [text_of(chain[i : i + 100]) for i in range(0, 200, 10)]
    texts += [text_of(passage, generate_words(seed, 12)) for seed in range(100, 130)]
    texts += [
        text_of(generate_words(5, 104)),
        text_of(generate_words(5, 84)),
        text_of(generate_words(6, 104)),
    ]
    texts += [
        text_of(generate_words(6, 83)),
        "Two  words",
        "two words",
        "two other",
        *[texts[40]] * 40,
    ]
    random.Random(0).shuffle(texts)
    result_df = cluster_near_duplicates(
        make_documents_df(spark, texts), SimilaritySettings(tile_size=4)
    )
    assert rows_of(result_df) == cluster_brute_force(dict(enumerate(texts)))


def test_near_dedup_query_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert rows_of(queries.near_dedup(spark, data_dir)) == cluster_brute_force(texts)


def test_deduplicates_edge_case_rows_and_preserves_extra_columns(spark, either_join):
    long_doc = generate_words(0, 100_000)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, ""),
        (20, text_of(long_doc)),
        (None, "one"),
    ]
    expected += [(30, "a repeated row"), (30, "another text of that id")]
    duplicates = [
        (21, text_of(long_doc[50:])),
        (22, "ONE"),
        (30, "a repeated row"),
        (31, "a repeated row"),
    ]
    documents = with_extra_columns(
        make_df(spark, expected + duplicates, DOCUMENTS_SCHEMA),
        "node",
        "row",
        "text_hash",
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert Counter(rows_of(deduped_df)) == Counter(
        (*row, "node", "row", "text_hash") for row in expected
    )


def test_empty_input_has_no_clusters(spark):
    assert rows_of(cluster_near_duplicates(make_documents_df(spark, []))) == []
