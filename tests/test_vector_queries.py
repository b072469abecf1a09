"""Test latent vector and sketch queries against brute-force results and held-out data."""

import gzip
import os
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from lexmill.operators.matrix import index_rows
from lexmill.queries import cleaning, formats, ngrams, shared_sql
from lexmill.queries.language import FRENCH_SECTIONS_SQL
from tests import brute_force as plain


@pytest.fixture(scope="module")
def labeled(data_dir):
    sql = (
        f"WITH {shared_sql.LABELED_CTE} SELECT text, label FROM labeled ORDER BY row_id"
    )
    return plain.table(sql, data_dir)


@pytest.fixture(scope="module")
def cells(data_dir):
    return np.array(plain.table(ngrams.MATRIX_CELLS_SQL, data_dir))


@pytest.fixture(scope="module")
def folded(data_dir):
    return plain.compute_fold_in_vectors(data_dir)


@pytest.fixture(scope="module")
def directions(folded):
    return {line_id: x / np.linalg.norm(x) for line_id, x in folded.items() if x.any()}


def assert_embeddings_fit_counts(rows, documents):
    counts = [Counter(plain.extract_ngrams(text)) for text, _ in documents]
    doc_freq = Counter(term for terms in counts for term in terms)
    vocabulary = sorted(
        (n, term) for term, n in doc_freq.items() if n > min(1000, len(documents) / 20)
    )
    term_ids = {term: i for i, (_, term) in enumerate(vocabulary)}
    cells = [
        (d, term_ids[t], n)
        for d, terms in enumerate(counts)
        for t, n in terms.items()
        if t in term_ids
    ]
    entities = {("term", i, term) for term, i in term_ids.items()}
    entities |= {("document", d, documents[d][1]) for d, _, _ in cells}
    expected = sorted(
        (side, i, dim, name) for side, i, name in entities for dim in range(10)
    )
    assert sorted(row[:4] for row in rows) == expected
    factors = plain.group_values_by_key((row[:2], row.dim, row.factor) for row in rows)
    errors = [
        n - np.dot(factors["document", d], factors["term", t]) for d, t, n in cells
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.7 * np.std([n for _, _, n in cells])


@pytest.mark.parametrize("query", [formats.write_matrix, ngrams.document_term_matrix])
def test_matrix_exports_are_compressed(spark, tmp_path, query):
    lines_df = spark.range(100).selectExpr("id AS line_id", "'aaaa\tlabel' AS raw_text")
    lines_df.write.parquet(str(tmp_path / "labeled_lines.parquet"))
    assert query(spark, str(tmp_path), str(tmp_path / "matrix")).count() == 200
    compressed = b"".join(part.read_bytes() for part in tmp_path.glob("matrix/part-*"))
    cells = [f"(({row},{term}),{2 - term})" for row in range(100) for term in (0, 1)]
    assert sorted(gzip.decompress(compressed).decode().splitlines()) == sorted(cells)


def fraction_within_tolerance(rows, unit_vectors):
    neighbours_by_line = plain.group_values_by_key(
        (row[0], row.place, row[2:]) for row in rows
    )
    assert neighbours_by_line.keys() == unit_vectors.keys()
    all_vectors = np.array(list(unit_vectors.values()))
    within_tolerance = []
    for line_id, neighbours in neighbours_by_line.items():
        neighbour_ids, similarities = zip(*neighbours)
        assert len(set(neighbour_ids) - {line_id}) == len(neighbour_ids) == 5
        assert similarities == pytest.approx(
            [
                unit_vectors[line_id] @ unit_vectors[neighbour_id]
                for neighbour_id in neighbour_ids
            ]
        )
        assert (np.diff(similarities) < 1e-9).all()
        within_tolerance.append(
            np.array(similarities)
            > np.partition(all_vectors @ unit_vectors[line_id], -6)[-6] - 0.005
        )
    return np.mean(within_tolerance)


def test_approx_distinct_ngrams(spark, odd_data_dir):
    exact = plain.table(
        f"""WITH {shared_sql.VOCABULARY_CTE}
        SELECT label, length(term) AS size, count(*), count(DISTINCT term)
        FROM grams GROUP BY size, ROLLUP (label)""",
        odd_data_dir,
    )
    rows = ngrams.approx_distinct_ngrams(spark, odd_data_dir).collect()
    estimates = {row[:3]: row.distinct_terms for row in rows}
    assert len(rows) == len(exact)
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=3
    )


def test_approx_section_lengths(spark, odd_data_dir):
    sql = f"""WITH {shared_sql.CLEANED_CTE}
        SELECT label, list_sort(list(len(regexp_extract_all(text, '[^ ]+'))))
        FROM cleaned GROUP BY label"""
    lengths = dict(plain.table(sql, odd_data_dir))
    rows = cleaning.approx_section_lengths(spark, odd_data_dir).collect()
    expected = [
        (label, pct, len(lengths[label]))
        for label in lengths
        for pct in (25, 50, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for label, pct, n_records, n_words in rows:
        min_rank = bisect_left(lengths[label], n_words) + 1
        max_rank = bisect_right(lengths[label], n_words)
        tolerance = 0.002 * n_records + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n_records * pct / 100 <= max_rank + tolerance
        )
