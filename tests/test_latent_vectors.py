"""Tests for factorization, nearest-neighbour search and classification on small synthetic inputs."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lexmill.operators import neighbours
from lexmill.operators.corpus import TextCorpus
from lexmill.operators.matrix import build_packed_matrix, term_frequency, to_coordinates
from lexmill.operators.neighbours import nearest_neighbours
from lexmill.operators.vocabulary import build_vocabulary
from lexmill.plans.workspace import shared_folder
from tests.frames import make_df, rows_of

TERM_FREQUENCIES_SCHEMA = "row_id long, term_id int, tf long"
VECTORS_SCHEMA = "id long, features array<double>"


@pytest.fixture(scope="module")
def crowded_points():
    """Return random vectors, a third of them identical, including ties and a zero vector."""
    points = np.random.default_rng(0).normal(size=(600, 4))
    points[::3], points[1], points[4:40:3] = points[0], 0, np.tile(np.eye(4), (3, 1))
    return points


def find_exact_neighbours(points, k):
    ids = np.flatnonzero(points.any(axis=1))
    unit_vectors = points[ids] / np.linalg.norm(points[ids], axis=1, keepdims=True)
    for query_id, similarities in zip(ids, unit_vectors @ unit_vectors.T):
        top_k = [
            i for i in np.lexsort((ids, -similarities.round(9))) if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[i], similarities[i])
            for rank, i in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("sample_bound", [neighbours.MAX_SAMPLE_VALUES, 256])
def test_partitioned_neighbour_search_matches_brute_force(
    spark, crowded_points, monkeypatch, sample_bound
):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", sample_bound)
    monkeypatch.setattr(neighbours, "VISITORS_PER_GROUP", 64)
    vectors_df = make_df(spark, enumerate(crowded_points.tolist()), VECTORS_SCHEMA)
    actual = rows_of(nearest_neighbours(vectors_df, 4, region_size=16))
    np.testing.assert_allclose(
        actual, list(find_exact_neighbours(crowded_points, 4)), atol=1e-12
    )


def test_approximate_neighbour_similarity_is_within_tolerance(spark, crowded_points):
    vectors_df = make_df(spark, enumerate(crowded_points.tolist()), VECTORS_SCHEMA)
    actual = np.array(
        rows_of(nearest_neighbours(vectors_df, 4, tolerance=0.02, region_size=16))
    )
    similarity_errors = (
        np.array(list(find_exact_neighbours(crowded_points, 4)))[:, 3] - actual[:, 3]
    )
    assert 0 < similarity_errors.max() <= 0.02


def test_cell_size_is_bounded_when_regions_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", 128)
    monkeypatch.setattr(neighbours, "MAX_SUBREGIONS", 8)
    points = enumerate(np.random.default_rng(0).normal(size=(3_000, 4)).tolist())
    targets_df = make_df(spark, points, VECTORS_SCHEMA).selectExpr(
        "*", "-1L AS home", "-2D AS floor"
    )
    index = neighbours._RegionIndex(targets_df, 16)
    sizes = [
        n
        for _, n in index.targets.groupBy("cell").agg(F.sum(size("members"))).collect()
    ]
    assert (
        len(index.tiers) >= 2
        and sum(sizes) == 3_000
        and max(sizes) <= neighbours.OVERSIZED_CELL_FACTOR * 16
    )


def test_returns_fewer_than_k_neighbours_for_small_input(spark):
    vectors_df = make_df(
        spark, [(1, [1.0, 0.0]), (2, [-3.0, 0.0]), (3, [0.0, 0.0])], VECTORS_SCHEMA
    )
    assert rows_of(nearest_neighbours(vectors_df, 5)) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]


@pytest.fixture(scope="module")
def sparse_cells():
    counts = np.random.default_rng(0).integers(-300, 300, (300, 7))
    return [(i, j, int(n)) for (i, j), n in np.ndenumerate(counts) if n > 0]


def test_packed_matrix_is_checkpointed_once_and_round_trips(spark):
    words = [
        "administration",
        "developpement",
        "comptabilite",
        "aaaaaaaaaaaa",
        "maintenance",
    ]
    texts = [
        " ".join(row) for row in np.random.default_rng(0).choice(words, (1_000, 4))
    ]
    documents_df = make_df(
        spark, enumerate([*texts, "", None, "a" * 400]), "row_id long, text string"
    )
    corpus = TextCorpus(documents_df, "row_id")
    vocabulary = build_vocabulary(corpus)
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    matrix = build_packed_matrix(corpus, vocabulary)
    num_entries = matrix.extent[0]
    stored_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files
    )
    assert stored_bytes < 0.75 * num_entries
    assert rows_of(matrix.cells) == rows_of(term_frequency(corpus, vocabulary))
