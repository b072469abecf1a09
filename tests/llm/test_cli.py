"""Test every CLI command on a small synthetic dataset."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexmill.llm.cli import main

TABLES = {
    "pages": {
        "page_id": [1],
        "url": ["http://a.test/"],
        "html": ["<nav>menu</nav><p>story"],
    },
    "rules": {"host": ["test"], "path": ["/"], "verdict": ["block"]},
    "documents": {
        "doc_id": [1, 2, 3],
        "text": ["You idiot", "You idiot", "All rights reserved"],
    },
    "labels": {"doc_id": [1, 3], "quality": [0, 1]},
    "benchmark": {"item_id": [1], "text": ["you idiot"]},
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@name`` to a temp path and returns the exit status."""
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("extract @pages @out", "text", ["story"]),
        ("filter-urls @pages @out @rules", "verdict", ["block"]),
        ("licenses @documents @out", "terms", ["reserved", "unstated", "unstated"]),
        ("quality @documents @out @labels", "n_words", [2, 2, 3]),
        ("toxicity @documents @out", "predicted", [0, 1, 1]),
        ("dedupe @documents @out", "doc_id", [1, 3]),
        ("dedupe-passages @documents @out --window 2", "n_removed", [0, 0, 2]),
        ("remove-benchmark @documents @out @benchmark", "doc_id", [3]),
        ("tokenize @documents @out", "n_tokens", [2, 2, 3]),
    ],
)
def test_command(run, tmp_path, line, column, expected):
    assert run(line) == 0
    assert sorted(pq.read_table(tmp_path / "out")[column].to_pylist()) == expected


def test_archives_round_trip_and_are_not_overwritten(run, tmp_path):
    assert [run("archive @pages @packed") for _ in range(2)] == [0, 1]
    assert run("read-archives @packed @out") == 0
    assert pq.read_table(tmp_path / "out")["payload"].to_pylist() == [
        b"<nav>menu</nav><p>story"
    ]


def test_read_archives_matches_glob_recursively(run, tmp_path):
    assert run("archive @pages @crawls/é%20/first") == 0
    assert run("read-archives @crawls @out --pattern *.wacz") == 0
    assert pq.read_table(tmp_path / "out")["url"].to_pylist() == ["http://a.test/"]
