"""Python reference implementations of logic that SQL cannot express, and sample table loaders."""

import math
from collections import Counter, defaultdict

import numpy as np

from lexmill.queries import shared_sql
from tests.comparison import run_sql


def table(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def load_id_documents(data_dir: str) -> dict[int, list[int]]:
    """Load the term IDs of each valid line in the ID corpus, keyed by line ID."""
    return dict(
        table(
            f"WITH {shared_sql.ID_CORPUS_CTE} SELECT line_id, terms FROM corpus",
            data_dir,
        )
    )


def load_word_documents(data_dir: str) -> dict[int, list[str]]:
    """Load the words of each tagged line left non-empty by replacements and stop word removal."""
    words_sql = "SELECT line_id, list(term ORDER BY pos) FROM content GROUP BY line_id"
    return dict(table(f"WITH {shared_sql.WORDS_CTE} {words_sql}", data_dir))


def load_saved_counts(data_dir: str) -> np.ndarray:
    """Load the saved model as a term-topic count matrix."""
    return build_count_matrix(table("FROM saved_model", data_dir))


def build_count_matrix(
    entries, num_topics: int = 10, num_terms: int | None = None
) -> np.ndarray:
    """Build a term-topic count matrix from ``(topic, term, n)`` entries."""
    counts = np.zeros(
        (num_terms or max(term for _, term, _ in entries) + 1, num_topics)
    )
    for topic, term, n in entries:
        counts[term, topic] += n
    return counts


def compute_phi(counts: np.ndarray, beta: float = 0.01) -> np.ndarray:
    """Compute smoothed term probabilities for each topic."""
    return (counts + beta) / (counts.sum(axis=0) + beta * len(counts))


def perplexity(
    documents, doc_topic_counts, phi: np.ndarray, alpha: float = 0.1
) -> float:
    """Compute corpus perplexity from each document's token counts per topic."""
    log_likelihood = sum(
        np.log(
            phi[terms] @ ((topic_counts + alpha) / (topic_counts + alpha).sum())
        ).sum()
        for terms, topic_counts in zip(documents, doc_topic_counts, strict=True)
    )
    return math.exp(-log_likelihood / sum(map(len, documents)))


def unigram_perplexity(groups) -> float:
    """Compute the perplexity of token groups, each under its own unigram model."""
    log_likelihood = sum(
        n * math.log(n / len(group))
        for group in groups
        for n in Counter(group).values()
    )
    return math.exp(-log_likelihood / sum(map(len, groups)))


def sample_topic(weights: np.ndarray, uniform: float) -> int:
    """Sample a topic by evaluating the inverse CDF of ``weights`` at ``uniform``."""
    cumulative_weights = np.cumsum(weights)
    return int(np.searchsorted(cumulative_weights, uniform * cumulative_weights[-1]))


def run_training_sweep(
    terms, topics, uniforms, counts, totals, alpha=0.1, beta=0.01
) -> list[int]:
    """Run one collapsed Gibbs sweep of a document, updating ``counts`` and ``totals`` in place."""
    doc_topic_counts = np.bincount(topics, minlength=len(totals))
    new_topics = []
    for term, old_topic, uniform in zip(terms, topics, uniforms, strict=True):
        for topic_counts in (counts[term], totals, doc_topic_counts):
            topic_counts[old_topic] -= 1
        new_topic = sample_topic(
            (counts[term] + beta)
            / (totals + beta * len(counts))
            * (doc_topic_counts + alpha),
            uniform,
        )
        for topic_counts in (counts[term], totals, doc_topic_counts):
            topic_counts[new_topic] += 1
        new_topics.append(new_topic)
    return new_topics


def run_inference_sweep(terms, topics, uniforms, phi, alpha=0.1) -> list[int]:
    """Run one sweep of a document with fixed ``phi``. Tokens stay counted while being resampled."""
    doc_topic_counts = np.bincount(topics, minlength=phi.shape[1])
    new_topics = []
    for term, old_topic, uniform in zip(terms, topics, uniforms, strict=True):
        new_topics.append(sample_topic(phi[term] * (doc_topic_counts + alpha), uniform))
        doc_topic_counts[old_topic] -= 1
        doc_topic_counts[new_topics[-1]] += 1
    return new_topics


def extract_ngrams(text: str) -> list[str]:
    """Extract all character n-grams of length 3 to 10 from each token."""
    words = text.split(" ")
    return [
        w[i : i + n] for n in range(3, 11) for w in words for i in range(len(w) - n + 1)
    ]


def solve_ridge(features, targets) -> np.ndarray:
    """Solve ridge regression with an L2 penalty of 0.01 per observation."""
    penalty = math.sqrt(0.01 * len(features)) * np.eye(len(features[0]))
    return np.linalg.lstsq(
        np.vstack([features, penalty]), [*targets, *[0] * len(penalty)]
    )[0]


def compute_fold_in_vectors(data_dir: str) -> dict[int, np.ndarray]:
    """Compute each labeled line's least squares vector from the saved n-gram factors."""
    factors = dict(table("FROM saved_factors", data_dir))
    vectors = {}
    texts = table(
        f"WITH {shared_sql.LABELED_CTE} SELECT line_id, text FROM labeled", data_dir
    )
    for line_id, text in texts:
        if counts := Counter(
            ngram for ngram in extract_ngrams(text) if ngram in factors
        ):
            vectors[line_id] = solve_ridge(
                [factors[ngram] for ngram in counts], counts.values()
            )
    return vectors


def group_values_by_key(rows) -> dict:
    """Group ``(key, position, value)`` rows by key, with values ordered by position."""
    values_by_key = defaultdict(list)
    for key, _, value in sorted(rows):
        values_by_key[key].append(value)
    return dict(values_by_key)
