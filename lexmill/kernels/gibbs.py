"""Gibbs sampling of topic assignments for a batch of documents.

Each sample depends on the earlier ones in its document, which Spark expressions cannot represent.
Documents are independent, so the n-th tokens of all documents are sampled in one vectorized step.
"""

from bisect import bisect_left
from itertools import accumulate, pairwise
from operator import mul

import numpy as np

from lexmill.kernels.tokens import Tokens

# Below this many weights per step, NumPy's call overhead outweighs the gain from vectorization.
MIN_WEIGHTS_PER_STEP = 120
# With at least this many documents, cumulative sums are faster topic by topic than per document.
MIN_DOCUMENTS_PER_ADDITION = 200


def sample_categorical(weights: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Sample a column index for each row of unnormalized weights using the inverse CDF.

    Row i gets the first column whose cumulative weight reaches ``uniforms[i]`` times the row total.
    """
    cumulative = np.cumsum(weights, axis=1)
    return (cumulative >= (uniforms * cumulative[:, -1])[:, None]).argmax(axis=1)


def log_likelihoods(
    tokens: Tokens, phi: np.ndarray, doc_topic_counts: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute each document's log-likelihood from its per-token ``phi`` and its topic counts."""
    theta = (doc_topic_counts + alpha) / (doc_topic_counts + alpha).sum(
        axis=1, keepdims=True
    )
    return tokens.sum_by_document(
        np.log(np.einsum("ij,ij->i", phi, theta[tokens.document]))
    )


def redraw(
    tokens: Tokens,
    topics: np.ndarray,
    uniforms: np.ndarray,
    term_weights: np.ndarray,
    term_rows: np.ndarray,
    alpha: float,
    topic_totals: np.ndarray | None = None,
    num_shared_rows: int = 0,
) -> np.ndarray:
    """Resample each token's topic once, in order within its document, and return the new topics.

    ``term_weights[term_rows[i]]`` holds the weights for token i. Without ``topic_totals``
    (inference), these are the probabilities of a frozen model, and the document's counts include
    the token being sampled.

    With ``topic_totals`` (training), weights and totals are smoothed counts, and the token being
    sampled is excluded from all counts. ``term_weights`` is updated in place, so documents must
    not share rows. The exception is the first ``num_shared_rows`` rows, which are read-only and
    may each be used by at most one token per document.
    """
    is_training = topic_totals is not None
    num_topics = term_weights.shape[1]
    topics = topics.copy()
    longest_first = np.argsort(-tokens.lengths)
    starts = tokens.offsets[longest_first]
    lengths = tokens.lengths[longest_first]
    # Use one row per topic so that each operation is vectorized across documents.
    doc_counts = np.add(
        tokens.count_by_document(topics, num_topics)[longest_first].T, alpha, order="C"
    )
    # A topic's total changes only with this document's count, so the remainder is constant.
    other_counts = topic_totals[:, None] - doc_counts if is_training else None
    flat_doc_counts = doc_counts.reshape(-1)
    flat_term_weights = term_weights.reshape(-1)
    doc_indices = np.arange(len(lengths))
    stride = np.intp(len(lengths))

    num_tail_docs = min(MIN_WEIGHTS_PER_STEP // num_topics, len(lengths))
    num_steps = lengths[num_tail_docs] if num_tail_docs < len(lengths) else 0
    for position, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(num_steps))
    ):
        token_indices = starts[:num_active] + position
        rows, old_topics, counts, active_docs = (
            term_rows[token_indices],
            topics[token_indices],
            doc_counts[:, :num_active],
            doc_indices[:num_active],
        )
        if is_training:
            token_weights = term_weights.take(rows, 0)
            np.subtract.at(
                token_weights.reshape(-1), active_docs * num_topics + old_topics, 1.0
            )
            np.subtract.at(flat_doc_counts, old_topics * stride + active_docs, 1.0)
            weights = other_counts[:, :num_active] + counts
            np.divide(counts, weights, out=weights)
            weights *= token_weights.T
            new_topics = _sample_categorical_transposed(
                weights, uniforms[token_indices]
            )
            (unshared,) = (rows >= num_shared_rows).nonzero()
            row_offsets = rows[unshared] * num_topics
            np.subtract.at(flat_term_weights, row_offsets + old_topics[unshared], 1.0)
            np.add.at(flat_term_weights, row_offsets + new_topics[unshared], 1.0)
        else:
            new_topics = _sample_categorical_transposed(
                np.multiply(counts, term_weights.take(rows, 0).T, order="C"),
                uniforms[token_indices],
            )
            np.subtract.at(flat_doc_counts, old_topics * stride + active_docs, 1.0)
        np.add.at(flat_doc_counts, new_topics * stride + active_docs, 1.0)
        topics[token_indices] = new_topics

    # Sample the remaining tokens of the few longest documents one at a time.
    for doc_index in np.flatnonzero(lengths[:num_tail_docs] > num_steps):
        remaining = slice(
            starts[doc_index] + num_steps, starts[doc_index] + lengths[doc_index]
        )
        unique_rows, rows = np.unique(term_rows[remaining], return_inverse=True)
        weights = term_weights[unique_rows].tolist()
        tail = zip(
            topics[remaining].tolist(),
            uniforms[remaining].tolist(),
            (weights[i] for i in rows.tolist()),
        )
        counts = doc_counts[:, doc_index].tolist()
        sampled = (
            _sample_training_tail(tail, counts, other_counts[:, doc_index].tolist())
            if is_training
            else _sample_inference_tail(tail, counts)
        )
        topics[remaining] = list(sampled)
    return topics


def _sample_categorical_transposed(
    weights: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Compute :func:`sample_categorical` for ``weights.T``. May overwrite ``weights``."""
    if len(uniforms) < MIN_DOCUMENTS_PER_ADDITION:
        return sample_categorical(weights.T, uniforms)
    for prev_row, row in pairwise(weights):
        row += prev_row
    below_threshold = weights[:-1] < uniforms * weights[-1]
    return below_threshold.view(np.uint8).sum(
        axis=0, dtype=np.min_scalar_type(len(weights))
    )


def _sample_training_tail(tail, counts: list[float], other_counts: list[float]):
    ratios = [
        count / (other_count + count)
        for count, other_count in zip(counts, other_counts)
    ]
    for old_topic, uniform, term_weights in tail:
        term_weights[old_topic] -= 1
        counts[old_topic] -= 1
        ratios[old_topic] = counts[old_topic] / (
            other_counts[old_topic] + counts[old_topic]
        )
        cumulative = list(accumulate(map(mul, term_weights, ratios)))
        new_topic = bisect_left(cumulative, uniform * cumulative[-1])
        term_weights[new_topic] += 1
        counts[new_topic] += 1
        ratios[new_topic] = counts[new_topic] / (
            other_counts[new_topic] + counts[new_topic]
        )
        yield new_topic


def _sample_inference_tail(tail, counts: list[float]):
    for old_topic, uniform, term_weights in tail:
        cumulative = list(accumulate(map(mul, term_weights, counts)))
        new_topic = bisect_left(cumulative, uniform * cumulative[-1])
        counts[old_topic] -= 1
        counts[new_topic] += 1
        yield new_topic
