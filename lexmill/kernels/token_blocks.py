"""Documents and topic assignments, packed into blocks once and reused across Gibbs sweeps."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lexmill.kernels.arrays import serialize_batch, flatten, from_bytes
from lexmill.kernels.tokens import Tokens, split_batch

BLOCK_SCHEMA = pa.schema(
    {
        "documents": pa.binary(),
        "rows": pa.binary(),
        "shared": pa.int32(),
        "topics": pa.binary(),
    }
)
# Limit on documents times topics per block, so that one step's weights fit in the CPU cache.
WEIGHTS_PER_STEP = 2**15


class TokenBlock:
    """A deserialized ``BLOCK_SCHEMA`` row.

    Tokens hold row indices from :meth:`Tokens.weight_rows` instead of term IDs. For each weight
    row, ``terms`` gives its term ID and ``places`` its index in the corpus vocabulary.
    """

    def __init__(self, packed: pa.RecordBatch):
        self._packed = packed
        self.documents = from_bytes(packed["documents"][0])
        self.tokens = Tokens(self.documents)
        self.shared = packed["shared"][0].as_py()
        self.terms, self.places = (
            column.to_numpy() for column in from_bytes(packed["rows"][0])
        )
        self.topics = from_bytes(packed["topics"][0])["topic"].to_numpy()

    def with_topics(self, topics: np.ndarray) -> pa.RecordBatch:
        """Return the packed row with its topic assignments replaced by ``topics``."""
        other_columns = self._packed.drop_columns("topics").columns
        return pa.record_batch(
            [*other_columns, [_serialize_topics(topics)]], schema=BLOCK_SCHEMA
        )

    def unpack(self) -> pa.RecordBatch:
        """Return the original documents with their ``topics`` as the last column."""
        terms = self.tokens.per_document(self.terms[self.tokens.terms])
        topics = self.tokens.per_document(self.topics.astype(np.int32))
        return _with_terms(self.documents, terms).append_column("topics", topics)


def pack_tokens(
    batches: Iterable[pa.RecordBatch],
    vocabulary: np.ndarray,
    num_topics: int,
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of up to about ``block_size`` tokens. ``vocabulary`` must be sorted."""
    max_docs = max(WEIGHTS_PER_STEP // num_topics, 1)
    for batch in batches:
        for chunk in split_batch(batch, block_size):
            for doc_indices in np.array_split(
                np.arange(len(chunk)), -(-len(chunk) // max_docs)
            ):
                yield _pack_block(chunk.take(doc_indices), vocabulary, num_topics)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Deserialize the blocks produced by :func:`pack_tokens`."""
    return (
        TokenBlock(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _pack_block(
    batch: pa.RecordBatch, vocabulary: np.ndarray, num_topics: int
) -> pa.RecordBatch:
    tokens = Tokens(batch)
    terms, rows, num_shared_rows = tokens.weight_rows()
    rows = tokens.per_document(rows.astype(np.min_scalar_type(len(terms))))
    vocab_indices = np.searchsorted(vocabulary, terms).astype(np.int32)
    block = {
        "documents": serialize_batch(_with_terms(batch.drop_columns("topics"), rows)),
        "rows": serialize_batch(
            pa.record_batch({"term": terms, "place": vocab_indices})
        ),
        "shared": num_shared_rows,
        "topics": _serialize_topics(
            flatten(batch["topics"]).astype(np.min_scalar_type(num_topics))
        ),
    }
    return pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)


def _serialize_topics(topics: np.ndarray) -> bytes:
    return serialize_batch(pa.record_batch({"topic": topics}))


def _with_terms(batch: pa.RecordBatch, terms: pa.ListArray) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("terms"), "terms", terms)
