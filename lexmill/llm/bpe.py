"""Byte-level BPE encoding and decoding with a given rank table."""

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from lexmill.kernels.arrays import flatten, lengths_to_offsets, unflatten
from lexmill.llm.batches import iter_slices, text_or_empty, with_arrow_columns
from lexmill.llm.merges import NO_TOKEN, PairTable, merge_pieces
from lexmill.llm.pieces import SPLIT_PATTERN, split_pieces
from lexmill.llm.words import binary_array, concat_bytes, concat_ranges
from lexmill.plans.partitioning import ensure_min_parallelism

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
PACKED_ID = np.dtype("<u4")
# BPE merges run once per distinct piece per slice, so use larger slices than the default.
ENCODED_SLICE_BYTES = 3 * 2**20
# Only merging benefits from large slices. Pre-tokenization and ID gathering use this smaller size.
SPLIT_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by ID, single-byte token IDs and the merge table."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary that uses the ranks as token IDs."""
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if None in byte_ids or len(tokens_by_id) < len(ranks):
            raise ValueError(
                "a vocabulary needs all 256 single bytes, and distinct ranks"
            )
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        return cls(tokens, np.array(byte_ids, np.int32), PairTable.of(ranks), pattern)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with a base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text."""
        unique_pieces, chunks = self._distinct_pieces(texts)
        ids, offsets = self._encode_pieces(unique_pieces)
        lengths = np.diff(offsets)
        id_chunks = []
        counts = []
        for codes, text_offsets in chunks:
            id_chunks.append(ids[concat_ranges(offsets[codes], lengths[codes])])
            counts.append(np.diff(lengths_to_offsets(lengths[codes])[text_offsets]))
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(counts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode token IDs to the bytes of each text. Inverse of :meth:`encode`."""
        all_in_range = np.all((ids >= 0) & (ids < len(self.tokens)))
        if not all_in_range or (tokens := self.tokens.take(ids)).null_count:
            raise ValueError("an id is not in the vocabulary")
        data, byte_offsets = concat_bytes(tokens)
        return binary_array(data, byte_offsets[offsets])

    def _distinct_pieces(self, texts: pa.Array) -> tuple[pa.Array, list[tuple]]:
        """Return the distinct pieces, plus each slice's dictionary codes and text offsets."""
        chunks = [texts[rows] for rows in iter_slices(texts, SPLIT_SLICE_BYTES)] or [
            texts
        ]
        pieces, text_offsets = zip(
            *(split_pieces(chunk, self.pattern) for chunk in chunks)
        )
        encoded = pa.concat_arrays(pieces).dictionary_encode()
        codes = np.split(
            encoded.indices.to_numpy(), np.cumsum(list(map(len, pieces)))[:-1]
        )
        return encoded.dictionary, list(zip(codes, text_offsets))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = concat_bytes(pieces)
        merged_ids = merge_pieces(self.byte_ids[data], offsets, self.pairs)
        # A piece in the vocabulary encodes to that token, even if no merge sequence produces it.
        piece_ids = pc.index_in(pieces, self.tokens).fill_null(NO_TOKEN).to_numpy()
        is_token = piece_ids != NO_TOKEN
        merged_ids[np.repeat(is_token, np.diff(offsets))] = NO_TOKEN
        merged_ids[offsets[:-1][is_token]] = piece_ids[is_token]
        token_positions = np.flatnonzero(merged_ids != NO_TOKEN)
        return merged_ids[token_positions], np.searchsorted(token_positions, offsets)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and add ``ids`` and ``n_tokens`` columns, without a shuffle.

    ``ids`` is an array, or a binary of little-endian uint32 values if ``packed`` is set. There are
    no special tokens. Null text is treated as an empty string and produces no IDs.
    """

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids, offsets = vocabulary.encode(texts)
        counts = np.diff(offsets)
        if not packed:
            return unflatten(ids, counts), counts
        data = ids.astype(PACKED_ID).view(np.uint8)
        return binary_array(data, offsets * PACKED_ID.itemsize), counts

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    text = text_or_empty("text")
    return with_arrow_columns(
        ensure_min_parallelism(documents),
        encode_batch,
        schema,
        text,
        slice_bytes=ENCODED_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``ids`` into a binary ``decoded`` column.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary ID raises an error.
    """
    packed = isinstance(encoded_df.schema["ids"].dataType, BinaryType)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        if packed:
            data, offsets = concat_bytes(ids)
            return [
                vocabulary.decode(data.view(PACKED_ID), offsets // PACKED_ID.itemsize)
            ]
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return [vocabulary.decode(flatten(ids), lengths_to_offsets(counts))]

    return with_arrow_columns(encoded_df, decode_batch, "decoded binary", col("ids"))
