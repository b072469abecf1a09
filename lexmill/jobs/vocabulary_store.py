"""A persistent n-gram vocabulary with incremental updates and stable term IDs."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.corpus import TextCorpus
from lexmill.operators.vocabulary import (
    DEFAULT_BAND,
    FrequencyBand,
    document_frequency,
    extend_vocabulary,
    merge_frequencies,
    prune_vocabulary,
)
from lexmill.sources.versions import VersionedFolder

FREQUENCIES_SCHEMA = "term string, df long"
VOCABULARY_SCHEMA = "term_id int, term string, df long, status string"
MAX_PARTS = 16


class FrequencyStore:
    """Stores unpruned document frequencies and the total document count.

    Nothing is pruned, so initially rare terms keep their full counts and earlier text never needs
    reprocessing. Each batch appends only its own counts as a new part. Parts are summed on read
    and compacted into one when their number would exceed ``MAX_PARTS``.
    """

    def __init__(
        self, spark: SparkSession, path: str, band: FrequencyBand = DEFAULT_BAND
    ):
        self._versions = VersionedFolder(spark, path)
        self.band = band

    def documents(self) -> int:
        """Return the number of documents merged so far."""
        return self._versions.facts().get("documents", 0)

    def frequencies(self) -> DataFrame:
        """Return every ``term`` seen so far with its document frequency, ``df``."""
        return merge_frequencies(self._read_parts(self._parts()))

    def terms_in_band(self) -> DataFrame:
        """Return the document frequencies of terms currently within the frequency band."""
        return prune_vocabulary(self.frequencies(), self.documents(), self.band)

    def merge(self, source: str, batch: TextCorpus, batch_id: int = 0) -> bool:
        """Merge a batch's counts and return whether it was applied.

        The batch is skipped if one with the same or a higher ID was already merged from ``source``.
        """
        last_batch_ids = self._versions.facts().get("delivered", {})
        if batch_id <= last_batch_ids.get(source, -1):
            return False
        total_docs = self.documents() + batch.size
        prior_parts, part = self._parts(), document_frequency(batch)
        if len(prior_parts) >= MAX_PARTS:
            prior_parts, part = [], merge_frequencies(
                self._read_parts(prior_parts), part
            )
        metadata = {
            "documents": total_docs,
            "earlier": prior_parts,
            "delivered": {**last_batch_ids, source: batch_id},
        }
        self._versions.add(lambda path: self._write(path, part, metadata), metadata)
        return True

    def _parts(self) -> list[str]:
        current = self._versions.current()
        return [*current.facts["earlier"], current.name] if current else []

    def _read_parts(self, names: list[str]) -> DataFrame:
        return self._versions.read_across(names, "frequencies", FREQUENCIES_SCHEMA)

    def _write(self, path: str, part: DataFrame, metadata: dict) -> None:
        part.write.parquet(f"{path}/frequencies")


class VocabularyStore(FrequencyStore):
    """Stores frequencies and a vocabulary with stable term IDs, so existing vectors stay valid."""

    def vocabulary(self) -> DataFrame:
        """Return every term that was ever in the band, with its ``status`` as of the last batch."""
        return self._versions.read_or_empty("vocabulary", VOCABULARY_SCHEMA)

    def _write(self, path: str, part: DataFrame, metadata: dict) -> None:
        super()._write(path, part, metadata)
        parts = self._read_parts([*metadata["earlier"], posixpath.basename(path)])
        frequencies = merge_frequencies(parts)
        extended = extend_vocabulary(
            self.vocabulary(), frequencies, metadata["documents"], self.band
        )
        extended.write.parquet(f"{path}/vocabulary")
