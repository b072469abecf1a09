"""Extract and encode a corpus's n-grams using its distinct words.

An n-gram never spans two words, and a corpus has far fewer distinct words than tokens. N-grams are
therefore extracted once per distinct word, and the results are joined back to the documents.
"""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    flatten,
    left,
    length,
    listagg,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    split,
    when,
)

from lexmill.functions.text import NGRAM_SIZES, hash_long_token, token_windows
from lexmill.kernels.repeats import count_repeats
from lexmill.plans.joins import (
    fits_broadcast,
    join_lookup,
    materialize_sized,
    select_hot_rows,
    table_bytes,
)
from lexmill.plans.partitioning import repartition_by_key, ensure_min_parallelism
from lexmill.plans.projections import with_column_no_pushdown
from lexmill.plans.workspace import materialize


class TextCorpus:
    """Documents with a ``text`` column of space-separated words and a unique ``key``."""

    def __init__(self, documents: DataFrame, key: str = "line_id"):
        self.documents = documents
        self.key = key

    @cached_property
    def size(self) -> int:
        """The number of documents."""
        return self.documents.count()

    @cached_property
    def words(self) -> DataFrame:
        """Each distinct ``word`` with its ``word_key``, ``df`` and ``occurrences``."""
        texts = ensure_min_parallelism(self.documents.select("text"))
        sorted_words = with_column_no_pushdown(
            texts, "words", sort_array(split("text", " "))
        )
        word_counts = (
            sorted_words.selectExpr("words", "posexplode(words) AS (pos, word)")
            .selectExpr("word", "NOT word <=> get(words, pos - 1) AS is_first")
            .groupBy("word")
            .agg(count_if("is_first").alias("df"), count("*").alias("occurrences"))
        )
        return materialize(
            repartition_by_key(word_counts, "word").withColumn(
                "word_key", hash_long_token("word")
            )
        )

    @cached_property
    def text_bytes(self) -> int:
        """The approximate total size of the texts in bytes."""
        return (
            self.words.selectExpr(
                "sum(occurrences * (octet_length(word) + 1))"
            ).first()[0]
            or 0
        )

    def word_ngrams(self) -> DataFrame:
        """Explode :attr:`words` into one row per occurrence of an n-gram ``term``."""
        return explode_ngrams(self.words)

    def repeated_ngrams(self) -> DataFrame:
        """Return each ``term`` that occurs more than once among any document's distinct words.

        ``repeats`` sums the occurrences after the first in each document. Repeats are counted
        within each partition, without a vocabulary. Rows that share a key form one document.
        """
        words = array_distinct(split(make_valid_utf8("text"), " "))
        texts = ensure_min_parallelism(
            self.documents.select(self.key, "text").filter("text IS NOT NULL")
        )
        texts = texts.withColumn("text", array_join(words, " "))
        if not self.documents.groupBy(self.key).count().filter("count > 1").isEmpty():
            texts = texts.groupBy(self.key).agg(listagg("text", " ").alias("text"))

        def count_partition_repeats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from count_repeats(batch["text"], NGRAM_SIZES)

        partial_counts = texts.select("text").mapInArrow(
            count_partition_repeats, "term string, repeats long"
        )
        return partial_counts.groupBy("term").agg(F.sum("repeats").alias("repeats"))

    def look_up_tokens(self, word_lookup: DataFrame, *extra_cols: str) -> DataFrame:
        """Left-join the tokens to ``word_lookup`` on ``word_key``.

        Returns one row per token, and at least one per document, with the document's key and
        ``extra_cols``. Lookup columns are null for unmatched tokens. The result stays partitioned
        by document unless ``word_lookup`` is very large.
        """
        return self._look_up(*materialize_sized(word_lookup), extra_cols)

    def encode(
        self, vocabulary: DataFrame, *extra_cols: str, size: int | None = None
    ) -> DataFrame:
        """Return each document's key, ``extra_cols`` and a possibly empty ``terms`` array.

        ``terms`` holds the ``term_id`` of every vocabulary n-gram occurrence, in arbitrary order.
        ``size`` is an upper bound on the vocabulary's size in bytes, if known.
        """
        size = (
            table_bytes(vocabulary.select("term", "term_id")) if size is None else size
        )
        word_lookup, lookup_bytes = materialize_sized(
            encode_terms(self.word_ngrams(), vocabulary, size)
            .groupBy("word_key")
            .agg(collect_list("term_id").alias("terms"))
        )
        spark = self.documents.sparkSession
        if fits_broadcast(spark, lookup_bytes) or not fits_broadcast(spark, size):
            tokens = self._look_up(word_lookup, lookup_bytes, extra_cols)
        else:
            tokens = self._encode_in_place(word_lookup, vocabulary, extra_cols)
        documents = tokens.groupBy(self.key, *extra_cols)
        return documents.agg(flatten(collect_list("terms")).alias("terms"))

    def _tokens(self, extra_cols: tuple[str, ...]) -> DataFrame:
        texts = self.documents.select(self.key, *extra_cols, "text")
        documents = repartition_by_key(texts, self.key, self.text_bytes)
        tokens = documents.withColumn("word", explode_outer(split("text", " ")))
        return tokens.select(
            self.key, *extra_cols, "word", hash_long_token("word").alias("word_key")
        )

    def _uses(self) -> DataFrame:
        return self.words.selectExpr("word_key", "occurrences AS uses")

    def _look_up(
        self, word_lookup: DataFrame, size: int, extra_cols: tuple[str, ...]
    ) -> DataFrame:
        tokens = self._tokens(extra_cols).drop("word")
        return join_lookup(
            tokens, word_lookup, "word_key", "left", size=size, uses=self._uses()
        )

    def _encode_in_place(
        self, word_lookup: DataFrame, vocabulary: DataFrame, extra_cols: tuple[str, ...]
    ) -> DataFrame:
        """Look up the most frequent words and join the other words' n-grams to the vocabulary.

        The word table grows with the corpus but a pruned vocabulary does not, so broadcasting the
        vocabulary avoids shuffling tokens. The caller must check that it fits in a broadcast.
        """
        all_words = self._uses().join(word_lookup, "word_key", "left")
        hot_words = select_hot_rows(
            all_words.withColumn("terms", coalesce("terms", array()))
        )
        tokens = self._tokens(extra_cols).join(hot_words, "word_key", "left")
        fallback_tokens = tokens.withColumn(
            "word", when(col("terms").isNull(), col("word"))
        )
        term_ids = broadcast(vocabulary.select("term", array("term_id").alias("found")))
        joined_df = explode_ngrams(fallback_tokens, outer=True).join(
            term_ids, "term", "left"
        )
        return joined_df.withColumn("terms", coalesce("terms", "found"))


def explode_ngrams(
    words: DataFrame, sizes: range = NGRAM_SIZES, outer: bool = False
) -> DataFrame:
    """Explode the ``word`` column into one row per occurrence of an n-gram ``term``.

    With ``outer``, a word with no n-grams still produces one row.
    """
    explode = explode_outer if outer else F.explode
    return (
        words.withColumn("_window", explode(token_windows("word", sizes[0], sizes[-1])))
        .withColumn("_length", explode(sequence(lit(sizes[0]), length("_window"))))
        .select(*words.columns, left("_window", "_length").alias("term"))
    )


def encode_terms(
    terms: DataFrame, vocabulary: DataFrame, size: int | None = None
) -> DataFrame:
    """Add the ``term_id`` of each ``term`` and drop out-of-vocabulary terms."""
    return join_lookup(terms, vocabulary.select("term", "term_id"), "term", size=size)
