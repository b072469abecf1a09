"""Word tokens for topic models: replacements, stop words, vocabulary and encoding.

These operators use a table with one row per token: the document key, ``term`` and the token
position ``pos``. The table is partitioned by document key, so grouping tokens by document does
not require a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    split,
    struct,
)

from lexmill.functions.text import MIN_WORD_LENGTH, filter_short_tokens, tokenize
from lexmill.operators.corpus import encode_terms
from lexmill.operators.vocabulary import index_vocabulary
from lexmill.plans.groups import top_per_group
from lexmill.plans.joins import join_lookup
from lexmill.plans.partitioning import repartition_by_key
from lexmill.plans.workspace import materialize


@dataclass(frozen=True)
class WordLists:
    """The ``replacements`` (``term``, ``replacement``) and ``stopwords`` (``term``) to apply."""

    replacements: DataFrame
    stopwords: DataFrame


def word_tokens(text: Column | str = "text") -> Column:
    """Split text on spaces and keep words of two or more characters."""
    return filter_short_tokens(tokenize(text))


def explode_tokens(documents: DataFrame, key: str = "line_id") -> DataFrame:
    """Explode the ``text`` column into one row per token. ``key`` must be unique per document."""
    partitioned = repartition_by_key(documents.select(key, "text"), key)
    tokens = partitioned.select(
        key, posexplode(split("text", " ")).alias("pos", "term")
    )
    return tokens.filter(length("term") >= MIN_WORD_LENGTH)


def collect_in_text_order(col_name: str) -> Column:
    """Return an aggregate that collects a column into an array ordered by token position."""
    return sort_array(collect_list(struct("pos", col_name)))[col_name]


def replace_terms(tokens: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace whole tokens in a single, non-recursive pass and add a ``changed`` flag."""
    joined = join_lookup(
        tokens, replacements.select("term", "replacement"), "term", "left"
    )
    new_term = coalesce("replacement", "term")
    replaced = joined.withColumns(
        {"term": new_term, "changed": new_term != col("term")}
    )
    return replaced.drop("replacement")


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens that exactly match a stop word."""
    return join_lookup(tokens, stopwords, "term", "left_anti")


def content_tokens(
    documents: DataFrame, word_lists: WordLists, key: str = "line_id"
) -> DataFrame:
    """Tokenize documents, apply replacements and then remove stop words."""
    replaced = replace_terms(explode_tokens(documents, key), word_lists.replacements)
    return remove_stopwords(replaced, word_lists.stopwords).select(key, "pos", "term")


def with_hit_counts(word_list: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a ``hits`` column with the number of tokens that match each ``term`` in a word list."""
    tokens = documents.select(explode(word_tokens()).alias("term"))
    matched = join_lookup(tokens, word_list.select("term"), "term", "left_semi")
    counts = matched.groupBy("term").count()
    hits = coalesce("count", lit(0)).alias("hits")
    return word_list.join(counts, "term", "left").select(*word_list.columns, hits)


def word_vocabulary(tokens: DataFrame, key: str = "line_id") -> DataFrame:
    """Build an unpruned word vocabulary with ``term_id``, ``df`` and ``occurrences``."""
    return index_vocabulary(_word_statistics(_word_frequency(tokens, key)))


def encode_corpus(
    tokens: DataFrame, vocabulary: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Encode each document as its key and ``terms``, an array of term ids in text order.

    Documents with no in-vocabulary tokens are omitted.
    """
    encoded = encode_terms(tokens, vocabulary)
    return encoded.groupBy(key).agg(_collect_ids_in_text_order().alias("terms"))


def encode_new_text(
    documents: DataFrame,
    word_lists: WordLists,
    vocabulary: DataFrame,
    unknown_id: int,
    key: str,
) -> DataFrame:
    """Replace ``text`` with ``terms``, the ids of its content words in a fixed vocabulary.

    Out-of-vocabulary words map to ``unknown_id``. Documents with no words get an empty array.
    """
    tokens = content_tokens(documents, word_lists, key)
    term_ids = vocabulary.select("term", "term_id")
    indexed = join_lookup(tokens, term_ids, "term", "left").fillna(
        {"term_id": unknown_id}
    )
    encoded = indexed.groupBy(key).agg(_collect_ids_in_text_order().alias("terms"))
    joined = documents.drop("text").join(encoded.hint("merge"), key, "left")
    return joined.withColumn("terms", coalesce("terms", array()))


def extract_keywords(
    tokens: DataFrame, num_documents: int, key: str = "line_id", top_n: int = 5
) -> DataFrame:
    """Return each document's top words by TF-IDF ``weight``: ``tf * ln(num_documents / df)``."""
    term_freqs = _word_frequency(tokens, key)
    doc_freqs = materialize(_word_statistics(term_freqs).select("term", "df"))
    weighted = join_lookup(term_freqs, doc_freqs, "term").withColumn(
        "weight", col("tf") * log(num_documents / col("df"))
    )
    top_terms = top_per_group(
        weighted, [key], [F.round("weight", 9).desc(), "term"], top_n
    )
    return top_terms.select(key, "place", "term", "tf", "weight")


def _collect_ids_in_text_order() -> Column:
    """Collect ``term_id`` values by position, like :func:`collect_in_text_order`.

    Each position and id are packed into a long, which is faster to collect and sort than a struct.
    """
    packed_token = "shiftleft(bigint(pos), 32) | (int(term_id) & 4294967295L)"
    unpack_id = "token -> int(shiftright(shiftleft(token, 32), 32))"
    return expr(f"transform(sort_array(collect_list({packed_token})), {unpack_id})")


def _word_frequency(tokens: DataFrame, key: str) -> DataFrame:
    return tokens.groupBy(key, "term").agg(count("*").alias("tf"))


def _word_statistics(term_freqs: DataFrame) -> DataFrame:
    return term_freqs.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("occurrences")
    )
