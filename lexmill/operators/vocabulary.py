"""Character n-gram statistics, vocabulary pruning and term indexing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from lexmill.functions.text import tokenize
from lexmill.operators.cleaning import SECTION_LABELS
from lexmill.operators.corpus import TextCorpus, explode_ngrams
from lexmill.plans.groups import top_per_group
from lexmill.plans.joins import join_lookup, materialize_sized
from lexmill.plans.numbering import number_rows
from lexmill.plans.partitioning import repartition_evenly, ensure_min_parallelism
from lexmill.plans.workspace import materialize


@dataclass(frozen=True)
class FrequencyBand:
    """Exclusive document frequency bounds for a vocabulary: ``above < df < below``.

    To avoid an empty vocabulary on a small corpus, the lower bound is capped at the document
    count divided by ``one_in``. Set ``one_in=None`` to disable the cap.
    """

    above: int = 1_000
    below: int = 1_000_000
    one_in: int | None = 20

    def lower_bound(self, num_documents: int) -> float:
        """Return the exclusive lower bound on ``df`` for a corpus of the given size."""
        return (
            min(self.above, num_documents / self.one_in) if self.one_in else self.above
        )

    def admits(self, num_documents: int) -> Column:
        """Return a predicate that checks whether the ``df`` column is within the band."""
        return (col("df") > self.lower_bound(num_documents)) & (col("df") < self.below)


DEFAULT_BAND = FrequencyBand()


def term_statistics(
    corpus: TextCorpus,
    above: float = 0,
    below: float = math.inf,
    ngrams: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ``df`` and ``occurrences`` of each ``term`` with ``above < df < below``.

    Summing ``df`` over a term's words overcounts documents in which the term repeats.
    Subtracting those repeats gives the exact value without exploding documents into n-grams.
    ``ngrams`` may be a subset of the corpus's word n-grams, with all rows of each included term.
    """
    terms = _filter_by_df_bounds(
        corpus.word_ngrams() if ngrams is None else ngrams, above, below
    )
    statistics = terms.join(
        corpus.repeated_ngrams().hint("merge"), "term", "left"
    ).selectExpr(
        "term",
        "if(at_least < at_most, at_most - coalesce(repeats, 0), at_least) AS df",
        "occurrences",
    )
    return statistics.filter((col("df") > above) & (col("df") < below))


def frequent_terms(corpus: TextCorpus, above: float) -> DataFrame:
    """Compute :func:`term_statistics` for ``df > above``, pruning rare terms before grouping."""
    return term_statistics(corpus, above, ngrams=heavy_hitter_ngrams(corpus, above))


def heavy_hitter_ngrams(
    corpus: TextCorpus, above: float, num_buckets: int = 2**17
) -> DataFrame:
    """Return the word n-grams in hash buckets whose total ``df`` exceeds ``above``.

    A bucket's total is an upper bound for each of its terms, so no frequent term is dropped. Each
    task shuffles at most one partial sum per bucket, regardless of term cardinality.
    """
    hashed = corpus.word_ngrams().withColumn(
        "bucket", pmod(xxhash64("term"), lit(num_buckets))
    )
    bucket_totals = hashed.groupBy("bucket").agg(F.sum("df").alias("bound"))
    heavy_buckets = bucket_totals.filter(col("bound") > above).select("bucket")
    return join_lookup(
        hashed, heavy_buckets, "bucket", "left_semi", size=16 * num_buckets
    ).drop("bucket")


def document_frequency(corpus: TextCorpus) -> DataFrame:
    """Return each ``term`` with ``df``, the number of documents that contain it."""
    return term_statistics(corpus).drop("occurrences")


def merge_frequencies(*frequencies: DataFrame) -> DataFrame:
    """Sum the ``df`` of each ``term`` across disjoint sets of documents."""
    return (
        reduce(DataFrame.unionByName, frequencies)
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )


def prune_vocabulary(
    frequencies: DataFrame, num_documents: int, band: FrequencyBand = DEFAULT_BAND
) -> DataFrame:
    """Keep the terms whose ``df`` is within ``band`` for a corpus of the given size."""
    return frequencies.filter(band.admits(num_documents))


def index_vocabulary(frequencies: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive ``term_id`` values, ordered by ascending ``df`` and then ``term``."""
    indexed = number_rows(frequencies, ["df", "term"], "term_id")
    return indexed.withColumn("term_id", (col("term_id") + first_id).cast("int"))


def terms_in_band(corpus: TextCorpus, band: FrequencyBand = DEFAULT_BAND) -> DataFrame:
    """Return ``term``, ``df`` and ``occurrences`` for the n-grams within ``band``."""
    return term_statistics(corpus, band.lower_bound(corpus.size), band.below)


def build_vocabulary(
    corpus: TextCorpus, band: FrequencyBand = DEFAULT_BAND
) -> DataFrame:
    """Build the indexed vocabulary: ``term_id``, ``term``, ``df`` and ``occurrences``."""
    return index_vocabulary(terms_in_band(corpus, band))


def extend_vocabulary(
    vocabulary: DataFrame,
    frequencies: DataFrame,
    num_documents: int,
    band: FrequencyBand = DEFAULT_BAND,
) -> DataFrame:
    """Update a vocabulary after the corpus has grown, preserving existing ``term_id`` values.

    Existing terms get a ``status`` of ``kept`` or ``retired``. New terms within the band are
    marked ``added`` and assigned the next available ids.
    """
    joined = join_lookup(
        frequencies, vocabulary.select("term", "term_id"), "term", "left"
    )
    in_band = band.admits(num_documents)
    is_new = col("term_id").isNull()
    status = when(is_new, "added").when(in_band, "kept").otherwise("retired")
    terms = materialize(joined.filter(in_band | ~is_new).withColumn("status", status))
    new_terms = index_vocabulary(
        terms.filter(is_new).drop("term_id"), first_id=vocabulary.count()
    )
    return new_terms.unionByName(terms.filter(~is_new))


def frequency_bands(corpus: TextCorpus) -> DataFrame:
    """Count terms, matrix cells and occurrences per power-of-two ``df`` band.

    ``terms_from`` and ``cells_from`` are cumulative totals over the band and all higher bands.
    """
    bands = (
        term_statistics(corpus)
        .groupBy(expr("shiftleft(1L, length(bin(df)) - 1) AS df_from"))
        .agg(
            count("*").alias("terms"),
            F.sum("df").alias("cells"),
            F.sum("occurrences").alias("occurrences"),
        )
    )
    # An unpartitioned window is safe here because there are at most 63 bands.
    window = Window.orderBy(desc("df_from"))
    return bands.withColumns(
        {
            "terms_from": F.sum("terms").over(window),
            "cells_from": F.sum("cells").over(window),
        }
    )


def distinctive_terms(
    corpus: TextCorpus,
    labels: Sequence[str] = SECTION_LABELS,
    top_n: int = 50,
    band: FrequencyBand = DEFAULT_BAND,
) -> DataFrame:
    """Return the ``top_n`` vocabulary terms for each label, ranked by purity.

    Purity is the fraction of a term's documents that have the label. ``lift`` is purity divided
    by the label's share of all documents.
    """
    label_counts = [count_if(col("label") == label) for label in labels]
    num_documents, *label_totals = corpus.documents.agg(
        count("*"), *label_counts
    ).first()
    entries = [
        struct(
            lit(label).alias("label"),
            label_df.alias("label_df"),
            lit(size).alias("size"),
        )
        for label, label_df, size in zip(labels, label_counts, label_totals)
    ]
    terms, size = _index_candidate_terms(
        corpus.word_ngrams(), band.lower_bound(num_documents), band.below
    )
    frequencies = (
        _document_terms(corpus, terms, size, "label")
        .groupBy("term_id")
        .agg(count("*").alias("df"), array(*entries).alias("entries"))
        .join(terms, "term_id")
    )
    candidates = (
        prune_vocabulary(frequencies, num_documents, band)
        .select("term", "df", inline("entries"))
        .filter("label_df > 0")
    )
    purity = col("label_df") / col("df")
    top_terms = top_per_group(
        candidates, ["label"], [purity.desc(), desc("label_df"), "term"], top_n
    )
    lift = purity / (col("size") / num_documents)
    return top_terms.select(
        "label", "place", "term", "label_df", "df", lift.alias("lift")
    )


def estimate_distinct_ngrams(documents: DataFrame, precision: int = 15) -> DataFrame:
    """Count ``occurrences`` and estimate ``distinct_terms`` per ``label`` and ``gram_length``.

    Rows with a null label are totals over all documents. The HyperLogLog sketches have
    ``2**precision`` registers; the default gives a standard error of 0.6%.
    """
    terms = ngrams_by_label(documents)
    sketches = terms.groupBy("label", length("term").alias("gram_length")).agg(
        F.sum("occurrences").alias("occurrences"),
        hll_sketch_agg("term", precision).alias("sketch"),
    )
    grouping_sets = [["label", "gram_length"], ["gram_length"]]
    return sketches.groupingSets(grouping_sets, "label", "gram_length").agg(
        F.sum("occurrences").alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
    )


def ngrams_by_label(documents: DataFrame) -> DataFrame:
    """Count word ``occurrences`` per ``label``, then explode each word into its n-grams."""
    words = ensure_min_parallelism(documents.select("label", "text")).withColumn(
        "word", explode(tokenize("text"))
    )
    word_counts = words.groupBy("label", "word").agg(count("*").alias("occurrences"))
    return explode_ngrams(repartition_evenly(word_counts))


def _filter_by_df_bounds(ngrams: DataFrame, above: float, below: float) -> DataFrame:
    """Return the terms whose document frequency could be between ``above`` and ``below``.

    A term's ``df`` is bounded by the maximum (``at_least``) and the sum (``at_most``) of its words'
    frequencies. Word counts alone are therefore enough to prune the long tail and, in a large
    corpus, all n-grams of common words.
    """
    bounds = ngrams.groupBy("term").agg(
        F.max("df").alias("at_least"),
        F.sum("df").alias("at_most"),
        F.sum("occurrences").alias("occurrences"),
    )
    return bounds.filter((col("at_most") > above) & (col("at_least") < below))


def _index_candidate_terms(
    ngrams: DataFrame, above: float, below: float
) -> tuple[DataFrame, int]:
    """Return the :func:`_filter_by_df_bounds` result with temporary ids, and its size in bytes."""
    candidates = _filter_by_df_bounds(ngrams, above, below)
    return materialize_sized(
        candidates.withColumn("term_id", monotonically_increasing_id())
    )


def _document_terms(
    corpus: TextCorpus, terms: DataFrame, size: int, *extra_cols: str
) -> DataFrame:
    encoded = corpus.encode(terms, *extra_cols, size=size)
    return encoded.select(
        *extra_cols, explode(array_distinct("terms")).alias("term_id")
    )
