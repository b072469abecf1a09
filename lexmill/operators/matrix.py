"""Build the sparse document-term matrix of n-gram counts, as row vectors or COO entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, sort_array

from lexmill.operators.corpus import TextCorpus
from lexmill.operators.packed_matrix import PackedMatrix, pack_vectors, unpack_vectors
from lexmill.plans.numbering import number_rows
from lexmill.plans.projections import with_column_no_pushdown


def index_rows(documents: DataFrame, *order_cols: str) -> DataFrame:
    """Add a consecutive, zero-based ``row_id``, ordered by ``order_cols`` (default ``line_id``)."""
    return number_rows(documents, list(order_cols or ["line_id"]), "row_id")


def row_labels(documents: DataFrame) -> DataFrame:
    """Return the ``row_id`` and ``label`` of every document, including those with no terms."""
    return documents.select("row_id", "label")


def count_vectors(
    corpus: TextCorpus, vocabulary: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each document's possibly empty sparse vector of sorted ``terms`` and ``counts``.

    Terms are counted within each row by run-length encoding the sorted ids. This is several times
    cheaper than exploding to one row per occurrence and grouping.
    """
    encoded_df = with_column_no_pushdown(
        corpus.encode(vocabulary, *extra_cols), "ids", sort_array("terms")
    )
    is_run_boundary = "i = 0 OR i = size(ids) OR ids[i] != ids[i - 1]"
    run_boundaries = expr(f"filter(sequence(0, size(ids)), i -> {is_run_boundary})")
    return with_column_no_pushdown(encoded_df, "edges", run_boundaries).select(
        corpus.key,
        *extra_cols,
        array_distinct("ids").alias("terms"),
        expr(
            "transform(slice(edges, 2, size(edges)), (stop, i) -> stop - edges[i]) AS counts"
        ),
    )


def to_coordinates(vectors: DataFrame) -> DataFrame:
    """Explode count vectors into coordinate (COO) entries with ``term_id`` and ``tf``."""
    entries_expr = "inline(arrays_zip(terms, counts)) AS (term_id, tf)"
    entries = vectors.selectExpr("* EXCEPT (terms, counts)", entries_expr)
    return entries.withColumn("tf", col("tf").cast("long"))


def term_frequency(corpus: TextCorpus, vocabulary: DataFrame) -> DataFrame:
    """Return the non-zero matrix entries: document key, ``term_id`` and term frequency ``tf``."""
    return to_coordinates(count_vectors(corpus, vocabulary))


def build_packed_matrix(corpus: TextCorpus, vocabulary: DataFrame) -> PackedMatrix:
    """Build a reusable :func:`term_frequency` matrix, storing only its compressed blocks."""
    blocks = pack_vectors(count_vectors(corpus, vocabulary))
    vectors = unpack_vectors(blocks)
    return PackedMatrix(to_coordinates(vectors), vectors, blocks)
