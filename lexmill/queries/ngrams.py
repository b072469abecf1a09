"""Queries for character n-gram vocabularies, document-term matrices and their size estimates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, expr, size

from lexmill.functions import text
from lexmill.functions.vectors import format_sparse
from lexmill.jobs.vocabulary_store import VocabularyStore
from lexmill.operators import matrix, vocabulary
from lexmill.operators.corpus import TextCorpus
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.queries import inputs
from lexmill.queries.shared_sql import (
    LABELED_CTE,
    TAGGED_CTE,
    VOCABULARY_CTE,
    SECTION_LABELS_SQL,
    ngrams_sql,
    normalize_sql,
)
from lexmill.sources import exports
from lexmill.sources.tables import load_table


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to the labeled documents in file order."""
    return matrix.index_rows(inputs.load_labeled_documents(spark, data_dir))


NUMBERED_DOCUMENTS_SQL = f"WITH {LABELED_CTE} SELECT * FROM labeled"


def row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each matrix row."""
    return matrix.row_labels(_load_indexed_labels(spark, data_dir))


ROW_LABELS_SQL = f"WITH {LABELED_CTE} SELECT row_id, label FROM labeled"


def index_row_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix row labels, and return them with their source line IDs."""
    output = output or scratch_path(spark, "labels")
    indexed_labels = _load_indexed_labels(spark, data_dir)
    exports.write_labels(indexed_labels, output)
    return indexed_labels


ROW_ORIGINS_SQL = f"WITH {LABELED_CTE} SELECT row_id, line_id, label FROM labeled"


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled document's space-separated n-grams, ordered by length, then position."""
    grams = array_join(text.char_ngrams("text"), " ").alias("grams")
    return ensure_min_parallelism(
        inputs.load_labeled_documents(spark, data_dir)
    ).select("line_id", grams)


DOCUMENT_NGRAMS_SQL = f"""
    WITH {LABELED_CTE}
    SELECT line_id, coalesce(array_to_string(flatten([
        flatten([
            [substr(word, start, size) FOR start IN range(1, length(word) - size + 2)]
            FOR word IN string_split(text, ' ')])
        FOR size IN range(3, 11)]), ' '), '') AS grams
    FROM labeled"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency of each n-gram in the labeled corpus, without pruning."""
    return vocabulary.document_frequency(inputs.load_labeled_corpus(spark, data_dir))


DOCUMENT_FREQUENCIES_SQL = f"WITH {VOCABULARY_CTE} SELECT term, df FROM frequencies"


def prune_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n-grams within the document frequency bounds."""
    return vocabulary.terms_in_band(inputs.load_labeled_corpus(spark, data_dir)).drop(
        "occurrences"
    )


TERMS_IN_BAND_SQL = f"WITH {VOCABULARY_CTE} SELECT term, df FROM vocabulary"


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign term IDs to the pruned vocabulary in ascending order of document frequency."""
    return vocabulary.build_vocabulary(
        inputs.load_labeled_corpus(spark, data_dir)
    ).drop("occurrences")


def ngram_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the pruned, indexed vocabulary."""
    output = output or scratch_path(spark, "vocabulary")
    terms = index_vocabulary(spark, data_dir)
    exports.write_vocabulary(terms, output)
    return terms


NGRAM_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary"


def free_text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an n-gram vocabulary from long, raw, unlabeled documents."""
    raw_documents = ensure_min_parallelism(
        load_table(spark, data_dir, "documents").dropna()
    )
    documents = materialize(
        raw_documents.withColumn("text", text.keep_letters_only("text"))
    )
    return vocabulary.build_vocabulary(TextCorpus(documents, "doc_id"))


FREE_TEXT_VOCABULARY_SQL = f"""
    WITH texts AS (
        SELECT doc_id, replace({normalize_sql("text")}, chr(9), ' ') AS text
        FROM documents WHERE text IS NOT NULL)
    SELECT (row_number() OVER (ORDER BY df, term) - 1)::INT AS term_id, * FROM (
        SELECT term, count(DISTINCT doc_id) AS df, count(*) AS occurrences
        FROM ({ngrams_sql("texts")}) GROUP BY term)
    WHERE df > (SELECT least(1000, count(*) / 20) FROM texts) AND df < 1000000"""


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each occurrence of a vocabulary n-gram as its term ID."""
    corpus = inputs.load_labeled_corpus(spark, data_dir)
    encoded = corpus.encode(vocabulary.build_vocabulary(corpus))
    return encoded.select("line_id", explode("terms").alias("term_id"))


ENCODED_OCCURRENCES_SQL = f"""
    WITH {VOCABULARY_CTE} SELECT line_id, term_id FROM grams JOIN vocabulary USING (term)"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary n-gram per labeled line."""
    corpus = inputs.load_labeled_corpus(spark, data_dir)
    return matrix.term_frequency(corpus, vocabulary.build_vocabulary(corpus))


TERM_FREQUENCIES_SQL = f"WITH {VOCABULARY_CTE} SELECT line_id, term_id, tf FROM cells"


def document_term_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the document-term matrix in gzipped coordinate (COO) format, and read it back."""
    output = output or scratch_path(spark, "matrix")
    entries = matrix.term_frequency(*inputs.load_rows_and_vocabulary(spark, data_dir))
    exports.write_matrix(entries, output, gzip=True)
    return exports.read_matrix(spark, output)


def to_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the count vectors into coordinate (COO) matrix entries."""
    return matrix.to_coordinates(
        matrix.count_vectors(*inputs.load_rows_and_vocabulary(spark, data_dir))
    )


MATRIX_CELLS_SQL = f"WITH {VOCABULARY_CTE} SELECT row_id, term_id, tf FROM cells"


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labeled sparse count vector per document, for use as classifier features."""
    vectors = matrix.count_vectors(
        *inputs.load_rows_and_vocabulary(spark, data_dir), "label"
    )
    vector_col = format_sparse("terms", "counts").alias("vector")
    return vectors.select("row_id", "label", size("terms").alias("n_terms"), vector_col)


COUNT_VECTORS_SQL = f"""
    WITH {VOCABULARY_CTE}
    SELECT row_id, label, count(term_id)::INT AS n_terms,
        coalesce(string_agg(term_id || ':' || tf, ' ' ORDER BY term_id), '') AS vector
    FROM labeled LEFT JOIN cells USING (row_id) GROUP BY ALL"""


def vectorize_new_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vectorize the tagged text with a saved vocabulary, and count out-of-vocabulary n-grams."""
    output = output or scratch_path(spark, "vocabulary")
    exports.write_vocabulary(index_vocabulary(spark, data_dir), output)
    documents = inputs.load_tagged_documents(spark, data_dir).withColumn(
        "n", text.ngram_count("text")
    )
    saved_vocabulary = exports.read_vocabulary(spark, output)
    vectors = matrix.count_vectors(TextCorpus(documents), saved_vocabulary, "n")
    known_count = expr("aggregate(counts, 0L, (total, tf) -> total + tf)")
    return vectors.select(
        "line_id",
        known_count.alias("n_known"),
        (col("n") - known_count).alias("n_unknown"),
        format_sparse("terms", "counts").alias("vector"),
    )


NEW_TEXT_VECTORS_SQL = f"""
    WITH {VOCABULARY_CTE}, {TAGGED_CTE},
    new_cells AS (
        SELECT line_id, term_id, count(*) AS tf
        FROM ({ngrams_sql("(SELECT line_id, text FROM tagged)")}) LEFT JOIN vocabulary USING (term)
        GROUP BY ALL)
    SELECT line_id, coalesce(sum(tf) FILTER (term_id IS NOT NULL), 0)::BIGINT AS n_known,
        coalesce(sum(tf) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown,
        coalesce(string_agg(term_id || ':' || tf, ' ' ORDER BY term_id), '') AS vector
    FROM tagged LEFT JOIN new_cells USING (line_id) GROUP BY line_id"""


def extend_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the labeled text's vocabulary, then merge in the tagged text, preserving term IDs."""
    output = output or scratch_path(spark, "vocabulary")
    store = VocabularyStore(spark, output)
    store.merge("labeled_lines", inputs.load_labeled_corpus(spark, data_dir))
    store.merge("tagged_lines", inputs.load_tagged_corpus(spark, data_dir))
    return store.vocabulary()


EXTENDED_VOCABULARY_SQL = f"""
    WITH {VOCABULARY_CTE}, {TAGGED_CTE},
    together AS (
        SELECT 0 AS batch, line_id, text FROM labeled
        UNION ALL SELECT 1, line_id, text FROM tagged),
    combined AS (
        SELECT term, count(DISTINCT (batch, line_id)) AS df
        FROM ({ngrams_sql("together")}) GROUP BY term),
    judged AS (
        SELECT term_id, term, combined.df, combined.df < 1000000
            AND combined.df > (SELECT least(1000, count(*) / 20) FROM together) AS in_band
        FROM combined LEFT JOIN vocabulary USING (term))
    SELECT term_id, term, df, if(in_band, 'kept', 'retired') AS status
    FROM judged WHERE term_id IS NOT NULL
    UNION ALL
    SELECT (row_number() OVER (ORDER BY df, term) - 1 + (SELECT count(*) FROM vocabulary))::INT,
        term, df, 'added'
    FROM judged WHERE term_id IS NULL AND in_band"""


def document_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary and matrix size by document frequency bucket, to help choose the bounds."""
    return vocabulary.frequency_bands(inputs.load_labeled_corpus(spark, data_dir))


FREQUENCY_BANDS_SQL = f"""
    WITH {VOCABULARY_CTE}
    SELECT *, (sum(terms) OVER upwards)::BIGINT AS terms_from,
        (sum(cells) OVER upwards)::BIGINT AS cells_from
    FROM (
        SELECT pow(2, floor(log2(df)))::BIGINT AS df_from, count(*) AS terms,
            sum(df)::BIGINT AS cells, sum(occurrences)::BIGINT AS occurrences
        FROM frequencies GROUP BY ALL)
    WINDOW upwards AS (ORDER BY df_from DESC)"""


def distinctive_section_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 n-grams by lift for each advert section."""
    return vocabulary.distinctive_terms(inputs.load_labeled_corpus(spark, data_dir))


DISTINCTIVE_TERMS_SQL = f"""
    WITH {VOCABULARY_CTE}
    SELECT label, (row_number() OVER (
            PARTITION BY label ORDER BY label_df / df DESC, label_df DESC, term))::INT AS place,
        term, label_df, df, label_df / df / share AS lift
    FROM (SELECT label, term, count(DISTINCT line_id) AS label_df FROM grams GROUP BY ALL)
    JOIN vocabulary USING (term)
    JOIN (SELECT label, count(*) / sum(count(*)) OVER () AS share FROM labeled GROUP BY label)
    USING (label)
    WHERE label IN {SECTION_LABELS_SQL} QUALIFY place <= 50"""


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the unpruned vocabulary per section and n-gram length."""
    return vocabulary.estimate_distinct_ngrams(
        inputs.load_labeled_documents(spark, data_dir)
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the n-grams that occur in at least 2% of documents, without counting the long tail."""
    corpus = inputs.load_labeled_corpus(spark, data_dir)
    frequent_terms = vocabulary.frequent_terms(
        corpus, above=math.ceil(corpus.size / 50) - 1
    )
    return frequent_terms.selectExpr(
        "term", "df AS df_estimate", f"{corpus.size}L AS documents"
    )


FREQUENT_NGRAMS_SQL = f"""
    WITH {VOCABULARY_CTE}
    SELECT * FROM (
        SELECT term, df AS df_estimate, (SELECT count(*) FROM labeled) AS documents
        FROM frequencies)
    WHERE df_estimate >= documents / 50"""


def _load_indexed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.index_rows(
        inputs.load_labeled_documents(spark, data_dir).drop("text")
    )
