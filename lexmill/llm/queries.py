"""Queries that run each operator on a directory of Parquet tables, given ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Long results are
reported as digests so that runs can be compared. Queries expressible in SQL are followed by an
equivalent DuckDB statement over the same tables, which the tests use as a reference.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, regexp_replace, sha2, size, trim

from lexmill.llm import bpe, web_archives
from lexmill.llm.batches import text_or_empty
from lexmill.llm.decontamination import find_benchmark_text
from lexmill.llm.licenses import scan_licenses
from lexmill.llm.main_text import extract_main_text
from lexmill.llm.near_duplicates import cluster_near_duplicates
from lexmill.llm.quality import fit_quality_rules, apply_quality_rules
from lexmill.llm.samples import is_held_out
from lexmill.llm.substrings import remove_repeated_passages
from lexmill.llm.toxicity import fit_toxicity, score_toxicity
from lexmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from lexmill.plans.workspace import scratch_path

# Crawl policy used to filter page URLs.
URL_RULES = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a remaining-text digest."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT entry, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY entry ORDER BY pos ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT entry, pos, word,
           coalesce(size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS later
    FROM windows
), covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY entry ORDER BY pos ROWS 49 PRECEDING) AS removed
    FROM judged
), kept AS (
    SELECT entry, count(*) AS n, string_agg(word, ' ' ORDER BY pos) AS text
    FROM covered WHERE NOT removed GROUP BY entry
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (entry)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    texts_df = _read_texts(spark, data_dir)
    scored_df = score_toxicity(
        texts_df, fit_toxicity(texts_df, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "n_clauses", "worst_clause"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded_df = bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive pages to ``output`` or the shared scratch directory and read back record metadata."""
    archive_dir = output or scratch_path(spark, "archives")
    web_archives.write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    index_df = web_archives.read_index(web_archives.list_packages(spark, archive_dir))
    records_df = web_archives.read_records(index_df)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), resolved AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           if(payload_bytes >= 1000, nullif(original, page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap_df = find_benchmark_text(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, is_item, doc_id, item_id::VARCHAR AS item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY entry ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT entry, is_item, item, unnest(words) AS word, generate_subscripts(words, 1) AS pos
          FROM texts)
), windows AS (
    SELECT item, ahead AS passage FROM runs WHERE is_item AND (pos = 1 OR len(ahead) = 13)
), hits AS (
    SELECT entry, item, unnest(range(pos, pos + size)) AS pos
    FROM (SELECT entry, pos, size, ahead[:size] AS passage
          FROM runs JOIN (SELECT DISTINCT len(passage) AS size FROM windows) ON size <= len(ahead)
          WHERE NOT is_item)
    JOIN windows USING (passage)
), totals AS (
    SELECT entry, count(DISTINCT pos) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY entry
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (entry) WHERE NOT is_item
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's URL and its aliases against the crawl policy."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).drop("url")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the ids of the matching sentences."""
    licenses_df = scan_licenses(_read_texts(spark, data_dir))
    return licenses_df.select("doc_id", "license", "terms", "licenses", "sentence_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the fixed and learned rules."""
    texts_df = _read_texts(spark, data_dir)
    evaluated_df = apply_quality_rules(
        texts_df, fit_quality_rules(texts_df, read_training_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
