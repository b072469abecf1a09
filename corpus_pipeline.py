"""Pipeline that converts raw documents to token ids in five stages built on ``lexmill.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Null
or empty text passes through and produces no tokens. Rows with a null id are never treated as
duplicates, repeated rows are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from lexmill.llm import bpe
from lexmill.llm.batches import other_columns, text_or_empty
from lexmill.llm.decontamination import decontaminate
from lexmill.llm.near_duplicates import drop_near_duplicates
from lexmill.llm.queries import read_table, read_training_labels
from lexmill.llm.substrings import remove_repeated_passages
from lexmill.llm.toxicity import drop_toxic, fit_toxicity
from lexmill.plans.workspace import materialize, scratch_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document and drop documents emptied by the removal."""
    passthrough = struct(*other_columns(docs, ["text"])).alias("row")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    filtered = deduped.filter("n_removed = 0 OR n_removed < n_words").select(
        "row.*", "text"
    )
    return _recompute_n_chars(filtered.select(*other_columns(docs, [])))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into ``doc_id``, ``n_tokens``, ``ids`` and ``lossless`` columns.

    ``lossless`` indicates whether the ids decode back to the original text. The ids and a text
    digest are materialized before decoding. Encoding and decoding in one task would need two
    concurrent Python workers, which the executor would keep alive afterwards.
    """
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary)
    digest = sha2(text_or_empty("text"), 256).alias("digest")
    materialized = materialize(encoded.select("doc_id", "n_tokens", "ids", digest))
    decoded = bpe.decode(materialized, vocabulary)
    is_lossless = sha2("decoded", 256) == col("digest")
    return decoded.select("doc_id", "n_tokens", "ids", is_lossless.alias("lossless"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("decontamination", remove_benchmark_text),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage is written as Parquet to its own subdirectory of ``output`` (by default, the shared
    scratch directory) and then read back.
    """
    base_dir = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, since the text may have been shortened."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
