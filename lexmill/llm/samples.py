"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fixed 20% split held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``text`` and boolean ``label`` for up to ``sample_size`` ids, sampled by id hash.

    Null ids, texts and labels are ignored, as are ids with conflicting labels. If an id has
    multiple texts, the lexicographically smallest is used.
    """
    label = col(label_col).cast("boolean")
    label_bounds_df = labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    consistent_df = label_bounds_df.filter(
        col("doc_id").isNotNull() & (col("label") == col("most"))
    )
    sampled_df = consistent_df.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts_df = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_df), "doc_id")
    )
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
