"""Topic model persistence: Parquet tables plus a JSON metadata file of dimensions and priors.

Each model directory is written atomically.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.topics.model import (
    TopicModel,
    counts_from_vectors,
    topic_vectors,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.sources import files

COUNTS_SCHEMA = "topic int, term_no int, n double"
VECTORS_SCHEMA = (
    "topic int, size int, total double, indices array<int>, values array<double>"
)


def save_topic_model(model: TopicModel, path: str, **extra_tables: DataFrame) -> None:
    """Save a model to a new directory, with any extra tables such as its ``vocabulary``."""
    counts_df = model.counts.selectExpr("topic", "term_no", "double(n) AS n")
    _save(model, path, {"counts": counts_df, **extra_tables})


def save_topic_vectors(model: TopicModel, path: str) -> None:
    """Save a model to a new directory as one sparse vector per topic."""
    _save(model, path, {"vectors": topic_vectors(model)})


def load_topic_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a model saved as either counts or sparse vectors."""
    metadata = files.read_json(spark, f"{path}/model.json")
    if "counts" in metadata["tables"]:
        counts_df = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts")
    else:
        counts_df = counts_from_vectors(
            spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/vectors")
        )
    totals = np.array(metadata["topic_totals"])
    return TopicModel(
        counts_df, totals, metadata["num_terms"], metadata["alpha"], metadata["beta"]
    )


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame | None:
    """Load a saved model's vocabulary, or return None if it was trained on term IDs."""
    table_names = files.read_json(spark, f"{path}/model.json")["tables"]
    return (
        spark.read.parquet(f"{path}/vocabulary")
        if "vocabulary" in table_names
        else None
    )


def _save(model: TopicModel, path: str, tables: dict[str, DataFrame]) -> None:
    spark = model.counts.sparkSession
    metadata = {
        "num_topics": model.num_topics,
        "num_terms": model.num_terms,
        "alpha": model.alpha,
        "beta": model.beta,
        "topic_totals": model.totals.tolist(),
        "tables": list(tables),
    }

    def write_model(staging_path: str) -> None:
        writes = [
            partial(tables[name].write.parquet, f"{staging_path}/{name}")
            for name in tables
        ]
        run_concurrently(spark, *writes)
        files.write_json(spark, f"{staging_path}/model.json", metadata)

    files.require_path_absent(spark, path)
    files.write_if_absent(spark, path, write_model)
