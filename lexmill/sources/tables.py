"""Schemas and a loader for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

NUMBERED_LINES_SCHEMA = "line_id long, raw_text string"
SIDE_FILE_LINES_SCHEMA = "line_no long, raw_text string"

SCHEMAS = {
    "advert_records": (
        "record_id long, employer_id long, posted_at timestamp_ntz, exported_at timestamp_ntz,"
        " raw_text string"
    ),
    "labeled_lines": NUMBERED_LINES_SCHEMA,
    "tagged_lines": NUMBERED_LINES_SCHEMA,
    "id_lines": NUMBERED_LINES_SCHEMA,
    "stopword_lines": SIDE_FILE_LINES_SCHEMA,
    "replacement_lines": SIDE_FILE_LINES_SCHEMA,
    "language_samples": "sample_id long, lang string, raw_text string",
    "language_profiles": "lang string, profile_json string",
    "topic_states": "doc_id long, terms array<int>, topics array<int>",
    "model_updates": "update_id long, sweep int, topic int, term_no int, inc int",
    "saved_model": "topic int, term_no int, n double",
    "saved_factors": "term string, features array<float>",
    "documents": "doc_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
