"""Run the streaming jobs as backfills: replay a table in micro-batches, then read the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexmill.jobs.model_store import ModelStore
from lexmill.jobs.vocabulary_store import FrequencyStore
from lexmill.operators.topics.counts import serving_probabilities
from lexmill.operators.topics.training import TrainingSettings
from lexmill.plans.partitioning import task_count
from lexmill.plans.workspace import scratch_path
from lexmill.queries import inputs
from lexmill.queries.shared_sql import (
    CLEANED_CTE,
    DETECTED_LINES_CTE,
    UPDATED_MODEL_CTE,
    VOCABULARY_CTE,
)
from lexmill.sources.files import require_path_absent
from lexmill.sources.models import load_topic_model
from lexmill.sources.tables import load_table
from lexmill.sources.versions import VersionedFolder
from lexmill.streaming import adverts, text, topics
from lexmill.streaming.arrivals import StreamRun, read_appended, replay_as_stream


def stream_clean_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean a stream of advert records."""
    records, output, run_config = _prepare_backfill(
        spark, data_dir, "advert_records", output
    )
    adverts.clean_stream(records, output, run_config).awaitTermination()
    return read_appended(spark, output, adverts.CLEANED_SCHEMA)


CLEAN_RECORDS_SQL = f"WITH {CLEANED_CTE} SELECT record_id, line, label FROM cleaned"


def stream_dedupe_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream of cleaned sections, keeping the first occurrence of each."""
    records, output, run_config = _prepare_backfill(
        spark, data_dir, "advert_records", output
    )
    adverts.dedupe_stream(records, output, run_config).awaitTermination()
    return read_appended(spark, output, adverts.DISTINCT_SCHEMA)


DEDUPLICATED_LINES_SQL = f"WITH {CLEANED_CTE} SELECT DISTINCT line, label FROM cleaned"


def stream_daily_section_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid sections per day, handling late and redelivered records."""
    records, output, run_config = _prepare_backfill(
        spark, data_dir, "advert_records", output
    )
    adverts.daily_counts_stream(records, output, run_config).awaitTermination()
    return adverts.read_daily_counts(spark, output)


DAILY_COUNTS_SQL = f"""
    WITH {CLEANED_CTE}
    SELECT posted_at::DATE AS posted_day, label, count(DISTINCT record_id) AS records,
        count(DISTINCT record_id) FILTER (exported_at > posted_at + INTERVAL 24 HOURS)
        AS late_records
    FROM cleaned GROUP BY ALL"""


def stream_separate_language(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming French and undetected lines to separate sinks."""
    lines, output, run_config = _prepare_backfill(
        spark, data_dir, "labeled_lines", output
    )
    profiles = inputs.profiles(spark, data_dir)
    text.language_stream(lines, profiles, output, run_config).awaitTermination()
    french_lines = read_appended(spark, f"{output}/fr", text.TAGGED_SCHEMA)
    return french_lines.union(
        read_appended(spark, f"{output}/undetected", text.TAGGED_SCHEMA)
    )


ROUTED_LINES_SQL = f"""
    WITH {DETECTED_LINES_CTE}
    SELECT id AS line_id, tag, raw_text AS line FROM detected
    WHERE tag IN ('fr', 'DetectorException')"""


def stream_document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update n-gram document frequencies, and derive the vocabulary from them."""
    lines, output, run_config = _prepare_backfill(
        spark, data_dir, "labeled_lines", output
    )
    store = FrequencyStore(spark, output)
    text.frequency_stream(lines, store, run_config).awaitTermination()
    return store.terms_in_band()


FINAL_FREQUENCIES_SQL = f"WITH {VOCABULARY_CTE} SELECT term, df FROM vocabulary"


def stream_infer_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer topic counts for incoming documents using the saved model."""
    lines, output, run_config = _prepare_backfill(spark, data_dir, "id_lines", output)
    model = inputs.saved_model(spark, data_dir)
    topics.inference_stream(lines, model, output, run_config).awaitTermination()
    return read_appended(spark, f"{output}/topics", topics.INFERRED_SCHEMA)


def stream_model_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply streaming updates to a served model's counts, and return its term probabilities."""
    updates, output, run_config = _prepare_backfill(
        spark, data_dir, "model_updates", output
    )
    store = ModelStore(spark, output)
    store.initialize(load_table(spark, data_dir, "saved_model"))
    topics.update_stream(updates, store, run_config).awaitTermination()
    return serving_probabilities(store.counts())


SERVED_MODEL_SQL = f"""
    WITH {UPDATED_MODEL_CTE}
    SELECT *,
        (n + 0.01) / (sum(n) OVER (PARTITION BY topic) + 0.01 * (max(term_no) OVER () + 1)) AS phi
    FROM updated WHERE n > 0"""


def stream_retrain_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on each micro-batch, and return the counts for every model ``version``.

    Version 0 is the saved model that the stream starts from.
    """
    lines, output, run_config = _prepare_backfill(spark, data_dir, "id_lines", output)
    initial_model = inputs.saved_model(spark, data_dir)
    settings = TrainingSettings.following(initial_model, sweeps=10)
    topics.retraining_stream(
        lines, initial_model, settings, output, run_config
    ).awaitTermination()
    versioned_counts = initial_model.counts.select(lit(0).alias("version"), "*")
    for version_number, version in enumerate(
        VersionedFolder(spark, output).history(), start=1
    ):
        counts = load_topic_model(spark, f"{version.path}/model").counts
        versioned_counts = versioned_counts.union(
            counts.select(lit(version_number), "*")
        )
    return versioned_counts


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table_name: str, output: str | None
) -> tuple[DataFrame, str, StreamRun]:
    """Return the table as a stream, an unused output path, and a run with a new checkpoint."""
    source_df = load_table(spark, data_dir, table_name)
    scratch_dir = scratch_path(spark, "stream")
    output = output or f"{scratch_dir}/output"
    require_path_absent(spark, output)
    run_config = StreamRun(
        f"{scratch_dir}/checkpoint", partitions=task_count(source_df)
    )
    return replay_as_stream(source_df, f"{scratch_dir}/arrivals"), output, run_config
