"""Streaming jobs for topic models: inference, count updates and retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lexmill.jobs.model_store import ModelStore
from lexmill.operators.topics.counts import merge_topic_counts
from lexmill.operators.topics.inspection import vocabulary_size
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.sampling import explode_inferred, infer_topics
from lexmill.operators.topics.training import TrainingSettings, train_lda
from lexmill.plans.concurrency import run_concurrently
from lexmill.sources.exports import quarantine_rows
from lexmill.sources.layouts import get_malformed_id_lines, parse_id_corpus
from lexmill.sources.models import load_topic_model, save_topic_model
from lexmill.sources.versions import VersionedFolder
from lexmill.streaming.arrivals import StreamRun, append_batch_idempotently

INFERRED_SCHEMA = "line_id long, topic int, n_known int, mean_count double"


def inference_stream(
    lines_df: DataFrame, model: TopicModel, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Append the inferred topic counts of incoming documents to ``<output_dir>/topics``.

    Malformed lines are quarantined in ``<output_dir>/rejected``.
    """

    def infer_batch(batch_df: DataFrame, batch_id: int) -> None:
        inferred_df = infer_topics(parse_id_corpus(batch_df), model, "line_id")
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch_idempotently(
                explode_inferred(inferred_df, "line_id"),
                f"{output_dir}/topics",
                batch_id,
            ),
            lambda: append_batch_idempotently(
                get_malformed_id_lines(batch_df), f"{output_dir}/rejected", batch_id
            ),
        )

    return run.for_each_batch(lines_df, infer_batch)


def update_stream(
    updates_df: DataFrame, store: ModelStore, run: StreamRun
) -> StreamingQuery:
    """Apply incoming count deltas to an initialized store, which skips those already applied."""
    return run.for_each_batch(updates_df, lambda batch_df, _: store.apply(batch_df))


def retraining_stream(
    lines_df: DataFrame,
    initial_model: TopicModel,
    settings: TrainingSettings,
    output_dir: str,
    run: StreamRun,
    half_life: float | None = None,
) -> StreamingQuery:
    """Retrain on each micro-batch of documents, warm-starting from the previous batch's model.

    A batch's counts are added to the previous counts, which decay by half for every ``half_life``
    new tokens (default: the model's total token count). A small batch therefore has little effect,
    and topic IDs stay stable. The vocabulary grows to include new terms. ``output_dir`` is a
    :class:`VersionedFolder` with a ``model`` and the ``rejected`` lines for each batch.
    """

    def retrain_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        versions = VersionedFolder(spark, output_dir)
        current = versions.current()
        if current and current.facts == {"stream": run.checkpoint, "batch": batch_id}:
            return
        model = (
            load_topic_model(spark, f"{current.path}/model")
            if current
            else initial_model
        )
        corpus_df = parse_id_corpus(batch_df)
        if batch_vocab_size := corpus_df.agg(vocabulary_size()).first()[0]:
            batch_settings = replace(
                settings, num_terms=max(batch_vocab_size, model.num_terms)
            )
            batch_model = train_lda(
                corpus_df, batch_settings, "line_id", initial=model
            ).model
            model = _merge_with_decay(
                model, batch_model, half_life or max(model.totals.sum(), 1)
            )

        def write_version(path: str) -> None:
            run_concurrently(
                spark,
                lambda: save_topic_model(model, f"{path}/model"),
                lambda: quarantine_rows(
                    get_malformed_id_lines(batch_df), f"{path}/rejected"
                ),
            )

        versions.add(write_version, {"stream": run.checkpoint, "batch": batch_id})

    return run.for_each_batch(lines_df, retrain_on_batch)


def _merge_with_decay(
    prev_model: TopicModel, batch_model: TopicModel, half_life: float
) -> TopicModel:
    decay_factor = float(0.5 ** (batch_model.totals.sum() / half_life))
    decayed_df = prev_model.counts.select(
        "topic", "term_no", (col("n") * decay_factor).alias("n")
    )
    counts_df = merge_topic_counts(decayed_df, batch_model.counts).filter("n > 0")
    return replace(
        batch_model,
        counts=counts_df,
        totals=decay_factor * prev_model.totals + batch_model.totals,
    )
