"""Streaming jobs for text lines: routing by language and counting n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexmill.jobs.preparation import tag_lines
from lexmill.jobs.vocabulary_store import FrequencyStore
from lexmill.operators.corpus import TextCorpus
from lexmill.operators.language import (
    DEFAULT_LANGUAGE,
    LanguageDetector,
    filter_language,
    filter_undetected,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.workspace import materialize
from lexmill.sources.layouts import parse_labeled_text
from lexmill.streaming.arrivals import StreamRun, append_batch_idempotently

TAGGED_SCHEMA = "line_id long, tag string, line string"


def language_stream(
    lines_df: DataFrame,
    profiles_df: DataFrame,
    output_dir: str,
    run: StreamRun,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Append lines in ``language`` to ``<output_dir>/<language>``, and lines with no detected
    language to ``<output_dir>/undetected``."""
    detector = LanguageDetector.from_profiles(profiles_df).stored()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = tag_lines(batch_df, detector)
        filtered_df = materialize(
            filter_language(tagged_df, language, keep_undetected=True)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch_idempotently(
                filter_language(filtered_df, language),
                f"{output_dir}/{language}",
                batch_id,
            ),
            lambda: append_batch_idempotently(
                filter_undetected(filtered_df), f"{output_dir}/undetected", batch_id
            ),
        )

    return run.for_each_batch(lines_df, route_batch)


def frequency_stream(
    lines_df: DataFrame, store: FrequencyStore, run: StreamRun
) -> StreamingQuery:
    """Merge incoming ``text TAB label`` lines into a document frequency store."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(run.checkpoint, TextCorpus(parse_labeled_text(batch_df)), batch_id)

    return run.for_each_batch(lines_df, merge_batch)
