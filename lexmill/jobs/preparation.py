"""Text preparation jobs: cleaning, language splitting, and a pipeline that runs both."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from lexmill.operators.cleaning import SECTION_LABELS, clean_records, dedupe_records
from lexmill.operators.language import (
    DEFAULT_LANGUAGE,
    UNDETECTED,
    LanguageDetector,
    detect_language,
    filter_language,
    filter_undetected,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.numbering import with_row_key
from lexmill.plans.workspace import materialize
from lexmill.sources import files
from lexmill.sources.exports import (
    write_labeled_text,
    write_language_split,
    write_lines_by_tag,
    write_records,
)

# Marks a directory as a language split and stores its line count and checksum.
SPLIT_SUMMARY_FILE = "_split.json"


def clean_corpus(
    records: DataFrame,
    output: str,
    *,
    dedupe: bool = False,
    labels: Sequence[str] = SECTION_LABELS,
) -> None:
    """Write the selected sections to a new directory, one normalized record per line."""
    files.require_path_absent(records.sparkSession, output)
    cleaned = clean_records(records, labels)
    write_records(dedupe_records(cleaned) if dedupe else cleaned, output)


def separate_language(
    lines: DataFrame, profiles: DataFrame, output: str, language: str = DEFAULT_LANGUAGE
) -> str:
    """Write lines in ``language`` or with no detected language, tagged and sorted by tag.

    Returns the path of the new output directory, ``<output>_<language>``.
    """
    output_dir = f"{output.rstrip('/')}_{language}"
    files.require_path_absent(lines.sparkSession, output_dir)
    tagged = tag_lines(lines, LanguageDetector.from_profiles(profiles))
    write_lines_by_tag(tagged, {language, UNDETECTED}, output_dir)
    return output_dir


def split_languages(lines: DataFrame, profiles: DataFrame, output: str) -> DataFrame:
    """Write every line to ``<output>/languages/tag=...``, and return the tagged lines.

    Reruns are idempotent. If the result differs, it is fully staged before it replaces the existing
    output, and the previous split is archived in ``<output>/_earlier-...``, which readers skip.
    Fails if a ``languages`` directory exists that this job did not write.
    """
    spark = lines.sparkSession
    output_dir = f"{output}/languages"
    run_id = uuid.uuid4().hex
    is_rerun = files.exists(spark, f"{output_dir}/{SPLIT_SUMMARY_FILE}")
    if not is_rerun:
        files.require_path_absent(spark, output_dir)
    tagged = materialize(tag_lines(lines, LanguageDetector.from_profiles(profiles)))
    checksum = F.sum(xxhash64("tag", "line").cast("decimal(38)")).cast("string")
    summary = (
        tagged.agg(count("*").alias("lines"), checksum.alias("checksum"))
        .first()
        .asDict()
    )
    if (
        is_rerun
        and files.read_json(spark, f"{output_dir}/{SPLIT_SUMMARY_FILE}") == summary
    ):
        return tagged
    staging_dir = f"{output}/_draft-{run_id}"
    write_language_split(tagged, staging_dir, folder_per_tag=True)
    files.write_json(spark, f"{staging_dir}/{SPLIT_SUMMARY_FILE}", summary)
    if is_rerun:
        files.rename(spark, output_dir, f"{output}/_earlier-{run_id}")
    files.rename(spark, staging_dir, output_dir)
    return tagged


def prepare_corpus(
    records: DataFrame,
    profiles: DataFrame,
    output: str,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Clean raw records, filter them to one language, and return the labeled sections.

    Writes ``text TAB label`` lines for the vector job to ``<output>/text``, and cleaned records
    with no detected language to ``<output>/undetected``.
    """
    spark = records.sparkSession
    files.require_path_absent(spark, output)
    tagged = tag_records(
        clean_records(records), LanguageDetector.from_profiles(profiles)
    )
    filtered = materialize(filter_language(tagged, language, keep_undetected=True))
    sections = filter_language(filtered, language)
    run_concurrently(
        spark,
        lambda: write_labeled_text(sections, f"{output}/text"),
        lambda: write_records(filter_undetected(filtered), f"{output}/undetected"),
    )
    return sections.drop("line", "tag")


def get_distinct_sections(
    records: DataFrame, detector: LanguageDetector, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return cleaned records in ``language``, with ``text`` and ``label`` replacing ``raw_text``.

    Rows that share a ``record_id`` must be exact duplicates; only one is kept.
    """
    cleaned = materialize(clean_records(records.distinct()))
    tagged = detect_language(cleaned, detector, key="record_id")
    return materialize(filter_language(tagged, language).drop("line", "tag"))


def tag_lines(lines: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Return ``line_id``, language ``tag`` and ``line`` for each non-null ``raw_text``."""
    tagged = detect_language(lines.selectExpr("line_id", "raw_text AS line"), detector)
    return tagged.select("line_id", "tag", "line")


def tag_records(cleaned: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Add a language ``tag`` and a ``section_id`` that is unique even across duplicate records.

    An existing ``section_id`` column is preserved.
    """
    keyed = (
        cleaned
        if "section_id" in cleaned.columns
        else with_row_key(cleaned, "section_id")
    )
    return detect_language(keyed, detector, key="section_id")
