"""Queries that clean raw advert records and report on accepted and rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import preparation
from lexmill.jobs.section_store import SectionStore, iter_monthly_batches
from lexmill.operators import cleaning
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.queries import inputs
from lexmill.queries.shared_sql import CLEANED_CTE, SECTION_LABELS_SQL
from lexmill.sources import exports


def clean_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job on the record files and return the text lines it writes."""
    output = output or scratch_path(spark, "cleaned")
    preparation.clean_corpus(inputs.adverts_from_files(spark, data_dir), output)
    return exports.read_clean_records(spark, output)


CLEAN_LINES_SQL = f"WITH {CLEANED_CTE} SELECT line, label FROM cleaned"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalized records, before filtering."""
    return _load_normalized_records(spark, data_dir).select("record_id", "line")


NORMALIZED_RECORDS_SQL = f"WITH {CLEANED_CTE} SELECT record_id, line FROM normalized"


def filter_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose text contains at least one letter, regardless of label."""
    return cleaning.filter_nonblank(_load_normalized_records(spark, data_dir)).select(
        "record_id", "text"
    )


NONBLANK_RECORDS_SQL = f"""
    WITH {CLEANED_CTE} SELECT record_id, text FROM normalized WHERE trim(text) != ''"""


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with one of the three accepted section labels, regardless of text."""
    return cleaning.filter_labels(_load_normalized_records(spark, data_dir)).select(
        "record_id", "label"
    )


WANTED_SECTIONS_SQL = f"""
    WITH {CLEANED_CTE} SELECT record_id, label FROM normalized WHERE label IN {SECTION_LABELS_SQL}"""


def dedupe_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job with deduplication enabled and return the lines it writes."""
    output = output or scratch_path(spark, "distinct")
    preparation.clean_corpus(inputs.adverts(spark, data_dir), output, dedupe=True)
    return exports.read_clean_records(spark, output)


DISTINCT_LINES_SQL = f"WITH {CLEANED_CTE} SELECT DISTINCT line, label FROM cleaned"


def dedupe_clean_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated cleaned lines and return them with their occurrence counts."""
    output = output or scratch_path(spark, "distinct")
    cleaned = cleaning.clean_records(inputs.adverts(spark, data_dir))
    deduped = materialize(cleaning.dedupe_records(cleaned))
    exports.write_records(deduped, output)
    return deduped


LINE_COPIES_SQL = f"WITH {CLEANED_CTE} SELECT line, label, count(*) AS copies FROM cleaned GROUP BY ALL"


def merge_clean_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the monthly exports into a stored table of distinct sections."""
    output = output or scratch_path(spark, "sections")
    store = SectionStore(spark, output)
    for _, records in iter_monthly_batches(inputs.adverts(spark, data_dir)):
        store.merge(records)
    return store.sections()


SECTION_HISTORY_SQL = f"""
    WITH {CLEANED_CTE}
    SELECT line, count(DISTINCT record_id) AS records, min(record_id) AS first_record_id,
        min(exported_at)::DATE AS first_day, max(exported_at)::DATE AS last_day
    FROM cleaned GROUP BY line"""


def audit_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected records and count the cleaning outcomes per employer."""
    output = output or scratch_path(spark, "quarantine")
    outcomes = materialize(
        cleaning.with_cleaning_outcome(inputs.adverts(spark, data_dir))
    )
    exports.quarantine_rows(outcomes.filter("outcome != 'kept'"), output)
    return cleaning.shares_by_employer(outcomes, "outcome")


EMPLOYER_OUTCOMES_SQL = f"""
    WITH {CLEANED_CTE}
    SELECT *, records / sum(records) OVER (PARTITION BY employer_id) AS share FROM (
        SELECT employer_id,
            CASE WHEN raw_text IS NULL THEN 'null_text'
                WHEN trim(text) = '' THEN 'blank_text'
                WHEN label IN {SECTION_LABELS_SQL} THEN 'kept'
                WHEN len(fields) = 1 THEN 'no_label'
                ELSE 'other_label' END AS outcome,
            count(*) AS records
        FROM normalized GROUP BY ALL)"""


def section_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all section labels in the exports to reveal spellings that the label filter drops."""
    return cleaning.label_statistics(inputs.adverts(spark, data_dir))


LABEL_CENSUS_SQL = f"""
    WITH {CLEANED_CTE}
    SELECT label, count(*) AS records, count(DISTINCT employer_id) AS employers,
        count(*) / sum(count(*)) OVER () AS share, label IN {SECTION_LABELS_SQL} AS accepted
    FROM normalized WHERE len(fields) >= 2 GROUP BY label"""


def approx_section_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate length quantiles per section, for sizing n-gram and sampling jobs."""
    return cleaning.length_quantiles(
        cleaning.clean_records(inputs.adverts(spark, data_dir))
    )


def _load_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_records(inputs.adverts(spark, data_dir))
