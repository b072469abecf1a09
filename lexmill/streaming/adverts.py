"""Streaming jobs for raw advert records: cleaning, deduplication and daily counts.

None of them sets a watermark. Duplicates and late records can arrive arbitrarily late and must
still be recognized, so state is never evicted. It stores digests and IDs, not text, to stay small.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from lexmill.operators.cleaning import clean_records
from lexmill.plans.groups import dedupe_within_batches
from lexmill.sources.versions import VersionedFolder
from lexmill.streaming.arrivals import StreamRun

CLEANED_SCHEMA = "record_id long, line string, label string"
DISTINCT_SCHEMA = "line string, label string"
DAILY_SCHEMA = "posted_day date, label string, records long, late_records long"


def clean_stream(
    records_df: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Clean the selected advert sections and append them to ``output_dir``."""
    cleaned_df = clean_records(records_df).select("record_id", "line", "label")
    return run.append(cleaned_df, output_dir)


def dedupe_stream(
    records_df: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate cleaned lines across micro-batches and append them to ``output_dir``."""
    lines_df = dedupe_within_batches(clean_records(records_df).select("line", "label"))
    hashed_df = lines_df.withColumn("digest", unhex(sha2("line", 256)))
    return run.append(hashed_df.dropDuplicates(["digest"]).drop("digest"), output_dir)


def daily_counts_stream(
    records_df: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Maintain counts of valid sections by posting date and label, updated by late records."""
    dated_df = clean_records(records_df).selectExpr(
        "record_id",
        "to_date(posted_at) AS posted_day",
        "label",
        "exported_at > posted_at + INTERVAL 24 HOURS AS late",
    )
    daily_counts_df = (
        dedupe_within_batches(dated_df)
        .dropDuplicates(["record_id"])
        .groupBy("posted_day", "label")
        .agg(count("*").alias("records"), count_if("late").alias("late_records"))
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        VersionedFolder(batch_df.sparkSession, output_dir).add_tables(
            {"days": batch_df}, {"batch": batch_id}
        )

    return run.for_each_batch(daily_counts_df, write_snapshot, mode="complete")


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest snapshot written by :func:`daily_counts_stream`."""
    return VersionedFolder(spark, output_dir).read_or_empty("days", DAILY_SCHEMA)
