"""A persistent table of deduplicated, cleaned sections, updated incrementally in batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, to_date, trunc

from lexmill.operators.cleaning import clean_records
from lexmill.plans.workspace import materialize
from lexmill.sources.versions import VersionedFolder

TABLE_SCHEMAS = {
    "sections": "line string, records long, first_record_id long, first_day date, last_day date",
    "record_ids": "record_id long",
}
MAX_PARTS = 16


class SectionStore:
    """Stores each distinct cleaned ``line`` with its record count and export date range.

    Each batch appends only its own sections and record IDs as a new part of the table. Parts are
    compacted into one when their number would exceed ``MAX_PARTS``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedFolder(spark, path)

    def sections(self) -> DataFrame:
        """Return the current table, which is empty until the first batch is merged."""
        return _aggregate_sections(self._read("sections", self._parts()))

    def merge(self, records: DataFrame) -> bool:
        """Clean a batch and merge its new records. Return whether there were any.

        Each ``record_id`` is counted once, even if it is duplicated within or across batches.
        """
        prior_parts = self._parts()
        min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
        seen_ids = self._read("record_ids", prior_parts).filter(
            col("record_id").between(min_id, max_id)
        )
        cleaned = clean_records(records.select("record_id", "exported_at", "raw_text"))
        incoming = cleaned.selectExpr(
            "record_id", "line", "date(exported_at) AS day"
        ).distinct()
        new_records = materialize(incoming.join(seen_ids, "record_id", "left_anti"))
        if new_records.isEmpty():
            return False
        stat_exprs = (
            "1L records",
            "record_id first_record_id",
            "day first_day",
            "day last_day",
        )
        sections = new_records.selectExpr("line", *stat_exprs)
        ids = new_records.select("record_id")
        if len(prior_parts) >= MAX_PARTS:
            sections = sections.union(self._read("sections", prior_parts))
            ids = ids.union(self._read("record_ids", prior_parts))
            prior_parts = []
        tables = {"sections": _aggregate_sections(sections), "record_ids": ids}
        self._versions.add_tables(tables, {"earlier": prior_parts})
        return True

    def _parts(self) -> list[str]:
        current = self._versions.current()
        return [*current.facts["earlier"], current.name] if current else []

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        return self._versions.read_across(parts, table, TABLE_SCHEMAS[table])


def iter_monthly_batches(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(YYYY-MM, records)`` for each calendar month of ``exported_at``, oldest first."""
    month = trunc(to_date("exported_at"), "month")
    for start, end in sorted(
        records.select(month, add_months(month, 1)).distinct().collect()
    ):
        # Filter on the raw column so that predicate pushdown skips the other months.
        yield f"{start:%Y-%m}", records.filter(
            f"exported_at >= '{start}' AND exported_at < '{end}'"
        )


def _aggregate_sections(sections: DataFrame) -> DataFrame:
    return sections.groupBy("line").agg(
        F.sum("records").alias("records"),
        F.min("first_record_id").alias("first_record_id"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
