"""Versioned table of topic counts, updated incrementally from a change log of signed deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from lexmill.operators.topics.counts import is_complete_update, merge_topic_counts
from lexmill.plans.workspace import materialize
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.versions import VersionedFolder

# Integer deltas are summed separately from the fractional initial count, so floating-point results
# do not depend on how the change log is split into batches.
CELLS_SCHEMA = "topic int, term_no int, start double, change long"
LOG_SCHEMAS = {"update_ids": "update_id long", "quarantine": SCHEMAS["model_updates"]}
MAX_PARTS = 16


class ModelStore:
    """Topic count store that applies each ``update_id`` exactly once, even if late or replayed.

    A batch's new counts, update ids and quarantined rows are committed together as one version.
    Once earlier ids and quarantined rows span ``MAX_PARTS`` versions, they are compacted into the
    new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedFolder(spark, path)

    def initialize(self, counts: DataFrame) -> None:
        """Write the initial counts unless the store is already initialized."""
        if self._versions.current() is None:
            cells = counts.selectExpr(
                "topic", "term_no", "double(n) AS start", "0L AS change"
            )
            self._versions.add_tables({"cells": cells}, {})

    def counts(self) -> DataFrame:
        """Return the current non-zero counts. Values are not clamped, so ``n`` may be negative."""
        return self._cells().selectExpr("topic", "term_no", "start + change AS n")

    def quarantined(self) -> DataFrame:
        """Return the updates that were quarantined because of missing values."""
        return self._logged("quarantine", self._batches())

    def apply(self, updates: DataFrame) -> bool:
        """Apply new updates by upserting or deleting counts. Return whether any were new."""
        min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
        if min_id is None:
            return False
        batches = self._batches()
        overlapping = [
            b for b in batches if b["first_id"] <= max_id and min_id <= b["last_id"]
        ]
        processed_ids = self._logged("update_ids", overlapping)
        new_updates = materialize(
            updates.distinct().join(processed_ids, "update_id", "left_anti")
        )
        if new_updates.isEmpty():
            return False
        deltas = new_updates.filter(is_complete_update()).selectExpr(
            "topic", "term_no", "inc AS change"
        )
        tables = {
            "cells": merge_topic_counts(self._cells(), deltas).filter(
                "start + change != 0"
            ),
            "update_ids": new_updates.select("update_id"),
            "quarantine": new_updates.filter(~is_complete_update()),
        }
        if len(batches) >= MAX_PARTS:
            tables |= {
                name: tables[name].unionByName(self._logged(name, batches))
                for name in LOG_SCHEMAS
            }
            min_id = min(min_id, *(batch["first_id"] for batch in batches))
            max_id, batches = max(max_id, *(batch["last_id"] for batch in batches)), []
        self._versions.add_tables(
            tables, {"first_id": min_id, "last_id": max_id, "earlier": batches}
        )
        return True

    def _cells(self) -> DataFrame:
        return self._versions.read("cells", CELLS_SCHEMA)

    def _batches(self) -> list[dict]:
        """Return the version and update id range of each committed batch."""
        current = self._versions.require_current()
        if not current.facts:
            return []
        id_range = {name: current.facts[name] for name in ("first_id", "last_id")}
        return [*current.facts["earlier"], {"version": current.name, **id_range}]

    def _logged(self, log_name: str, batches: list[dict]) -> DataFrame:
        return self._versions.read_across(
            [batch["version"] for batch in batches], log_name, LOG_SCHEMAS[log_name]
        )


def split_update_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log by ``update_id`` range into ``num_batches`` roughly equal batches."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = updates.agg(percentile_approx("update_id", quantiles)).first()[0] or []
    batch_index = sum(
        ((col("update_id") > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    return [updates.filter(batch_index == i) for i in range(len(bounds))]
