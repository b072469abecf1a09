"""Versioned table storage: each write adds an immutable version instead of overwriting."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexmill.plans.concurrency import run_concurrently
from lexmill.sources import files

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed version: its name, directory and manifest metadata (``facts``)."""

    name: str
    path: str
    facts: dict


class VersionedFolder:
    """A directory of numbered versions, in which the latest committed version is current.

    A version is committed by writing its manifest last. A failure before that leaves the previous
    version current, and the uncommitted one is ignored. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._complete(self._names()))

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._complete(reversed(self._names())), None)

    def require_current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError``."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been saved in {self.path}")
        return version

    def facts(self) -> dict:
        """Return the current version's metadata, or an empty dict before the first commit."""
        version = self.current()
        return version.facts if version else {}

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from the current version."""
        return self.spark.read.load(
            f"{self.require_current().path}/{table}", "parquet", schema
        )

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read a Parquet table from the current version; it is empty before the first commit."""
        version = self.current()
        return self.read_across([version.name] if version else [], table, schema)

    def read_across(
        self, version_names: list[str], table: str, schema: str
    ) -> DataFrame:
        """Read the union of a Parquet table's rows across the given versions."""
        paths = [f"{self.path}/{name}/{table}" for name in version_names]
        return self.spark.read.schema(schema).parquet(*paths)

    def add(self, write_fn: Callable[[str], object], metadata: dict) -> Version:
        """Write the next version's directory with ``write_fn``, then commit it."""
        next_number = max((int(name[1:]) for name in self._names()), default=0) + 1
        name = f"v{next_number:08d}"
        version = Version(name, f"{self.path}/{name}", metadata)
        write_fn(version.path)
        files.write_json(self.spark, f"{version.path}/{MANIFEST}", metadata)
        return version

    def add_tables(self, tables: dict[str, DataFrame], metadata: dict) -> Version:
        """Write Parquet tables and commit them atomically as one version."""

        def write_tables(path: str) -> None:
            run_concurrently(
                self.spark,
                *(
                    lambda n=name: tables[n].write.parquet(f"{path}/{n}")
                    for name in tables
                ),
            )

        return self.add(write_tables, metadata)

    def _complete(self, version_names: Iterable[str]) -> Iterator[Version]:
        for name in version_names:
            path = f"{self.path}/{name}"
            if files.exists(self.spark, f"{path}/{MANIFEST}"):
                yield Version(
                    name, path, files.read_json(self.spark, f"{path}/{MANIFEST}")
                )

    def _names(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if re.fullmatch(r"v\d{8}", name)]
