"""Write ZIP-packaged web archives (WACZ) and read their records without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes of their records.
Reading takes two steps so that many tasks can share a package and lookups fetch only what they
need: :func:`read_index` returns one row per record, and :func:`read_records` fetches the records.

Tasks open files through Arrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import contextlib
import hashlib
import itertools
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm import warc_records, zip_directory
from lexmill.llm.batches import to_record_batches, iter_slices
from lexmill.llm.skew import with_group_aggregates
from lexmill.llm.warc_records import Page
from lexmill.plans.joins import materialize_for_join
from lexmill.plans.partitioning import task_count, ensure_min_parallelism
from lexmill.plans.workspace import materialize
from lexmill.sources.files import qualify_path, require_path_absent

WARC_NAME = "pages.warc.gz"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Records that start in the same span of this many bytes are fetched by one task in a single read.
MAX_READ_BYTES = 2**20

PACKAGE_SCHEMA = pa.schema({"name": pa.string(), "records": pa.int64()})
INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 256 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row to packages in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id
    become response records and the rest become revisit records. Null ids sort lowest. Null html is
    written as an empty payload, an empty url is read back as null, and whitespace in a url is
    percent-encoded.

    Each task attempt writes to unique file names. Spark commits only the names from successful
    attempts to ``manifest``, so orphaned files from a lost executor are never read.
    """
    require_path_absent(pages.sparkSession, output_dir)
    output_dir = qualify_path(pages.sparkSession, output_dir)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span] for batch in batches for span in iter_slices(batch["payload"])
        )
        rows = (Page(**row) for chunk in chunks for row in chunk.to_pylist())
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            remaining = itertools.chain([first_row], rows)
            count = _write_package(
                f"{output_dir}/{name}", remaining, captured_at, package_bytes
            )
            yield from to_record_batches([(name, count)], PACKAGE_SCHEMA)

    manifest = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(PACKAGE_SCHEMA)
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``package`` paths in the manifest written by :func:`write_packages`."""
    path = concat(lit(f"{qualify_path(spark, directory)}/"), "name")
    return spark.read.parquet(f"{directory}/manifest").select(path.alias("package"))


def find_packages(
    spark: SparkSession, directory: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``package`` paths written by another tool, without opening the files."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return each record's ``package``, ``url``, and ``offset`` and ``length`` in the ZIP file.

    Reads only ZIP directories and indexes. Null paths are skipped and duplicate paths are read
    once. Fails if a package has no index or its WARC files use ZIP compression.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            with _open(path) as file:
                yield from to_record_batches(
                    ((path, *entry) for entry in _read_index_entries(file)),
                    INDEX_SCHEMA,
                )

    paths = packages.select("package").dropna()
    paths = paths.repartition(_read_partition_count(paths), "package").distinct()
    return paths.mapInArrow(read_partition, from_arrow_schema(INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows of :func:`read_index`, using ``RECORD_SCHEMA``.

    A revisit record has a null ``payload`` but carries the size and hex SHA-1 of the original.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, _), entries in itertools.groupby(rows, itemgetter(0, 1)):
            with _open(path) as file:
                yield from to_record_batches(
                    _fetch_records(file, [entry[2:] for entry in entries]),
                    RECORD_SCHEMA,
                )

    span = floor(col("offset") / MAX_READ_BYTES).alias("span")
    ranges = index.select("package", span, "offset", "length")
    ranges = ranges.repartition(_read_partition_count(index), "package", "span")
    return ranges.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``Page`` rows with duplicates marked as revisits. Detection shuffles only digests."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    columns = col("page_id").cast("long"), "url", payload, sha1(payload).alias("digest")
    large_pages = pages.select(*columns).where(
        octet_length("payload") >= min_revisit_bytes
    )
    original = F.max(struct("page_id", "url")).alias("original")
    duplicates = with_group_aggregates(
        materialize(large_pages.drop("payload")),
        "digest",
        original,
        F.count("*").alias("copies"),
        spread_by="page_id",
        having=col("copies") > 1,
    )
    # Use a string join key so that null ids also match.
    join_key = concat_ws(" ", "digest", "page_id").alias("key")
    revisits = duplicates.where(~col("page_id").eqNullSafe(col("original.page_id")))
    revisits = revisits.select(join_key, "original.*").toDF(
        "key", "refers_to", "refers_to_url"
    )
    keyed_pages = (
        ensure_min_parallelism(pages.select("page_id", "url", "html"))
        .select(*columns)
        .select("*", join_key)
    )
    return keyed_pages.join(
        materialize_for_join(revisits.distinct()), "key", "left"
    ).drop("key")


def _write_package(
    path: str, pages: Iterable[Page], captured_at: datetime, target_bytes: int
) -> int:
    """Write pages until the records and index reach ``target_bytes``, and return the page count."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    index_lines = []

    def iter_records() -> Iterator[bytes]:
        offset = index_size = 0
        for page in pages:
            record = warc_records.format_record(page, captured_at)
            line = warc_records.format_index_line(
                page, captured_at, WARC_NAME, offset, len(record)
            )
            index_lines.append(line)
            offset = offset + len(record)
            index_size = index_size + len(line)
            yield record
            if offset + index_size >= target_bytes:
                return

    with file_system.open_output_stream(fs_path, None, MAX_READ_BYTES) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            resources = [_write_member(package, f"archive/{WARC_NAME}", iter_records())]
            resources.append(
                _write_member(
                    package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
                )
            )
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its ``datapackage.json`` resource entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": checksum,
        "bytes": size,
    }


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = zip_directory.read_directory(file)
    indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("it has no CDXJ index")
    warc_offsets = {
        posixpath.basename(member.name): zip_directory.data_offset(file, member)
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    for index in indexes:
        content = zip_directory.read_member(file, index)
        if index.name.endswith(".gz"):
            content = pa.input_stream(pa.py_buffer(content), "gzip").read()
        lines = (
            line for line in content.splitlines() if line and not line.startswith(b"!")
        )
        for url, name, offset, length in map(warc_records.parse_index_line, lines):
            if posixpath.basename(name) not in warc_offsets:
                raise ValueError(f"{name} is missing, or is not stored as it is")
            yield url, warc_offsets[posixpath.basename(name)] + offset, length


def _fetch_records(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[warc_records.Record]:
    start, stop = ranges[0][0], max(map(sum, ranges))
    data = zip_directory.read_range(file, start, stop - start)
    for offset, length in ranges:
        yield warc_records.parse_record(data[offset - start : offset - start + length])


def _read_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count for file reads.

    Spark would otherwise coalesce partitions of small rows, however much data they reference.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, task_count(df))


@contextlib.contextmanager
def _open(path: str) -> Iterator[pa.NativeFile]:
    """Open a package, adding its path to any error caused by invalid content."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"cannot read {path}: {error}") from error


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to an Arrow file system and path."""
    if path.startswith("file:"):
        return FileSystem.from_uri("/" + path.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
