"""Directory and small JSON file utilities for any file system that Spark can write to."""

import itertools
import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on any machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> bool:
    """Create ``path`` with ``write_fn`` unless it exists. Return whether it was written.

    The output is written to a staging path that Spark readers ignore and renamed when complete,
    so retrying after a failure neither loses nor duplicates data.
    """
    if exists(spark, path):
        return False
    parent = posixpath.dirname(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    write_fn(staging_path)
    rename(spark, staging_path, path)
    return True


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    require_path_absent(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_groups(lines_df: DataFrame, path: str) -> None:
    """Write a text column to a new directory, with files ordered by the integer ``group`` column.

    Each task writes one file per group in its partition, and the files are renumbered afterwards.
    This orders the lines by a small number of groups without a shuffle.
    """
    spark = lines_df.sparkSession

    def write_groups(staging_path: str) -> None:
        lines_df.write.partitionBy("group").text(staging_path)
        groups = [
            name
            for name in list_names(spark, staging_path)
            if name.startswith("group=")
        ]
        part_numbers = itertools.count()
        for group in sorted(groups, key=lambda name: int(name.removeprefix("group="))):
            for name in list_names(spark, f"{staging_path}/{group}"):
                rename(
                    spark,
                    f"{staging_path}/{group}/{name}",
                    f"{staging_path}/part-{next(part_numbers):09d}.txt",
                )
            fs, partition_path = _get_fs_and_path(spark, f"{staging_path}/{group}")
            fs.delete(partition_path, False)

    if not write_if_absent(spark, path, write_groups):
        raise FileExistsError(f"output already exists: {path}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON file atomically."""

    def write_file(staging_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    if not write_if_absent(spark, path, write_file):
        raise FileExistsError(f"output already exists: {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
