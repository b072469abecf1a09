"""Parquet streaming sources and sinks, and helpers for starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lexmill.sources import files

# RocksDB keeps state on disk, so it can grow beyond executor memory.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state partitioning settings for a streaming query.

    Without a trigger ``interval``, such as ``"1 minute"``, the query stops after processing all
    available data. Restarting with the same ``checkpoint`` resumes it. ``partitions`` is the number
    of state store partitions, which cannot change after the first run; it defaults to the session's
    ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def append(self, stream_df: DataFrame, output_dir: str) -> StreamingQuery:
        """Append a stream to a Parquet directory using Spark's exactly-once file sink."""
        return self._start(
            stream_df,
            stream_df.writeStream.format("parquet").option("path", output_dir),
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` per micro-batch. It must be idempotent: the last batch may replay."""
        return self._start(
            stream_df, stream_df.writeStream.outputMode(mode).foreachBatch(batch_fn)
        )

    def _start(self, stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Backfill by writing a DataFrame to a new directory and streaming it back in micro-batches."""
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    df.repartition(files_per_batch * num_batches).write.parquet(path)
    return read_parquet_stream(df.sparkSession, path, df.schema, files_per_batch)


def append_batch_idempotently(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet directory, unless a previous attempt already wrote it."""
    files.write_if_absent(df.sparkSession, f"{path}/batch={batch_id}", df.write.parquet)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows that a stream has appended to ``path`` so far."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
