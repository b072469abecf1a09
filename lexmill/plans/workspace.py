"""Reliable checkpoints and scratch storage for intermediate results that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A checkpoint inherits its plan's size estimate, and joins multiply estimates. In iterative jobs
# the estimate can reach millions of digits and stall the planner, so it is reset past this length.
ESTIMATE_DIGITS = 200


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lexmill-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if (
        len(str(checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        <= ESTIMATE_DIGITS
    ):
        return checkpointed
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with :func:`materialize`, then delete its shuffle files.

    The files are no longer needed, but Spark would keep them until the next garbage collection.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed
