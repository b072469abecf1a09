"""Helpers for repartitioning documents before exploding them into tokens or n-grams.

Spark sizes tasks by input bytes, which works poorly for text: one megabyte can explode into
millions of rows.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TEXT_BYTES_PER_TASK = 4 * 2**20
# Soft cap on tasks per core. Beyond it, tasks grow to MAX_TASK_GROWTH times the target size
# before more tasks are added.
MAX_TASKS_PER_CORE = 16
MAX_TASK_GROWTH = 16


def repartition_by_key(
    documents: DataFrame, key: str, text_bytes: int = 0
) -> DataFrame:
    """Hash-partition documents by their unique key.

    Downstream aggregations and joins on that key reuse the partitioning, so the compact text is
    shuffled once instead of the much larger tables derived from it.
    """
    return documents.repartition(task_count(documents, text_bytes), key)


def task_count(df: DataFrame, text_bytes: int = 0) -> int:
    """Return the number of tasks to use for an expensive transformation of ``df``.

    Compressed files and checkpoints hide the true text size, so pass ``text_bytes`` if known.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    soft_cap = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_cores * MAX_TASKS_PER_CORE,
    )
    num_tasks = max(_input_tasks(df), text_bytes // TEXT_BYTES_PER_TASK)
    return min(
        round_up_to_cores(spark, num_tasks),
        max(soft_cap, round_up_to_cores(spark, num_tasks / MAX_TASK_GROWTH)),
    )


def round_up_to_cores(spark: SparkSession, num_tasks: float) -> int:
    """Round a task count up to a multiple of the core count, so no core idles in the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(num_tasks / num_cores), 1) * num_cores


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance a small aggregate that Spark would otherwise coalesce into too few partitions."""
    return df.repartition(task_count(df))


def ensure_min_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition a small input to one partition per core. Skip large inputs and streams."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.isStreaming or _input_tasks(documents) >= num_cores:
        return documents
    return documents.repartition(num_cores)


def _input_tasks(df: DataFrame) -> int:
    """Estimate the task count of the plan's largest input without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_leaf_tasks(leaves.apply(i)) for i in range(leaves.size()))


def _leaf_tasks(leaf) -> int:
    # A checkpoint inherits its plan's size estimate, which joins inflate too much to be usable.
    if leaf.nodeName() == "LogicalRDD":
        return leaf.rdd().getNumPartitions()
    return int(str(leaf.stats().sizeInBytes())) // TEXT_BYTES_PER_TASK
