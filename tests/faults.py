"""Fault injection that simulates executor loss in a local session."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def assert_survives_lost_shuffles(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> None:
    """Assert that a result is unchanged when recomputed after losing half its shuffle map outputs.

    Output from retried tasks is combined with the surviving map outputs, so rows are lost or
    duplicated unless every task partitions its rows deterministically.
    """
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    result_df = build_df()
    expected = sorted(map(repr, result_df.collect()))
    num_lost_outputs = 0
    for shuffle_id in range(first_shuffle_id, spark._jsc.sc().newShuffleId()):
        if (status_option := tracker.shuffleStatuses().get(shuffle_id)).isDefined():
            shuffle_status = status_option.get()
            for map_index in range(0, shuffle_status.numAvailableMapOutputs(), 2):
                shuffle_status.removeMapOutput(map_index, shuffle_server_id)
            num_lost_outputs += shuffle_status.findMissingPartitions().size()
    tracker.incrementEpoch()
    assert num_lost_outputs and expected
    assert sorted(map(repr, result_df.collect())) == expected
