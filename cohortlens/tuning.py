"""Session settings sized to the data: what a large run of these jobs needs.

Every heavy job here shuffles reduced rows (member-days, member-periods), so
shuffle volume is a fraction of the input; partitions are sized from the input
bytes so each reducer handles a few hundred megabytes, and adaptive execution
coalesces small ones and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

MB = 1024 * 1024

# Target bytes of input per scan split and per shuffle partition.
SCAN_SPLIT_BYTES = 256 * MB
SHUFFLE_PARTITION_BYTES = 256 * MB
# Most rows, on average, that one task sorts or groups when whole event rows are shuffled.
ROWS_PER_TASK = 1_000_000


def partitions_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of shuffle partitions that keeps a task's rows, and so its memory, the same at every table size.

    Adaptive execution sizes partitions by compressed bytes, and event rows take many times
    that in memory.  Counting a stored table reads only its files' footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / rows_per_task))


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of raw Parquet on ``total_cores`` cores.

    Shuffle partitions start at one per ``SHUFFLE_PARTITION_BYTES`` of input
    (never fewer than two per core), an upper bound that adaptive execution
    coalesces once it sees the reduced shuffle sizes.  Skewed partitions of
    joins and rebalanced writes are split; streaming state goes to RocksDB on
    executor disk.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_scale_settings(builder, input_bytes: int, total_cores: int):
    """Set :func:`scale_settings` on a ``SparkSession.Builder`` and return it."""
    for key, value in scale_settings(input_bytes, total_cores).items():
        builder = builder.config(key, value)
    return builder
