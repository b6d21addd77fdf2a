"""Idempotent micro-batch sinks.

``foreachBatch`` may replay a micro-batch after a failure.  Every sink here
writes micro-batch ``N`` to its own ``batch_id=N`` folder with overwrite, so a
replay replaces exactly what the first attempt wrote and nothing is doubled.
Update-mode aggregates write only the keys a micro-batch changed; readers take
each key's row from its latest micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch under ``path/batch_id=N``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows a sink has stored, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that wrote it (keys compare null-safely)."""
    rows = read_batches(spark, path)
    latest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest")).drop("_latest", "batch_id")


def run_query(writer, checkpoint: str, trigger: dict | None) -> None:
    """Start a configured ``writeStream`` with ``checkpoint`` and wait when it is a bounded run."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
