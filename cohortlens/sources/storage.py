"""Table storage: publish a DataFrame as a Parquet table and read it back.

Tables are plain Parquet directories, written with Spark's own writers so each
write is a distributed job and a failed task is simply retried.  ``publish``
replaces the table at ``path`` (Spark's overwrite mode), so point it only at
tables this library manages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh private folder of its own, registered as the session's
    checkpoint directory; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` under :func:`shared_dir`.

    Nothing is created here: Spark's writers and streaming checkpoints create
    the folders they write, on whatever file system the path names.
    """
    return f"{shared_dir(spark)}/cohortlens/{name}/{uuid.uuid4().hex}"


def publish(df: DataFrame, path: str, partition_by: str | list[str] | None = None, sort_within: list[str | Column] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any previous version.

    ``partition_by`` lays files out by column value so date filters prune whole
    folders.  Rows are clustered by those columns with a ``rebalance`` hint, so
    each task writes few files while adaptive execution still splits a hot
    partition value over several tasks.  ``sort_within`` orders rows inside each
    file (cheap, no global sort).
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if cols:
        df = df.hint("rebalance", *cols)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str], sort_within: list[str | Column] | None = None) -> None:
    """Overwrite only the partitions of the table at ``path`` that ``df`` has rows for.

    Uses Spark's dynamic partition overwrite: partitions without rows in ``df``
    are left untouched, so an incremental refresh rewrites only the dates it
    touches.  ``sort_within`` orders rows inside each file.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df = df.hint("rebalance", *cols)
    (
        (df.sortWithinPartitions(*sort_within) if sort_within else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a published table; ``columns`` restores the column order after partitioning."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
