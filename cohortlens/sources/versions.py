"""Tables that are replaced without a gap: each version has folders of its own.

A version is written completely first.  One small file in ``versions`` then names its
folders, and only that file makes it the current one, so readers find the whole old table or
the whole new one, and a write that stops halfway changes nothing for them.

A version can share folders with the one it is based on: updating some partitions writes
only those.  Old versions stay readable until :func:`unused_folders` are deleted.  One job at
a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.storage import publish

_ENTRY = "version long, folders array<string>, schema string, note string"
_NULL = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Version:
    """One version of a table; ``note`` is what its writer wants to remember."""

    number: int
    folders: list[str]
    schema: T.StructType
    note: dict


def current_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The current version of the table at ``path``, or version ``number``; None if there is none."""
    try:
        entries = spark.read.schema(_ENTRY).json(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if number is not None:
        entries = entries.filter(F.col("version") == number)
    last = entries.orderBy(F.desc("version")).first()
    if last is None:
        return None
    return Version(last.version, last.folders, T.StructType.fromJson(json.loads(last.schema)), json.loads(last.note))


def write_version(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_within: list[str | Column] | None = None,
    based_on: Version | None = None,
    note: dict | None = None,
) -> Version:
    """Store ``df`` as the next version of the table at ``path`` and make it the current one.

    With ``based_on``, partitions of that version for which ``df`` has no rows stay in the
    table.  ``partition_by`` is a column of dates or whole numbers.
    """
    spark, run = df.sparkSession, f"run={uuid.uuid4().hex}"
    publish(df, f"{path}/data/{run}", partition_by, sort_within)
    folders = [run]
    if partition_by:
        stored = spark.read.schema(df.schema).parquet(f"{path}/data/{run}")
        # one value per partition, read from the names of their folders
        values = [row[0] for row in stored.select(partition_by).distinct().collect()]
        written = {f"{partition_by}={_NULL if value is None else value}" for value in values}
        folders = [f"{run}/{part}" for part in sorted(written)]
        folders += [folder for folder in (based_on.folders if based_on else []) if folder.partition("/")[2] not in written]
    last = current_version(spark, path)
    version = Version(1 + (last.number if last else 0), folders, df.schema, note or {})
    entry = [(version.number, version.folders, df.schema.json(), json.dumps(version.note))]
    spark.createDataFrame(entry, _ENTRY).coalesce(1).write.mode("append").json(f"{path}/versions")
    return version


def read_version(spark: SparkSession, path: str, version: Version | None = None, partitions: list | None = None) -> DataFrame:
    """The table at ``path`` as its current version, or as ``version``, holds it.

    With ``partitions``, only folders of these partition values are read.
    """
    version = version or current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no version of a table at {path}")
    folders = version.folders
    if partitions is not None:
        wanted = {_NULL if value is None else str(value) for value in partitions}
        folders = [folder for folder in folders if folder.rpartition("=")[2] in wanted]
    if not folders:
        return spark.createDataFrame([], version.schema)
    found = spark.read.schema(version.schema).option("basePath", f"{path}/data").parquet(*(f"{path}/data/{folder}" for folder in folders))
    return found.select(*(f"`{name}`" for name in version.schema.fieldNames()))


def unused_folders(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders that only versions before the last ``keep`` name, for a clean-up job to delete."""
    entries = spark.read.schema(_ENTRY).json(f"{path}/versions")
    named = entries.select("version", F.explode("folders").alias("folder")).groupBy("folder").agg(F.max("version").alias("last"))
    newest = entries.agg(F.max("version")).first()[0]
    return [f"{path}/data/{row.folder}" for row in named.filter(F.col("last") <= newest - keep).orderBy("folder").collect()]
