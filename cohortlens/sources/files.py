"""Read CSV event batch files of any size from storage into lines and typed raw rows.

Spark reads a large file in splits, and a line's number depends on all splits before its
own.  So the lines are stored once with their split and their place in it.  The lines of
each split are then counted, and the counts before a split are added to its lines' places.
The lines go through the checks of :mod:`cohortlens.sources.lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.lines import check_event_lines, good_lines
from cohortlens.sources.storage import new_run_dir, publish, read_table


def read_batch_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the CSV files under ``path``.

    ``file_name`` is the file's base name; ``line_no`` counts from 1.  A final
    newline does not make an extra empty line.  A byte-order mark that opens a file is
    left out.  Many tasks share a large file, and none holds more than a few lines.
    """
    of = F.col("_metadata")
    # ids rise by one from line to line of a split, as one task reads it from front to back
    placed = spark.read.text(path, lineSep="\n").select(
        of["file_path"].alias("file"), of["file_block_start"].alias("split"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")
    )
    stored = new_run_dir(spark, "file_lines")
    publish(placed, stored)
    placed = read_table(spark, stored)
    splits = placed.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("split")) - F.col("lines")
    # one row per split: sent to the lines, so no task gathers the lines of several splits
    numbered = placed.join(F.broadcast(splits.withColumn("before", before)), ["file", "split"])
    return numbered.select(
        F.element_at(F.split("file", "/"), -1).alias("file_name"), (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line"
    )


def read_events_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed raw event rows and checked lines of the CSV batch files under ``path``.

    Returns ``(events, checked)``: ``events`` has the eight raw columns plus
    ``file_name`` and ``line_no`` for every good line; ``checked`` has every
    non-blank, non-header line with its ``reason`` (null when good), for
    quarantine.  The schema is the declared raw schema, never an inferred one.
    """
    checked = check_event_lines(read_batch_file_lines(spark, path))
    return good_lines(checked), checked
