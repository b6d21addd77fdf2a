"""Loading batch files into the raw event table, and restarting after a stopped load.

The logic is pure DataFrame code; :mod:`cohortlens.plans.loads` writes the
results.  Batch ids for new files are assigned on the small table of distinct
file names, never with a window over all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.lines import bad_lines, good_lines
from cohortlens.sources.tables import EVENT_COLUMNS


def file_batches(files: DataFrame, first_batch: DataFrame | int) -> DataFrame:
    """Give each distinct ``file_name`` a new load batch id, in file-name order.

    ``first_batch`` is an int or a one-row DataFrame with column ``base``; ids
    are ``base + 1, base + 2, ...``.  Only the distinct file names go through the
    ordering window, so the single-partition sort is as small as the file list.
    """
    names = files.select("file_name").distinct()
    rank = F.row_number().over(Window.orderBy("file_name"))
    ranked = names.select("file_name", rank.cast("long").alias("_rank"))
    if isinstance(first_batch, int):
        return ranked.select("file_name", (F.lit(first_batch) + F.col("_rank")).alias("load_batch"))
    return ranked.crossJoin(F.broadcast(first_batch.select("base"))).select(
        "file_name", (F.col("base") + F.col("_rank")).cast("long").alias("load_batch")
    )


def waiting_files(lines: DataFrame, load_log: DataFrame) -> DataFrame:
    """Files present in ``lines`` without a ``done`` attempt in ``load_log``: ``file_name``."""
    done = load_log.where(F.col("status") == "done").select("file_name")
    return lines.select("file_name").distinct().join(done, "file_name", "left_anti")


def stamp_batches(
    checked: DataFrame, files: DataFrame, first_batch: DataFrame | int, loaded_at: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Good rows, bad lines and a per-file report from checked lines, with a new batch per file.

    ``checked`` comes from :func:`cohortlens.sources.lines.check_event_lines`;
    store it first (the jobs do) so the three outputs share one parse.  Returns
    ``(good, bad, report)``: ``good`` has the eight event columns,
    ``file_name``, ``line_no``, ``load_batch`` and ``loaded_at``; ``bad`` the
    quarantined lines with a reason; ``report`` good and bad line counts per
    file with its batch id (files of ``files`` without any line count zero).
    """
    batches = file_batches(files, first_batch)
    # one row per file: sent to the lines, so a large file's lines stay with many tasks
    good = good_lines(checked).join(F.broadcast(batches), "file_name").select(
        *EVENT_COLUMNS, "file_name", "line_no", "load_batch", F.lit(loaded_at).cast("timestamp").alias("loaded_at")
    )
    bad = bad_lines(checked)
    counts = checked.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"), F.count_if(F.col("reason").isNotNull()).alias("bad_lines")
    )
    report = batches.join(counts, "file_name", "left").select(
        "file_name",
        "load_batch",
        F.coalesce("good_lines", F.lit(0)).cast("long").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
    )
    return good, bad, report
