"""Load audits over the raw event table: duplicates, late rows and load counts.

No column identifies an event, so an event is the tuple of its eight columns,
with nulls equal to nulls (Spark grouping semantics).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.sources.tables import EVENT_COLUMNS
from cohortlens.tuning import partitions_for


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Events found on two or more rows, with the copy count and distinct load batches."""
    grouped = raw.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("load_batch")).cast("long").alias("load_batches")
    )
    return grouped.where(F.col("copies") >= 2)


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per distinct event with its copy count and earliest ``loaded_at``.

    Few events repeat, so rows are shuffled first and then grouped once, in tasks of bounded size.
    """
    dealt = raw.repartition(partitions_for(raw), "user_id", "event_time")
    return dealt.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at")
    )


def late_arrivals(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load batch: first load time, rows, rows loaded ``late_days`` or more after the event, and the longest delay."""
    delay = F.datediff(utc_date("loaded_at"), utc_date("event_time")).cast("long")
    return raw.groupBy("load_batch").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= late_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def cohort_restatements(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Members whose cohort date moved because rows loaded after ``as_of`` reached back before it."""
    rows = raw.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    day = utc_date("event_time")
    cohorts = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("loaded_at") <= F.lit(as_of), day)).alias("cohort_before"),
        F.min(day).alias("cohort_after"),
    )
    return cohorts.where(F.col("cohort_before").isNotNull() & (F.col("cohort_before") != F.col("cohort_after")))


def reconcile_load_counts(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Each load attempt's reported row count against the rows it left in the raw table.

    Batches present in the raw table but missing from the log get a row with
    null file, status and reported count.
    """
    present = raw.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows_present"))
    log = load_log.select("load_batch", "file_name", "status", "rows_loaded")
    joined = log.join(present, "load_batch", "full")
    rows_present = F.coalesce(F.col("rows_present"), F.lit(0)).cast("long")
    return joined.select(
        "load_batch",
        "file_name",
        "status",
        "rows_loaded",
        rows_present.alias("rows_present"),
        F.when(F.col("rows_loaded").isNotNull(), F.col("rows_loaded") == rows_present).alias("matches"),
    )


def repeated_loads(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """``load_batch, file_name, rows``: finished loads of files that another load holds more completely.

    Of a file's finished loads the one with the most rows stays, then the earliest.
    """
    done = load_log.where("status = 'done'").select("load_batch", "file_name", "started_at")
    counts = done.join(raw.groupBy("load_batch").agg(F.count("*").alias("n")), "load_batch", "left").withColumn("rows", F.coalesce("n", F.lit(0)))
    best = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("rows"), "started_at", "load_batch"))
    return counts.withColumn("place", best).where("place > 1").select("load_batch", "file_name", "rows")
