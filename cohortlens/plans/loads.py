"""Jobs for load audits, batch ingestion and restarting stopped loads."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import loading, loads
from cohortlens.sources.files import read_batch_file_lines
from cohortlens.sources.lines import check_event_lines, good_lines
from cohortlens.sources.storage import new_run_dir, publish, read_table, replace_partitions
from cohortlens.sources.tables import (
    EVENT_COLUMNS,
    LOAD_LOG_SCHEMA,
    RAW_EVENT_SCHEMA,
    read_event_lines,
    read_load_log,
    read_miles_events,
)

# Default cut between "before" and "after" loads for cohort restatements.
RESTATEMENT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PARSED_COLUMNS = EVENT_COLUMNS + ("file_name", "line_no")


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events recorded more than once, with copies and load batches."""
    return loads.duplicate_events(read_miles_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows and the longest delay per load batch."""
    return loads.late_arrivals(read_miles_events(spark, tables_dir))


def cohort_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose cohort date moved after rows loaded since 2026-01-01 UTC."""
    return loads.cohort_restatements(read_miles_events(spark, tables_dir), RESTATEMENT_AS_OF)


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against present row counts per load attempt."""
    return loads.reconcile_load_counts(read_miles_events(spark, tables_dir), read_load_log(spark, tables_dir))


def write_deduplicated(raw: DataFrame, path: str) -> None:
    """Store one row per distinct event at ``path``, replacing the previous version."""
    publish(loads.dedupe_events(raw), path)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored deduplicated event table."""
    path = new_run_dir(spark, "dedupe_events") + "/events"
    write_deduplicated(read_miles_events(spark, tables_dir), path)
    return read_table(spark, path)


def create_event_table(raw: DataFrame, load_log: DataFrame, path: str) -> None:
    """Store a raw event table and its load log as a managed table at ``path``.

    ``path/rows`` has one ``first_batch=<id>`` folder per run of the loader, named after the
    run's lowest new batch id, so a run adds a folder and never touches the rows of others.
    The number of folders doesn't grow with the number of files loaded.  Use it once to
    convert a raw table; its rows go to ``first_batch=0``.
    """
    publish(raw, f"{path}/rows/first_batch=0")
    publish(load_log.select(*LOAD_LOG_SCHEMA.fieldNames()), f"{path}/log")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(RAW_EVENT_SCHEMA).parquet(f"{path}/rows")
    if any("/first_batch=" not in file for file in rows.inputFiles()):
        raise ValueError(f"{path}/rows has files outside first_batch folders; convert it with create_event_table")
    return rows.select(*RAW_EVENT_SCHEMA.fieldNames())


def load_attempts(spark: SparkSession, path: str) -> DataFrame:
    """The load log: each attempt of the managed table at ``path`` with its latest status.

    The log is only appended to, once when an attempt starts and once when it is done.
    """
    names = LOAD_LOG_SCHEMA.fieldNames()
    entries = spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{path}/log")
    latest = F.max_by(F.struct(*names), F.col("status") == "done").alias("latest")
    return entries.groupBy("load_batch").agg(latest).select("latest.*").select(*names)


def finished_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of the managed table at ``path`` without those that stopped attempts left."""
    stopped = load_attempts(spark, path).where("status != 'done'").select("load_batch")
    # a few ids: sent to the rows, which stay where they are
    return _rows(spark, path).join(F.broadcast(stopped), "load_batch", "left_anti").select(*RAW_EVENT_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bad lines of all loads into the managed table at ``path``: file_name, line_no, line, reason and load_batch."""
    schema = "file_name string, line_no long, line string, reason string, load_batch long"
    try:
        return spark.read.schema(schema).parquet(f"{path}/quarantine").drop("first_batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_waiting_files(spark: SparkSession, lines: DataFrame, path: str, started_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Add every file of ``lines`` that has no finished load to the managed table at ``path``.

    Each file becomes a load attempt with an id above all that the log or the rows hold.
    The attempts are logged as ``running``, their good rows and quarantined lines are
    written, and they are then logged as ``done``.  After a stop at any point, calling
    this again loads the files of unfinished attempts anew, and
    :func:`finished_events` leaves out what those had written.  Returns the per-file report and
    the checked lines, both stored.
    """
    run = new_run_dir(spark, "load")
    attempts = load_attempts(spark, path)
    waiting = loading.waiting_files(lines, attempts)
    known = attempts.select("load_batch").union(_rows(spark, path).select("load_batch"))
    highest = known.agg(F.coalesce(F.max("load_batch"), F.lit(0)).alias("base")).first()["base"]
    publish(waiting, f"{run}/waiting")
    waiting = read_table(spark, f"{run}/waiting")
    publish(check_event_lines(lines.join(F.broadcast(waiting), "file_name", "left_semi")), f"{run}/checked")
    checked = read_table(spark, f"{run}/checked")
    good, bad, report = loading.stamp_batches(checked, waiting, highest, started_at)
    publish(report, f"{run}/report")
    report = read_table(spark, f"{run}/report")

    def log(status: str, finished_at: dt.datetime | None, rows: Column) -> None:
        entry = {
            "load_batch": F.col("load_batch"),
            "file_name": F.col("file_name"),
            "started_at": F.lit(started_at).cast("timestamp"),
            "finished_at": F.lit(finished_at).cast("timestamp"),
            "status": F.lit(status),
            "rows_loaded": rows.cast("long"),
        }
        report.select(*(entry[name].alias(name) for name in LOAD_LOG_SCHEMA.fieldNames())).write.mode("append").parquet(f"{path}/log")

    log("running", None, F.lit(None))
    first_batch = F.lit(highest + 1).alias("first_batch")
    replace_partitions(good.select(*RAW_EVENT_SCHEMA.fieldNames(), first_batch), f"{path}/rows", "first_batch")
    bad = bad.join(F.broadcast(report.select("file_name", "load_batch")), "file_name")
    replace_partitions(bad.select("*", first_batch), f"{path}/quarantine", "first_batch")
    log("done", dt.datetime.now(dt.timezone.utc), F.col("good_lines"))
    return report, checked


def ingest_event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the waiting CSV batch files into a new managed table; return the good rows as parsed.

    The table starts with the given load log, so batch ids continue after it.
    """
    path = new_run_dir(spark, "ingest_event_batches") + "/events"
    create_event_table(read_miles_events(spark, tables_dir).limit(0), read_load_log(spark, tables_dir), path)
    _, checked = load_waiting_files(spark, read_event_lines(spark, tables_dir), path, dt.datetime.now(dt.timezone.utc))
    return good_lines(checked).select(*PARSED_COLUMNS)


def load_event_stream(spark: SparkSession, file: str, path: str) -> DataFrame:
    """Load the CSV file ``file``, of any size, into the managed event table at ``path``.

    Returns its good rows with their ``line_no``; bad lines are in :func:`quarantined_lines`.
    """
    _, checked = load_waiting_files(spark, read_batch_file_lines(spark, file), path, dt.datetime.now(dt.timezone.utc))
    return good_lines(checked).select(*EVENT_COLUMNS, "line_no")
