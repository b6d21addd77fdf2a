"""Continuous ingestion of CSV batch files, line by line.

The source folder receives files of batch-file lines (``file_name, line_no,
line``).  Every micro-batch is one load attempt: its lines are parsed with the
same rules as the batch loader, good rows go to the raw table and bad lines to
quarantine, each under the micro-batch's own folder, so a replay after a stop
rewrites the same output and no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.lines import bad_lines, check_event_lines, good_lines
from cohortlens.sources.tables import EVENT_COLUMNS, EVENT_LINES_SCHEMA, RAW_EVENT_SCHEMA
from cohortlens.streaming.sinks import read_batches, run_query


def run_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out_dir: str,
    first_batch: int = 0,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> None:
    """Ingest arriving line files into ``out_dir/raw`` and ``out_dir/quarantine``.

    Micro-batch ``N`` gets load batch id ``first_batch + N + 1`` and the time
    of processing as ``loaded_at``.  Parsed rows keep their file name and line
    number next to the raw columns.  A micro-batch takes all files that have landed, or
    ``max_files`` of them.
    """
    stream = spark.readStream.schema(EVENT_LINES_SCHEMA)
    lines = (stream.option("maxFilesPerTrigger", max_files) if max_files else stream).parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        checked = check_event_lines(batch).persist()
        good, bad = good_lines(checked), bad_lines(checked)
        stamped = good.select(
            *EVENT_COLUMNS,
            F.lit(first_batch + batch_id + 1).cast("long").alias("load_batch"),
            F.current_timestamp().alias("loaded_at"),
            "file_name",
            "line_no",
        )
        stamped.write.mode("overwrite").parquet(f"{out_dir}/raw/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        checked.unpersist()

    run_query(lines.writeStream.foreachBatch(load), checkpoint, trigger)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every parsed good line: the eight raw columns plus ``file_name`` and ``line_no``."""
    return read_batches(spark, f"{out_dir}/raw").select(*EVENT_COLUMNS, "file_name", "line_no")


def read_ingested_raw(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested rows with the raw event table's schema."""
    return read_batches(spark, f"{out_dir}/raw").select(*RAW_EVENT_SCHEMA.fieldNames())
