"""Schemas and readers of the stored source tables.

The readers take the folder holding ``<name>.parquet`` tables and always apply
the declared schema, so a file with a drifted type fails loudly instead of
silently changing a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight columns that describe one event, in CSV header order.
EVENT_COLUMNS = (
    "event_time",
    "user_id",
    "event_type",
    "transaction_category",
    "miles_amount",
    "platform",
    "utm_source",
    "country",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("transaction_category", T.StringType()),
        T.StructField("miles_amount", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The raw event table: the event columns plus the load attempt that wrote the row.
RAW_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("load_batch", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One row per line of a waiting CSV batch file.
EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One row per load attempt of a batch file.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_batch", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def load_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_miles_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event table ``miles_events`` as loaded, duplicates and dirty values included."""
    return load_table(spark, tables_dir, "miles_events", RAW_EVENT_SCHEMA)


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the CSV batch files that are still waiting to be loaded."""
    return load_table(spark, tables_dir, "event_lines", EVENT_LINES_SCHEMA)


def read_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load attempt of a batch file."""
    return load_table(spark, tables_dir, "load_log", LOAD_LOG_SCHEMA)
