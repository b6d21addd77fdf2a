"""Readers for the raw tables, the CSV batch-line parser and table storage."""

from cohortlens.sources.files import read_batch_file_lines, read_events_csv
from cohortlens.sources.lines import HEADER, check_event_lines, parse_event_lines
from cohortlens.sources.storage import publish, read_table, replace_partitions, shared_dir
from cohortlens.sources.tables import (
    EVENT_COLUMNS,
    EVENT_LINES_SCHEMA,
    LOAD_LOG_SCHEMA,
    RAW_EVENT_SCHEMA,
    load_table,
    read_event_lines,
    read_load_log,
    read_miles_events,
)

__all__ = [
    "EVENT_COLUMNS",
    "EVENT_LINES_SCHEMA",
    "HEADER",
    "LOAD_LOG_SCHEMA",
    "RAW_EVENT_SCHEMA",
    "load_table",
    "check_event_lines",
    "parse_event_lines",
    "read_batch_file_lines",
    "read_events_csv",
    "publish",
    "read_event_lines",
    "read_load_log",
    "read_miles_events",
    "read_table",
    "replace_partitions",
    "shared_dir",
]
