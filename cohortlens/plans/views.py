"""Temp views for SQL users: the stored tables and the derived core tables by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortlens.operators.staging import calendar, stage_events, stage_users
from cohortlens.sources.tables import read_event_lines, read_load_log, read_miles_events


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register ``miles_events``, ``event_lines``, ``load_log``, ``fct_events``, ``dim_users`` and ``calendar``.

    The core views are lazy: a query over ``fct_events`` is planned against the
    raw table, so filters and column pruning still reach the Parquet scan.
    Returns the view names.
    """
    raw = read_miles_events(spark, tables_dir)
    views = {
        "miles_events": raw,
        "event_lines": read_event_lines(spark, tables_dir),
        "load_log": read_load_log(spark, tables_dir),
        "fct_events": stage_events(raw),
        "dim_users": stage_users(raw),
        "calendar": calendar(spark),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
