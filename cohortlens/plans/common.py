"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.staging import stage_events
from cohortlens.sources.tables import read_miles_events


def event_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event fact over ``miles_events``, as a lazy projection of the raw table."""
    return stage_events(read_miles_events(spark, tables_dir))
