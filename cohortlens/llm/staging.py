"""Intermediate tables, written once to the shared folder and read back.

A stored table cuts the plan's lineage and survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.sources.storage import new_run_dir, publish, read_table


def staged(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` under the shared folder and return the stored table."""
    path = new_run_dir(df.sparkSession, name)
    publish(df, path)
    return read_table(df.sparkSession, path)
