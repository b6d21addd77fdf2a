"""Builders of small test inputs."""

import datetime as dt

from cohortlens.sources.tables import RAW_EVENT_SCHEMA


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


LOADED = utc(2025, 7, 1)


def raw_frame(spark, rows):
    """Raw event rows from tuples of the eight event columns; load columns default to batch 1."""
    full = [tuple(r) + (1, LOADED) if len(r) == 8 else tuple(r) for r in rows]
    return spark.createDataFrame(full, RAW_EVENT_SCHEMA)


def rows_of(df, *cols):
    """Sorted list of tuples of ``cols`` (all columns when none given)."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, x) for x in t))
