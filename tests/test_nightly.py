"""The nightly run over an existing raw table, and a second run after it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import nightly
from cohortlens.plans.loads import create_event_table, finished_events
from cohortlens.plans.marts import read_event_fact
from cohortlens.sources.tables import EVENT_LINES_SCHEMA, LOAD_LOG_SCHEMA, RAW_EVENT_SCHEMA
from cohortlens.sources.versions import read_version
from tests.helpers import rows_of, utc

# Invented for the test: one finished and one stopped load, and three waiting files.
RAW = [
    (utc(2026, 5, 1, 9), "u1", "like", None, None, "iOS", None, "SG", 1, utc(2026, 5, 2)),
    (utc(2026, 5, 1, 9), "u2", "like", None, None, "iOS", None, "SG", 2, utc(2026, 5, 3)),
]
LOG = [
    (1, "events_2026-05-01.csv", utc(2026, 5, 2), utc(2026, 5, 2), "done", 1),
    (2, "events_2026-05-02.csv", utc(2026, 5, 3), None, "running", None),
]
LINES = [
    ("events_2026-05-02.csv", 1, "2026-05-01 09:00:00 UTC,u2,like,,,iOS,,SG"),
    ("events_2026-05-02.csv", 2, "2026-05-02 09:00:00 UTC,u1,like,,,iOS,,SG"),
    ("events_2026-05-02.csv", 3, "too,few,fields"),
    ("events_2026-05-03.csv", 1, "2026-05-03 09:00:00 UTC,u2,share,,,iOS,,SG"),
    ("events_2026-05-03.csv", 2, "2026-05-03 09:00:00 UTC,u3,miles_earned,dining,5,iOS,,SG"),
    ("undated.csv", 1, "2026-05-03 09:00:00 UTC,,like,,,iOS,,SG"),
]
D = dt.date


def test_nightly_update_adds_waiting_days_once(spark, tmp_path):
    table, marts = f"{tmp_path}/events", f"{tmp_path}/marts"
    lines = spark.createDataFrame(LINES, EVENT_LINES_SCHEMA)
    create_event_table(spark.createDataFrame(RAW, RAW_EVENT_SCHEMA), spark.createDataFrame(LOG, LOAD_LOG_SCHEMA), table)
    nightly.start_marts(spark, table, marts)

    got = nightly.nightly_update(spark, lines, table, marts)
    columns = ["load_date", "files", "rows_added", "bad_lines", "raw_rows", "new_members"]
    assert got.columns == columns
    assert {tuple(r) for r in got.collect()} == {(D(2026, 5, 2), 1, 2, 1, 3, 1), (D(2026, 5, 3), 1, 2, 0, 5, 1), (None, 1, 1, 0, 6, 0)}

    assert nightly.nightly_update(spark, lines, table, marts).count() == 0
    fact = read_event_fact(spark, f"{marts}/build_event_fact")
    assert rows_of(fact, "event_time", "user_id") == rows_of(finished_events(spark, table), "event_time", "user_id")
    assert fact.count() == 6
    assert read_version(spark, f"{marts}/metrics/dau").agg(F.sum("DAU")).first()[0] == 5
    assert read_version(spark, f"{marts}/quality_report").count() == 9


def test_a_run_after_a_stop_reports_what_was_loaded_before_it(spark, tmp_path, monkeypatch):
    table, marts = f"{tmp_path}/events", f"{tmp_path}/marts"
    # one event is dated on the last day that a date can hold
    lines = spark.createDataFrame([*LINES, ("events_2026-05-03.csv", 3, "9999-12-31 23:00:00 UTC,u1,like,,,iOS,,SG")], EVENT_LINES_SCHEMA)
    create_event_table(spark.createDataFrame(RAW, RAW_EVENT_SCHEMA), spark.createDataFrame(LOG, LOAD_LOG_SCHEMA), table)
    nightly.start_marts(spark, table, marts)
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "refresh_metrics", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_update(spark, lines, table, marts)
    assert read_version(spark, f"{marts}/quality_report").count() == 9
    got = nightly.nightly_update(spark, lines, table, marts)
    assert {tuple(r) for r in got.collect()} == {(D(2026, 5, 2), 1, 2, 1, 3, 1), (D(2026, 5, 3), 1, 3, 0, 6, 1), (None, 1, 1, 0, 7, 0)}
    assert nightly.nightly_update(spark, lines, table, marts).count() == 0
    assert read_version(spark, f"{marts}/load_summary").count() == 3
    fact = read_event_fact(spark, f"{marts}/build_event_fact")
    assert rows_of(fact, "event_time", "user_id") == rows_of(finished_events(spark, table), "event_time", "user_id")
