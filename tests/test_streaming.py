"""Streaming jobs over small landing folders built by the tests, with a stop and restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import activity, growth
from cohortlens.operators.staging import stage_events
from cohortlens.sources.lines import parse_event_lines
from cohortlens.sources.tables import EVENT_LINES_SCHEMA, read_event_lines, read_miles_events
from cohortlens.streaming import ingest, metrics
from tests.helpers import raw_frame, rows_of, utc

D = dt.date


def land(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival-{i:03d}")


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_miles_events(spark, small_dir)


def _arrive_in_two_waves(spark, raw, tmp, run, read):
    batches = sorted(r[0] for r in raw.select("load_batch").distinct().collect())
    half = len(batches) // 2
    landing = f"{tmp}/landing"
    for i, waves in enumerate((batches[:half], batches[half:])):
        land(raw.where(F.col("load_batch").isin(waves)), landing, i)
        run(spark, f"{landing}/*", f"{tmp}/ckpt", f"{tmp}/sink")
    return read(spark, f"{tmp}/sink")


def test_streaming_dau_matches_batch(spark, raw, tmp_path):
    got = _arrive_in_two_waves(spark, raw, str(tmp_path), metrics.run_dau, metrics.read_dau)
    want = activity.active_users(stage_events(raw), "day")
    assert rows_of(got) == rows_of(want)


def test_streaming_growth_matches_batch(spark, raw, tmp_path):
    got = _arrive_in_two_waves(spark, raw, str(tmp_path), metrics.run_growth_daily, metrics.read_growth_daily)
    assert rows_of(got) == rows_of(growth.growth_accounting(stage_events(raw), "day"))


def test_streaming_quality_and_category(spark, raw, tmp_path):
    q = _arrive_in_two_waves(spark, raw, str(tmp_path / "q"), metrics.run_quality_counts, metrics.read_quality_counts)
    assert q.agg(F.sum("rows")).first()[0] == raw.count()
    assert q.agg(F.sum("null_user_id")).first()[0] == raw.where("user_id IS NULL").count()
    c = _arrive_in_two_waves(spark, raw, str(tmp_path / "c"), metrics.run_category_miles, metrics.read_category_miles)
    primary = raw.where("event_type IN ('miles_earned','miles_redeemed') AND event_time IS NOT NULL")
    assert c.agg(F.sum("events")).first()[0] == primary.count()


def test_late_row_restates_later_day(spark, tmp_path):
    # Invented rows: u1 earns on 03-01 and 03-03; a late row for 03-02 arrives afterwards.
    early = raw_frame(spark, [
        (utc(2025, 3, 1, 9), "u1", "miles_earned", "dining", 10.0, "iOS", None, "SG"),
        (utc(2025, 3, 3, 9), "u1", "miles_earned", "dining", 10.0, "iOS", None, "SG"),
    ])
    late = raw_frame(spark, [(utc(2025, 3, 2, 9), "u1", "miles_earned", "dining", 10.0, "iOS", None, "SG")])
    landing, ckpt, sink = f"{tmp_path}/landing", f"{tmp_path}/ckpt", f"{tmp_path}/sink"
    land(early, landing, 0)
    metrics.run_growth_daily(spark, f"{landing}/*", ckpt, sink)
    first = {r[0]: r[3] for r in metrics.read_growth_daily(spark, sink).collect()}
    assert first[D(2025, 3, 3)] == 1
    land(late, landing, 1)
    metrics.run_growth_daily(spark, f"{landing}/*", ckpt, sink)
    rows = {r[0]: r[1:4] for r in metrics.read_growth_daily(spark, sink).collect()}
    assert rows == {D(2025, 3, 1): (1, 0, 0), D(2025, 3, 2): (0, 1, 0), D(2025, 3, 3): (0, 1, 0)}


def test_growth_sink_grows_with_dates_not_members(spark, tmp_path):
    # Invented rows: 50 members earn on two days in a row; half of them come back with a repeated row and a new day.
    def earn(day, members):
        return [(utc(2025, 3, day, 9), f"u{i}", "miles_earned", "dining", 10.0, "iOS", None, "SG") for i in members]

    landing, ckpt, sink = f"{tmp_path}/landing", f"{tmp_path}/ckpt", f"{tmp_path}/sink"
    land(raw_frame(spark, earn(1, range(50)) + earn(2, range(50))), landing, 0)
    metrics.run_growth_daily(spark, f"{landing}/*", ckpt, sink)
    land(raw_frame(spark, earn(2, range(25)) + earn(4, range(25))), landing, 1)
    metrics.run_growth_daily(spark, f"{landing}/*", ckpt, sink)
    stored = spark.read.parquet(f"{sink}/batch_id=*").select("calendar_date", "user_status", "delta")
    assert rows_of(stored) == [(D(2025, 3, 1), "new", 50), (D(2025, 3, 2), "retained", 50), (D(2025, 3, 4), "resurrected", 25)]
    rows = {r[0]: r[1:4] for r in metrics.read_growth_daily(spark, sink).collect()}
    assert rows == {D(2025, 3, 1): (50, 0, 0), D(2025, 3, 2): (0, 50, 0), D(2025, 3, 4): (0, 0, 25)}


def test_new_members_revised_by_late_rows(spark, tmp_path):
    # Invented rows: u1 first seen on 03-05, then a late row moves their first date to 03-01.
    landing, ckpt, sink = f"{tmp_path}/landing", f"{tmp_path}/ckpt", f"{tmp_path}/sink"
    land(raw_frame(spark, [(utc(2025, 3, 5), "u1", "like", None, None, "iOS", None, "SG")]), landing, 0)
    metrics.run_new_members(spark, f"{landing}/*", ckpt, sink)
    land(raw_frame(spark, [(utc(2025, 3, 1), "u1", "like", None, None, "iOS", None, "SG")]), landing, 1)
    metrics.run_new_members(spark, f"{landing}/*", ckpt, sink)
    assert rows_of(metrics.read_new_members(spark, sink)) == [(D(2025, 3, 1), 1)]


def test_streaming_ingest_matches_batch_parse(spark, small_dir, tmp_path):
    lines = read_event_lines(spark, small_dir)
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, ckpt, out = f"{tmp_path}/landing", f"{tmp_path}/ckpt", f"{tmp_path}/out"
    for i, name in enumerate(files):
        land(lines.where(F.col("file_name") == name).select(*EVENT_LINES_SCHEMA.fieldNames()), landing, i)
        if i == len(files) // 2:
            ingest.run_ingest(spark, f"{landing}/*", ckpt, out)
    ingest.run_ingest(spark, f"{landing}/*", ckpt, out)
    ingest.run_ingest(spark, f"{landing}/*", ckpt, out)
    good, bad = parse_event_lines(lines)
    assert rows_of(ingest.read_ingested(spark, out)) == rows_of(good)
    assert spark.read.parquet(f"{out}/quarantine/batch_id=*").count() == bad.count()
