"""Batch-file parsing, loading, restarts, incremental refresh and published marts."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.staging import stage_events
from cohortlens.plans import loads as load_jobs
from cohortlens.plans import marts, quality
from cohortlens.sources.lines import HEADER, parse_event_lines
from cohortlens.sources.versions import current_version
from cohortlens.sources.tables import EVENT_COLUMNS, read_event_lines, read_load_log, read_miles_events
from tests.helpers import rows_of, utc

# Lines of an invented batch file, covering every rule of the parser.
LINES = [
    "﻿" + HEADER + "\r",
    "2026-06-01 10:31:01.174858 UTC,u_1,miles_earned,dining,300.0,iOS,search,SG\r",
    "2026-06-01T10:31:01.5Z,u_2,like,,,Android,,MY",
    "2026-06-01T16:39:27+08:00,u_3,share,,,web,,SG",
    "2026-06-01 10:31:01-02:00,u_4,share,,,web,,SG",
    "2026-06-01 10:31:01,u_5,miles_redeemed,retail,-5,iOS,organic,SG",
    '2026-06-01 10:31:01 UTC,u_6,like,,,iOS,"partner,cobrand ""x"" launch",SG',
    ",u_7,like,,,iOS,,SG",
    "",
    "   ",
    HEADER,
    "2026-06-01 10:31:01 UTC,u_8,like,,,iOS,,SG,extra",
    "2026-06-01 10:31:01 UTC,u_9,like",
    '2026-06-01 10:31:01 UTC,u_10,miles_earned,dining,"1,200",iOS,,SG',
    "2026-06-01 10:31:01 UTC,u_11,miles_earned,dining,abc,iOS,,SG",
    "31/05/2026 10:31,u_12,like,,,iOS,,SG",
    "N/A,u_13,like,,,iOS,,SG",
    "2026-02-30 10:31:01 UTC,u_14,like,,,iOS,,SG",
    " 2026-06-01 10:31:01 UTC,u_15,like,,, iOS ,,sg ",
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(LINES)], "file_name string, line_no long, line string")
    good, bad = parse_event_lines(lines)
    good = good.withColumn("micros", F.unix_micros("event_time"))
    return {r["line_no"]: r for r in good.collect()}, {r["line_no"]: r["reason"] for r in bad.collect()}


def micros(t):
    return round(t.timestamp() * 1_000_000)


def test_good_lines_and_values(parsed):
    good, _ = parsed
    assert sorted(good) == [2, 3, 4, 5, 6, 7, 8]
    assert good[2]["micros"] == micros(utc(2026, 6, 1, 10, 31, 1, 174858))
    assert good[3]["micros"] == micros(utc(2026, 6, 1, 10, 31, 1, 500000))
    assert good[4]["micros"] == micros(utc(2026, 6, 1, 8, 39, 27))
    assert good[5]["micros"] == micros(utc(2026, 6, 1, 12, 31, 1))
    assert good[6]["micros"] == micros(utc(2026, 6, 1, 10, 31, 1))
    assert good[2]["miles_amount"] == 300.0 and good[6]["miles_amount"] == -5.0
    assert good[3]["transaction_category"] is None and good[3]["utm_source"] is None
    assert good[7]["utm_source"] == 'partner,cobrand "x" launch'
    assert good[8]["event_time"] is None and good[8]["user_id"] == "u_7"


def test_bad_lines_have_reasons(parsed):
    _, bad = parsed
    assert bad == {
        12: "field_count",
        13: "field_count",
        14: "bad_miles_amount",
        15: "bad_miles_amount",
        16: "bad_event_time",
        17: "bad_event_time",
        18: "bad_event_time",
        19: "bad_event_time",
    }


def test_blank_and_header_lines_are_skipped(parsed):
    good, bad = parsed
    for n in (1, 9, 10, 11):
        assert n not in good and n not in bad


@pytest.mark.parametrize(
    "line, reason",
    [
        ('2026-06-01 10:31:01 UTC,u_1,like,,,iOS,"' + 'x""y' * 50_000 + '",SG', None),
        ("2026-06-01 10:31:01 UTC,u_1,like,,,iOS,,SG\r\r", None),
        ("2026-06-01 10:31:01 UTC,u_1,like,,300\u2028,iOS,,SG", "bad_miles_amount"),
    ],
    ids=["long quoted field", "two carriage returns", "line break after an amount"],
)
def test_unusual_lines(spark, line, reason):
    lines = spark.createDataFrame([("f.csv", 1, line)], "file_name string, line_no long, line string")
    good, bad = parse_event_lines(lines)
    assert [r.reason for r in bad.collect()] == ([reason] if reason else [])
    for row in good.collect():
        assert row.country == ("SG\r" if line.endswith("\r\r") else "SG")
        assert row.utm_source is None or len(row.utm_source) == 150_000


def test_loads_of_two_days_and_a_restart_keep_every_row_once(spark, small_dir, tmp_path, monkeypatch):
    raw, lines, log = read_miles_events(spark, small_dir), read_event_lines(spark, small_dir), read_load_log(spark, small_dir)
    path = str(tmp_path / "events")
    load_jobs.create_event_table(raw, log, path)
    done = log.where("status = 'done'").select("load_batch")
    kept = raw.join(done, "load_batch", "left_semi").count()
    old = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/rows/first_batch=*/*.parquet")}
    assert old
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(names[::2]))
    good = lambda part: parse_event_lines(part)[0].count()

    load_jobs.load_waiting_files(spark, first, path, utc(2026, 7, 1))
    assert load_jobs.finished_events(spark, path).count() == kept + good(first)

    # the second day stops after its rows are written and before the log is closed
    with monkeypatch.context() as patch:
        write = load_jobs.replace_partitions

        def stop(df, to, by):
            if to.endswith("quarantine"):
                raise KeyboardInterrupt
            write(df, to, by)

        patch.setattr(load_jobs, "replace_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            load_jobs.load_waiting_files(spark, lines, path, utc(2026, 7, 2))
    assert load_jobs.finished_events(spark, path).count() == kept + good(first)

    for day in (3, 4):
        load_jobs.load_waiting_files(spark, lines, path, utc(2026, 7, day))
        assert load_jobs.finished_events(spark, path).count() == kept + good(lines)
    assert all(os.path.getmtime(f) == t for f, t in old.items())
    attempts = load_jobs.load_attempts(spark, path)
    assert attempts.where("status = 'done'").join(lines.select("file_name").distinct(), "file_name").count() == len(names)
    assert attempts.count() == attempts.select("load_batch").distinct().count()


def test_loading_refuses_a_raw_table_without_batch_folders(spark, small_dir, tmp_path):
    path = str(tmp_path)
    read_miles_events(spark, small_dir).write.parquet(f"{path}/rows")
    read_load_log(spark, small_dir).write.parquet(f"{path}/log")
    with pytest.raises(ValueError, match="create_event_table"):
        load_jobs.load_waiting_files(spark, read_event_lines(spark, small_dir), path, utc(2026, 7, 1))


def test_date_ranges_leave_out_the_longest_gaps():
    days = [dt.date(1970, 1, 1), dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 9), dt.date(2098, 5, 5)]
    assert marts.date_ranges(days, 3) == [(days[0], days[0]), (days[1], days[3]), (days[4], days[4])]
    assert marts.date_ranges(days, 9) == [(days[0], days[0]), (days[1], days[2]), (days[3], days[3]), (days[4], days[4])]
    assert marts.date_ranges([]) == []


def test_fact_files_are_by_member_newest_first(spark, small_dir, tmp_path):
    marts.publish_event_fact(read_miles_events(spark, small_dir), str(tmp_path / "fact"))
    files = glob.glob(str(tmp_path / "fact" / "data" / "*" / "*" / "*.parquet"))[:40]
    assert len(files) == 40
    for file in files:
        rows = pq.read_table(file, columns=["user_id", "event_time"]).to_pylist()
        keys = [(r["user_id"] or "", r["event_time"] is not None and -r["event_time"].timestamp()) for r in rows]
        assert keys == sorted(keys)


def test_build_marts_names_failed_tables(spark, small_dir, tmp_path, monkeypatch):
    def fail(*_):
        raise ValueError("made to fail")

    monkeypatch.setattr(marts, "_mart_steps", lambda _: [("bad", None, fail), ("after_bad", "bad", fail), ("good", None, marts.stage_users)])
    with pytest.raises(marts.BuildError, match="not built: after_bad, bad; built: build_event_fact, good"):
        marts.build_marts(spark, read_miles_events(spark, small_dir), str(tmp_path))


def test_refresh_rewrites_only_touched_dates(spark, small_dir, tmp_path):
    raw = read_miles_events(spark, small_dir)
    since = utc(2026, 3, 1)
    path = str(tmp_path / "fact")
    marts.publish_event_fact(raw.where(F.col("loaded_at") <= F.lit(since)), path)
    before = set(current_version(spark, path).folders)
    touched = {
        f"event_date={r[0]}" if r[0] is not None else "event_date=__HIVE_DEFAULT_PARTITION__"
        for r in stage_events(raw.where(F.col("loaded_at") > F.lit(since))).select("event_date").distinct().collect()
    }
    reached = marts.refresh_event_fact(spark, raw, path, since, str(tmp_path / "runs"))
    assert reached == raw.agg(F.max("loaded_at")).first()[0]
    after = set(current_version(spark, path).folders)
    # folders of other dates are the same ones, and those of touched dates are new
    assert {folder.partition("/")[2] for folder in before - after} <= touched
    assert {folder.partition("/")[2] for folder in after - before} == touched
    full = stage_events(raw)
    assert rows_of(marts.read_event_fact(spark, path)) == rows_of(full)
    marts.refresh_event_fact(spark, raw, path, since, str(tmp_path / "runs"))
    assert rows_of(marts.read_event_fact(spark, path)) == rows_of(full)
    assert marts.last_refresh(spark, str(tmp_path / "runs")) == reached


def test_build_marts_writes_every_table(spark, small_dir, tmp_path):
    written = dict(marts.build_marts(spark, read_miles_events(spark, small_dir), str(tmp_path)))
    assert len(written) == 15
    assert written["build_calendar"] == 4000 and written["dau"] == 2847


def test_quality_gate_raises_after_storing(spark, small_dir, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(quality.DataQualityError):
        quality.store_quality_report(spark, small_dir, path)
    assert spark.read.parquet(path).count() == 9


def test_dedupe_copies_sum_to_rows(spark, small_dir):
    d = load_jobs.dedupe_events(spark, small_dir)
    assert d.agg(F.sum("copies")).first()[0] == read_miles_events(spark, small_dir).count()
    assert d.select(*EVENT_COLUMNS).distinct().count() == d.count()


def test_csv_files_read_like_lines(spark, tmp_path):
    from cohortlens.sources.files import read_batch_file_lines, read_events_csv

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "events_a.csv").write_text("\n".join(LINES) + "\n", encoding="utf-8", newline="")
    (folder / "events_b.csv").write_text(HEADER + "\r\n" + LINES[1] + "\n", encoding="utf-8", newline="")
    lines = read_batch_file_lines(spark, str(folder))
    assert lines.where("file_name = 'events_a.csv'").count() == len(LINES)
    assert lines.where("file_name = 'events_b.csv'").count() == 2
    events, checked = read_events_csv(spark, str(folder))
    from_files = rows_of(events.where("file_name = 'events_a.csv'").drop("file_name"))
    direct = spark.createDataFrame([("x", i + 1, t) for i, t in enumerate(LINES)], "file_name string, line_no long, line string")
    good, _ = parse_event_lines(direct)
    assert from_files == rows_of(good.drop("file_name"))
    assert checked.where("reason IS NOT NULL").count() == 8


def test_views_answer_sql(spark, small_dir):
    from cohortlens.plans.views import register_views

    assert "fct_events" in register_views(spark, small_dir)
    n = spark.sql("SELECT COUNT(*) FROM fct_events WHERE event_flag = 'primary_action'").first()[0]
    assert n == read_miles_events(spark, small_dir).where("event_type IN ('miles_earned','miles_redeemed')").count()
    assert spark.sql("SELECT COUNT(*) FROM calendar").first()[0] == 4000
