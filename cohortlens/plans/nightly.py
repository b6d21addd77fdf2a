"""The nightly run: load waiting files, update the fact and every table built on it, and test them.

Every step starts from what it reached last, so a run after a stop catches up, and a second
run finds nothing to do.  The metric tables come last: what they have not taken in yet is new
to the run's report, too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.quality import quality_report
from cohortlens.operators.staging import calendar, stage_users
from cohortlens.plans.loads import finished_events, load_attempts, load_waiting_files, quarantined_lines
from cohortlens.plans.marts import last_refresh, publish_event_fact, read_event_fact, refresh_event_fact
from cohortlens.plans.metric_store import reached, refresh_metrics, stored_members
from cohortlens.sources.versions import current_version, read_version, write_version

_LAST = dt.date(9999, 12, 31)


def start_marts(spark: SparkSession, table: str, marts: str) -> None:
    """Publish the tables of the managed event table ``table`` under ``marts``, ready for nightly updates."""
    raw = finished_events(spark, table)
    publish_event_fact(raw, f"{marts}/build_event_fact")
    latest = raw.agg(F.max("loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
    refresh_event_fact(spark, raw, f"{marts}/build_event_fact", latest, f"{marts}/refreshes")
    write_version(stage_users(raw), f"{marts}/build_user_dim")
    write_version(calendar(spark), f"{marts}/build_calendar")
    refresh_metrics(spark, raw, f"{marts}/metrics")


def load_summary(events: DataFrame, loads: DataFrame, known: DataFrame) -> DataFrame:
    """What the files of ``loads`` added to ``events``, per load date in their names.

    ``loads`` has load_batch, file_name, good_lines and bad_lines, and ``events`` holds
    their rows already.  Files without a date come last.  ``new_members`` are not among the
    ``known`` ones and have no row of an earlier date.
    """
    name_date = F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")
    files = loads.select("load_batch", name_date.alias("load_date"), "good_lines", "bad_lines")
    files = files.withColumn("place", F.coalesce("load_date", F.lit(_LAST)))
    dates = files.groupBy("place", "load_date").agg(
        F.count("*").alias("files"), F.sum("good_lines").alias("rows_added"), F.sum("bad_lines").alias("bad_lines")
    )
    added = events.select("user_id", "load_batch").join(files.select("load_batch", "place"), "load_batch")
    members = added.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("place").alias("place")).join(known, "user_id", "left_anti")
    joined = dates.join(members.groupBy("place").agg(F.count("*").alias("new_members")), "place", "left")
    later = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        "load_date", "files", "rows_added", "bad_lines",
        (F.lit(events.count()) - F.coalesce(F.sum("rows_added").over(later), F.lit(0))).alias("raw_rows"),
        F.coalesce("new_members", F.lit(0)).alias("new_members"),
    )


def nightly_update(spark: SparkSession, lines: DataFrame, table: str, marts: str) -> DataFrame:
    """Load the waiting files of ``lines`` into the managed table ``table`` and update the tables under ``marts``.

    Fact dates with new rows are rebuilt, and metrics follow the members with new rows.  The
    nine declared data tests are stored as ``marts/quality_report`` before the metrics are
    touched.  Returns :func:`load_summary` of the loads that the metrics didn't cover yet.
    ``marts/load_summary`` keeps the summary of every run that loaded something.
    """
    since, refreshed = reached(spark, f"{marts}/metrics") or 0, last_refresh(spark, f"{marts}/refreshes")
    # loads carry a later time than all before them
    load_waiting_files(spark, lines, table, max(dt.datetime.now(), refreshed + dt.timedelta(microseconds=1)))
    events = finished_events(spark, table)
    new = F.timestamp_micros(F.lit(since))

    bad = quarantined_lines(spark, table).groupBy("load_batch").agg(F.count("*").alias("bad_lines"))
    loads = load_attempts(spark, table).filter((F.col("status") == "done") & (F.col("started_at") > new)).join(bad, "load_batch", "left")
    loads = loads.select("load_batch", "file_name", F.col("rows_loaded").alias("good_lines"), F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))
    summary = load_summary(events, loads, stored_members(spark, f"{marts}/metrics").select("user_id"))
    summaries = f"{marts}/load_summary"
    write_version(summary.withColumn("since", F.lit(since)), summaries, "since", based_on=current_version(spark, summaries))

    refresh_event_fact(spark, events, f"{marts}/build_event_fact", refreshed, f"{marts}/refreshes")
    users = read_version(spark, f"{marts}/build_user_dim")
    write_version(users.union(stage_users(events.filter(F.col("loaded_at") > new))).distinct(), f"{marts}/build_user_dim")
    tests = quality_report(read_event_fact(spark, f"{marts}/build_event_fact"), read_version(spark, f"{marts}/build_user_dim"))
    write_version(tests, f"{marts}/quality_report")
    refresh_metrics(spark, events, f"{marts}/metrics")
    return read_version(spark, summaries, partitions=[since]).drop("since")
