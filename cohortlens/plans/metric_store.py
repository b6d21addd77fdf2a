"""Stored metric tables that follow new rows instead of being built again.

The store at a path holds three things, each replaced by version: the history of every
member (``members``), the counts that all metrics are made of (``counts``) and the metric
tables themselves.  New rows change the histories of their own members.  What these members
add to the counts now, less what they added before, brings the counts up to date, and the
small metric tables follow from the counts.

The counts name the version of the histories that they belong to and the last ``loaded_at``
that they cover.  So they are the one place where a run becomes final: a run that stops
earlier changes nothing, and one that stops later leaves tables that the next run writes again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import member_history
from cohortlens.operators.staging import stage_events
from cohortlens.sources.storage import new_run_dir, publish, read_table
from cohortlens.sources.versions import Version, current_version, read_version, write_version

#: Members of a part of the stored histories; only parts with changed members are written.
MEMBERS_PER_PART = 500_000
#: Tables whose changes are listed, with the column of their period.
FIGURES = {
    "dau": "calendar_date", "wau": "week_start", "mau": "month_start",
    "growth_daily": "calendar_date", "growth_weekly": "current_week", "growth_monthly": "current_month",
}


def reached(spark: SparkSession, path: str) -> int | None:
    """The last ``loaded_at`` that the metric tables at ``path`` cover, in microseconds since 1970."""
    version = current_version(spark, f"{path}/counts")
    return version.note["reached"] if version else None


def stored_members(spark: SparkSession, path: str) -> DataFrame | None:
    """The histories that the counts at ``path`` belong to; None before the first run."""
    counts = current_version(spark, f"{path}/counts")
    return read_version(spark, f"{path}/members", current_version(spark, f"{path}/members", counts.note["members"])) if counts else None


def refresh_metrics(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Bring the metric tables at ``path`` up to date with the rows of ``raw`` loaded since the last run.

    The first run takes all rows.  Later runs read new rows and the histories in the parts
    that their members fall into.  Rows must only ever be added to ``raw``, with a later
    ``loaded_at`` than all before.
    """
    before = current_version(spark, f"{path}/counts")
    since = reached(spark, path)
    rows = raw if since is None else raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(since)))
    last = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if last is not None or before is None:
        _take(spark, rows, path, before, last)
    tables = member_history.metric_tables(spark, read_version(spark, f"{path}/counts"))
    covered = current_version(spark, f"{path}/counts").number
    for name, table in tables.items():
        stored = current_version(spark, f"{path}/{name}")
        if stored is None or stored.note["counts"] != covered:
            write_version(table, f"{path}/{name}", note={"counts": covered})


def _take(spark: SparkSession, rows: DataFrame, path: str, before: Version | None, last: int | None) -> None:
    """Add ``rows`` to the histories and counts."""
    fact, run = stage_events(rows), new_run_dir(spark, "refresh_metrics")
    publish(member_history.histories(fact), run)
    new = read_table(spark, run)
    parts = before.note["parts"] if before else 1 + new.count() // MEMBERS_PER_PART
    new = new.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    counts = [member_history.category_totals(fact)]
    history, changed = None, new
    if before:
        history = current_version(spark, f"{path}/members", before.note["members"])
        touched = [row.part for row in new.select("part").distinct().collect()]
        old = read_version(spark, f"{path}/members", history, partitions=touched)
        same = F.col("old.user_id").eqNullSafe(F.col("new.user_id"))
        left = old.alias("old").join(new.select("user_id").alias("new"), same, "left_semi")
        counts += [read_version(spark, f"{path}/counts"), member_history.member_counts(left).withColumn("n", -F.col("n"))]
        changed = member_history.merged(left, new)
        everyone = member_history.merged(old, new)
        new = everyone.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    members = write_version(new, f"{path}/members", "part", based_on=history)
    counts.append(member_history.member_counts(changed))
    write_version(member_history.added_up(*counts), f"{path}/counts", note={"reached": last, "members": members.number, "parts": parts})


def changed_figures(spark: SparkSession, path: str) -> DataFrame:
    """Published figures that the last run with new rows changed.

    Returns table_name, period_start, measure, old_value and new_value for the whole numbers
    of the active-member and growth tables; a figure is null where its row didn't exist.
    """
    version = current_version(spark, f"{path}/counts")
    now = member_history.metric_tables(spark, read_version(spark, f"{path}/counts", version))
    earlier = current_version(spark, f"{path}/counts", version.number - 1)
    then = member_history.metric_tables(spark, read_version(spark, f"{path}/counts", earlier)) if earlier else {n: t.limit(0) for n, t in now.items()}
    return reduce(DataFrame.union, (_differences(name, then[name], now[name], period) for name, period in FIGURES.items()))


def _differences(name: str, then: DataFrame, now: DataFrame, period: str) -> DataFrame:
    measures = [column for column, kind in now.dtypes if kind == "bigint"]

    def long(table: DataFrame, value: str) -> DataFrame:
        pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias(value)) for m in measures)))
        return table.select(F.col(period).alias("period_start"), pairs.alias("m")).select("period_start", "m.*")

    both = long(then, "old_value").join(long(now, "new_value"), ["period_start", "measure"], "full")
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        F.lit(name).alias("table_name"), "period_start", "measure", "old_value", "new_value"
    )
