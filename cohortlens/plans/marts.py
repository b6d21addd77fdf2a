"""Jobs that publish the core tables and build every mart in dependency order."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.dates import utc_date
from cohortlens.operators import activity, cleaning, engagement, growth, journeys, loads, retention, value
from cohortlens.operators.quality import check_not_null, check_unique
from cohortlens.operators.staging import FACT_COLUMNS, calendar, stage_events, stage_users
from cohortlens.sources.storage import new_run_dir
from cohortlens.sources.tables import read_load_log, read_miles_events
from cohortlens.sources.versions import current_version, read_version, write_version

log = logging.getLogger(__name__)

# Most date ranges that the refresh asks the raw scan for.
MAX_RANGES = 32


def _fact_order() -> list[Column]:
    """The order inside fact files; it starts with the partition column, or Spark would sort again by that."""
    return [F.asc("event_date"), F.asc("user_id"), F.desc("event_time")]


def publish_event_fact(raw: DataFrame, path: str) -> None:
    """Store the event fact at ``path`` partitioned by ``event_date``, replacing the previous version.

    Rows are ordered by member, newest first, inside each file, which keeps per-member
    reads compact without a global sort.
    """
    write_version(stage_events(raw), path, partition_by="event_date", sort_within=_fact_order())


def publish_clean_events(raw: DataFrame, path: str) -> None:
    """Store the clean event fact at ``path/events`` and the unusable rows, with a reason, at ``path/set_aside``.

    Both replace the previous version.
    """
    cleaned = cleaning.clean_values(raw)
    write_version(stage_events(cleaning.clean_events(cleaned)), f"{path}/events", partition_by="event_date", sort_within=_fact_order())
    write_version(cleaning.set_aside(cleaned), f"{path}/set_aside")


def read_event_fact(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored event fact."""
    return read_version(spark, path).select(*FACT_COLUMNS)


def build_event_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the event fact of ``miles_events`` and return the stored table."""
    path = new_run_dir(spark, "build_event_fact") + "/fct_events"
    publish_event_fact(read_miles_events(spark, tables_dir), path)
    return read_event_fact(spark, path)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean event fact of ``miles_events`` and return the stored table."""
    path = new_run_dir(spark, "clean_events")
    publish_clean_events(read_miles_events(spark, tables_dir), path)
    return read_event_fact(spark, f"{path}/events")


def build_user_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the user table of ``miles_events`` and return the stored table."""
    path = new_run_dir(spark, "build_user_dim") + "/dim_users"
    write_version(stage_users(read_miles_events(spark, tables_dir)), path)
    return read_version(spark, path)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each member, to see which lead to earning or redeeming."""
    return journeys.user_sessions(read_miles_events(spark, tables_dir))


def member_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly miles statements of all members."""
    path = new_run_dir(spark, "member_statements")
    write_version(journeys.member_statements(cleaning.clean_events(cleaning.clean_values(read_miles_events(spark, tables_dir)))), path)
    return read_version(spark, path)


def build_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the countries of each member over time; the declared tests of user ids run on the current rows."""
    path = new_run_dir(spark, "build_user_history")
    write_version(journeys.user_history(cleaning.clean_events(cleaning.clean_values(read_miles_events(spark, tables_dir)))), path)
    history = read_version(spark, path)
    current = history.where("is_current")
    if not (check_unique(current, "user_id").isEmpty() and check_not_null(current, "user_id").isEmpty()):
        raise BuildError("a member has several current rows, or a row has no member")
    return history


def undo_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table without the second loads of files, which are recorded; the published fact follows it.

    The result depends on the given tables only, so a run after a stop ends the same.
    """
    raw, path = read_miles_events(spark, tables_dir), new_run_dir(spark, "undo_double_loads")
    write_version(loads.repeated_loads(raw, read_load_log(spark, tables_dir)), f"{path}/withdrawn")
    withdrawn = read_version(spark, f"{path}/withdrawn").select("load_batch")
    write_version(raw.join(withdrawn, "load_batch", "left_anti").select(*raw.columns), f"{path}/events")
    repaired = read_version(spark, f"{path}/events")
    publish_event_fact(repaired, f"{path}/build_event_fact")
    return repaired


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole published event fact as stored, where every ad-hoc analysis starts."""
    return build_event_fact(spark, tables_dir)


def metric_builders(spark: SparkSession) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The metric tables by name, each built from the event fact."""
    return {
        "dau": lambda f: activity.dau(f, spark),
        "wau": lambda f: activity.active_users(f, "week"),
        "mau": lambda f: activity.active_users(f, "month"),
        "growth_daily": lambda f: growth.growth_accounting(f, "day"),
        "growth_weekly": lambda f: growth.growth_accounting(f, "week"),
        "growth_monthly": lambda f: growth.growth_accounting(f, "month"),
        "retention_overall": retention.retention_overall,
        "retention_country": lambda f: retention.retention_by_segment(f, "country"),
        "retention_platform": lambda f: retention.retention_by_segment(f, "platform"),
        "retention_utm": lambda f: retention.retention_by_segment(f, "utm_source"),
        "triangle_retention": value.triangle_retention,
        "category_engagement": engagement.category_engagement,
    }


def _mart_steps(spark: SparkSession) -> list[tuple[str, str | None, Callable[[DataFrame], DataFrame]]]:
    """Tables as ``(name, input table, builder)``; input ``None`` means the raw table."""
    metrics = [(name, "build_event_fact", build) for name, build in metric_builders(spark).items()]
    return [("build_user_dim", None, stage_users), ("build_calendar", None, lambda _raw: calendar(spark)), *metrics]


def build_marts(spark: SparkSession, raw: DataFrame, out_dir: str) -> list[tuple[str, int]]:
    """Build the event fact, user table, calendar and metric tables under ``out_dir``.

    The fact is stored first and every metric reads the stored fact, so the raw
    log is scanned once.  Each table is stored as a new version.
    A table whose input failed is skipped; other tables still build, and the run then ends
    with a :class:`BuildError` that names those missing.  Returns ``(table_name, row_count)``
    for each table written.
    """
    written: list[tuple[str, int]] = []
    failed: set[str] = set()
    fact_path = f"{out_dir}/build_event_fact"
    fact = None
    try:
        publish_event_fact(raw, fact_path)
        # One relation over the stored fact: its partition listing is done once
        # and shared by every metric below.
        fact = read_event_fact(spark, fact_path)
        written.append(("build_event_fact", fact.count()))
    except Exception:
        log.exception("build_event_fact failed")
        failed.add("build_event_fact")
    for name, source, build in _mart_steps(spark):
        if source in failed:
            log.warning("skipping %s: its input %s failed", name, source)
            failed.add(name)
            continue
        try:
            path = f"{out_dir}/{name}"
            write_version(build(raw if source is None else fact), path)
            written.append((name, read_version(spark, path).count()))
        except Exception:
            log.exception("%s failed", name)
            failed.add(name)
    if failed:
        raise BuildError(f"not built: {', '.join(sorted(failed))}; built: {', '.join(name for name, _ in written)}")
    return written


def build_all_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every table from ``miles_events`` and report ``table_name, row_count`` per table written."""
    out = new_run_dir(spark, "build_all_marts")
    written = build_marts(spark, read_miles_events(spark, tables_dir), out)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(written, schema)


def date_ranges(dates: list[dt.date], most: int = MAX_RANGES) -> list[tuple[dt.date, dt.date]]:
    """First and last dates of at most ``most`` ranges that cover ``dates``, split at the longest gaps."""
    dates = sorted(dates)
    gaps = sorted(range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i])[: most - 1]
    cuts = [0, *sorted(i for i in gaps if dates[i] - dates[i - 1] > dt.timedelta(days=1)), len(dates)]
    return [(dates[a], dates[b - 1]) for a, b in zip(cuts, cuts[1:]) if a < b]


class BuildError(RuntimeError):
    """Some tables of a build failed; the others are stored."""


def refresh_event_fact(
    spark: SparkSession, raw: DataFrame, fact_path: str, since: dt.datetime, state_path: str
) -> dt.datetime:
    """Bring a stored fact up to date after rows loaded later than ``since``.

    Only ``event_date`` partitions that new rows touch are rebuilt, each from
    all raw rows of that date (so late rows for old dates land, and a rerun with
    the same ``since`` writes the same partitions); all other partitions stay as
    they are.  The raw scan is narrowed by pushed-down ``event_time`` ranges
    that cover the touched dates and leave out the longest gaps between them, so a
    few badly dated rows don't widen it to every year.  Each run
    appends its ``since`` and the ``loaded_at`` reached to the run log at
    ``state_path``; :func:`last_refresh` reads where the next run starts.
    Returns the ``loaded_at`` reached.
    """
    since_lit = F.lit(since).cast("timestamp")
    new_rows = raw.where(F.col("loaded_at") > since_lit)
    touched = new_rows.select(utc_date("event_time").alias("event_date")).distinct()
    # at most one row per calendar date, however many rows arrived
    dates = [r["event_date"] for r in touched.collect()]
    reached = new_rows.agg(F.max("loaded_at").alias("m")).first()["m"]
    if dates:
        scope = F.lit(False)
        for first, last in date_ranges([d for d in dates if d is not None]):
            lo = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
            within = F.col("event_time") >= F.lit(lo)
            if last < dt.date.max:
                within &= F.col("event_time") < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
            scope = scope | within
        if None in dates:
            scope = scope | F.col("event_time").isNull()
        fact = stage_events(raw.where(scope))
        rebuilt = fact.join(touched, fact["event_date"].eqNullSafe(touched["event_date"]), "left_semi")
        write_version(rebuilt, fact_path, "event_date", _fact_order(), based_on=current_version(spark, fact_path))
    reached = reached or since
    runs = spark.createDataFrame([(since, reached)], "since timestamp, loaded_at_reached timestamp")
    runs.coalesce(1).write.mode("append").parquet(state_path)
    return reached


def last_refresh(spark: SparkSession, state_path: str) -> dt.datetime | None:
    """The latest ``loaded_at`` any refresh run has reached, from the run log at ``state_path``."""
    return spark.read.parquet(state_path).agg(F.max("loaded_at_reached")).first()[0]
