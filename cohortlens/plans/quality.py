"""Jobs for data tests and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.events import ACCEPTED_EVENT_TYPES
from cohortlens.operators import quality, retention
from cohortlens.operators.staging import stage_events, stage_users
from cohortlens.plans.common import event_fact
from cohortlens.sources.storage import new_run_dir, publish, read_table
from cohortlens.sources.tables import read_miles_events


class DataQualityError(RuntimeError):
    """Raised after the report is stored when any declared data test fails."""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members on more than one row of the user table."""
    return quality.check_unique(stage_users(read_miles_events(spark, tables_dir)), "user_id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event fact rows without a member id."""
    return quality.check_not_null(event_fact(spark, tables_dir), "user_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types outside the five accepted values, with their row counts."""
    return quality.check_accepted_values(read_miles_events(spark, tables_dir), "event_type", ACCEPTED_EVENT_TYPES)


def reconcile_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members in the raw table, the event fact and the user table."""
    raw = read_miles_events(spark, tables_dir)
    return quality.reconcile_users([("raw", raw), ("fact", stage_events(raw)), ("users", stage_users(raw))])


def audit_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-touch cohort dates against each member's earliest event date."""
    fact = event_fact(spark, tables_dir)
    return quality.audit_cohorts(retention.first_touch(fact), retention.user_cohorts(fact))


def store_quality_report(spark: SparkSession, tables_dir: str, report_path: str, fail: bool = True) -> DataFrame:
    """Run the nine declared tests, store the report at ``report_path`` and return it.

    With ``fail=True`` a failing test raises :class:`DataQualityError` after the
    report is stored, so a scheduler marks the run failed while the report
    stays available.
    """
    raw = read_miles_events(spark, tables_dir)
    publish(quality.quality_report(stage_events(raw), stage_users(raw)).coalesce(1), report_path)
    report = read_table(spark, report_path, ["model", "column_name", "check_name", "failures", "passed"])
    if fail:
        failed = report.where("NOT passed").select("model", "column_name", "check_name").collect()
        if failed:
            names = ", ".join(".".join(r) for r in failed)
            raise DataQualityError(f"data tests failed: {names}; report stored at {report_path}")
    return report


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report of the nine declared tests (failures are reported, not raised)."""
    return store_quality_report(spark, tables_dir, new_run_dir(spark, "quality_report") + "/report", fail=False)
