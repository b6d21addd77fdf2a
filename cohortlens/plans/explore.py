"""Jobs for member-level exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import explore
from cohortlens.plans.common import event_fact

# The member browsed by default: the account with the most activity.
DEFAULT_MEMBER = "u_00000042"


def user_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per member and event type."""
    return explore.user_event_summary(event_fact(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort date and representative attributes per member."""
    return explore.user_profile(event_fact(spark, tables_dir))


def user_active_dates(spark: SparkSession, tables_dir: str, user_id: str = DEFAULT_MEMBER) -> DataFrame:
    """One member's distinct active dates."""
    return explore.user_active_dates(event_fact(spark, tables_dir), user_id)


def inactivity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns after seven or more idle days."""
    return explore.inactivity_gaps(event_fact(spark, tables_dir))


def event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events in member and date order."""
    return explore.event_timeline(event_fact(spark, tables_dir))


def last_active_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spine date and member, the last active date before the previous day."""
    return explore.last_active_asof(event_fact(spark, tables_dir), spark)
