"""Jobs for active members, growth accounting and approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import activity, growth, sketches
from cohortlens.plans.common import event_fact


def dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily active and core members from 2025-02-27 through 2032-12-13."""
    return activity.dau(event_fact(spark, tables_dir), spark)


def wau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly active and core members per Monday week with events."""
    return activity.active_users(event_fact(spark, tables_dir), "week")


def mau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active and core members per month with events."""
    return activity.active_users(event_fact(spark, tables_dir), "month")


def user_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained or resurrected label per member and day with a primary action."""
    return growth.user_status(event_fact(spark, tables_dir), "day")


def user_status_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained or resurrected label per member and Monday week with a primary action."""
    return growth.user_status(event_fact(spark, tables_dir), "week")


def user_status_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained or resurrected label per member and month with a primary action."""
    return growth.user_status(event_fact(spark, tables_dir), "month")


def growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily growth accounting with churn and quick ratio."""
    return growth.growth_accounting(event_fact(spark, tables_dir), "day")


def growth_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly growth accounting with churn and quick ratio."""
    return growth.growth_accounting(event_fact(spark, tables_dir), "week")


def growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly growth accounting with churn and quick ratio."""
    return growth.growth_accounting(event_fact(spark, tables_dir), "month")


def growth_daily_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily growth accounting with empty days zero-filled."""
    return growth.growth_accounting(event_fact(spark, tables_dir), "day", dense=True)


def growth_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily counts under the overlapping ad-hoc status definitions."""
    return growth.calendar_growth(event_fact(spark, tables_dir), spark)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 1, 7 and 28-day active members per spine date and the stickiness ratio."""
    return activity.rolling_active_users(event_fact(spark, tables_dir), spark)


def active_user_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose DAU departs by more than three standard deviations from the previous 28 days."""
    return activity.active_user_anomalies(activity.dau(event_fact(spark, tables_dir), spark))


def approx_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active members from HLL sketches."""
    return sketches.approx_dau(event_fact(spark, tables_dir))


def approx_mau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated monthly active members from daily HLL sketches merged per month."""
    return sketches.approx_mau(event_fact(spark, tables_dir))


def approx_retention_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated day-N retention from HLL sketches per offset."""
    return sketches.approx_retention_overall(event_fact(spark, tables_dir))


def miles_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of miles per earn or redeem event by category."""
    return sketches.miles_amount_quantiles(event_fact(spark, tables_dir))


def reactivation_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resurrected members per month by first-touch marketing source and platform."""
    return growth.reactivation_sources(event_fact(spark, tables_dir))
