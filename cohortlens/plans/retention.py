"""Jobs for cohorts, retention curves, first-week value and category engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import engagement, retention, value
from cohortlens.plans.common import event_fact


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's cohort date."""
    return retention.user_cohorts(event_fact(spark, tables_dir))


def first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort date and first-touch country, platform and source per member."""
    return retention.first_touch(event_fact(spark, tables_dir))


def retention_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention and churn over all members."""
    return retention.retention_overall(event_fact(spark, tables_dir))


def retention_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention by first-touch country, members joined before 2025-06-01 retained."""
    return retention.retention_by_segment(event_fact(spark, tables_dir), "country")


def retention_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention by first-touch platform, members joined before 2025-06-01 retained."""
    return retention.retention_by_segment(event_fact(spark, tables_dir), "platform")


def retention_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention by first-touch marketing source, members joined before 2025-06-01 retained."""
    return retention.retention_by_segment(event_fact(spark, tables_dir), "utm_source")


def retention_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-touch curves for all three segments, sized by members who joined before the cutoff."""
    return retention.retention_eligible(event_fact(spark, tables_dir))


def retention_segment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention for every subset of the first-touch segments."""
    return retention.retention_segment_cube(event_fact(spark, tables_dir))


def cohort_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohort triangle."""
    return retention.cohort_retention(event_fact(spark, tables_dir), "week")


def cohort_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort triangle."""
    return retention.cohort_retention(event_fact(spark, tables_dir), "month")


def first_week_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles earned in each member's first seven days."""
    return value.first_week_earnings(event_fact(spark, tables_dir))


def earnings_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-week earnings value band per member."""
    return value.earnings_buckets(value.first_week_earnings(event_fact(spark, tables_dir)))


def triangle_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention per first-week earnings band, activity before 2025-06-01."""
    return value.triangle_retention(event_fact(spark, tables_dir))


def category_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reach and miles per category for earns and redeems before 2025-06-01."""
    return engagement.category_engagement(event_fact(spark, tables_dir))


def cohort_ltv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative miles earned per member of each cohort month by days since cohort date."""
    return value.cohort_ltv_curve(event_fact(spark, tables_dir))


def redemption_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from earning to the next redeem, summarised per month of earning."""
    return engagement.redemption_latency(event_fact(spark, tables_dir))


def reward_search_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of members searching for rewards who redeem within a week, per month and platform."""
    return engagement.reward_search_conversion(event_fact(spark, tables_dir))


def outstanding_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles of each earning month that members still hold, oldest spent first."""
    return value.outstanding_miles(event_fact(spark, tables_dir))
