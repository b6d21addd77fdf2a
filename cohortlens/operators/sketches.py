"""Approximate metrics from mergeable sketches.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a
sketch per day is a few kilobytes whatever the traffic, and daily sketches
merge into monthly ones with ``hll_union_agg`` instead of rescanning events.
Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per task,
merged at the reducer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start
from cohortlens.functions.events import PRIMARY_EVENT_TYPES
from cohortlens.operators.members import member_days

# log2 of the HLL bucket count: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def daily_user_sketches(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of the distinct members per event date: ``event_date, sketch``.

    Every date with a timed row has a sketch; null members are not added to
    it, so a date holding only such rows estimates 0.
    """
    rows = fact.where(F.col("event_time").isNotNull())
    return rows.groupBy("event_date").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def approx_dau(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct members per event date."""
    return daily_user_sketches(fact, lg_k).select(
        "event_date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate")
    )


def approx_mau(fact: DataFrame, lg_k: int = HLL_LG_K, daily: DataFrame | None = None) -> DataFrame:
    """Estimated distinct members per month, merged from daily sketches.

    Pass stored ``daily`` sketches (from :func:`daily_user_sketches`) to avoid
    rescanning events; otherwise they are built from ``fact``.
    """
    daily = daily if daily is not None else daily_user_sketches(fact, lg_k)
    monthly = daily.groupBy(month_start("event_date").alias("month_start")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return monthly.select("month_start", F.hll_sketch_estimate("sketch").cast("double").alias("mau_estimate"))


def approx_retention_overall(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Day-N retention with distinct members per offset estimated by sketches.

    The cohort date of each member is exact (a minimum per member over
    member-days); members per day offset come from one HLL sketch per offset,
    so the final aggregation holds one small sketch per offset instead of
    member sets.  Every member is active at offset 0, so that offset's estimate
    is the cohort size estimate.
    """
    days = member_days(fact)
    retained = days.groupBy("days_since_cohort").agg(F.hll_sketch_agg("user_id", lg_k).alias("s")).select(
        "days_since_cohort", F.hll_sketch_estimate("s").cast("double").alias("retained_estimate")
    )
    size = F.max(F.when(F.col("days_since_cohort") == 0, F.col("retained_estimate"))).over(Window.partitionBy())
    out = retained.withColumn("cohort_estimate", size)
    return out.select(
        "days_since_cohort",
        "retained_estimate",
        "cohort_estimate",
        F.try_divide(F.col("retained_estimate"), F.col("cohort_estimate")).alias("retention_estimate"),
    )


def miles_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of miles per earn or redeem event, by category.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    rows = fact.where(F.col("event_type").isin(*PRIMARY_EVENT_TYPES) & F.col("miles_amount").isNotNull())
    q = F.percentile_approx("miles_amount", [0.5, 0.9], accuracy)
    agg = rows.groupBy("event_type", "transaction_category").agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("q"))
    return agg.select(
        "event_type",
        "transaction_category",
        "n_amounts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )

