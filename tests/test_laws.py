"""Laws the metrics obey on the given tables, whatever the data."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import activity, growth, retention
from cohortlens.operators.staging import stage_events
from cohortlens.plans import metrics
from cohortlens.plans import retention as retention_jobs
from cohortlens.sources.tables import read_miles_events
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    cached = stage_events(read_miles_events(spark, small_dir)).cache()
    yield cached
    cached.unpersist()


def test_core_never_exceeds_active(fact, spark):
    for grain in ("week", "month"):
        out = activity.active_users(fact, grain)
        a, c = out.columns[1], out.columns[2]
        assert out.where(F.col(c) > F.col(a)).count() == 0
    assert activity.dau(fact, spark).where("core_DAU > DAU").count() == 0


def test_status_counts_sum_to_active_and_new_is_first_primary(fact):
    g = growth.growth_accounting(fact, "day")
    assert g.where("new_users + retained_users + resurrected_users != current_dau").count() == 0
    primary_members = fact.where("event_type IN ('miles_earned','miles_redeemed') AND user_id IS NOT NULL AND event_time IS NOT NULL")
    assert g.agg(F.sum("new_users")).first()[0] == primary_members.select("user_id").distinct().count()


def test_growth_active_equals_core_dau(fact, spark):
    g = {r[0]: r[1] for r in growth.growth_accounting(fact, "day").select("calendar_date", "current_dau").collect()}
    d = {r[0]: r[1] for r in activity.active_users(fact, "day").select("calendar_date", "core_DAU").collect()}
    for day, n in g.items():
        assert d[day] == n


def test_dense_agrees_with_sparse(fact):
    sparse = {r[0]: tuple(r[1:5]) for r in growth.growth_accounting(fact, "day").collect()}
    dense = {r[0]: tuple(r[1:5]) for r in growth.growth_accounting(fact, "day", dense=True).collect()}
    for day, v in sparse.items():
        assert dense[day] == v


def test_retention_day_zero_is_one_and_rates_bounded(fact):
    r = retention.retention_overall(fact)
    assert r.where("days_since_cohort = 0").first()["retention_rate"] == 1.0
    assert r.where("retention_rate < 0 OR retention_rate > 1").count() == 0
    e = retention.retention_eligible(fact)
    assert e.where("days_since_cohort = 0 AND retention_rate != 1.0").count() == 0


def test_eligible_numerators_equal_segment_curves(fact):
    e = retention.retention_eligible(fact)
    for seg in ("country", "platform", "utm_source"):
        mine = rows_of(e.where(F.col("segment_column") == seg), "segment_value", "days_since_cohort", "retained_users")
        theirs = rows_of(retention.retention_by_segment(fact, seg), seg, "days_since_cohort", "retained_users")
        assert mine == theirs


def test_cube_empty_subset_equals_overall(fact):
    cube = retention.retention_segment_cube(fact).where("NOT by_country AND NOT by_platform AND NOT by_utm_source")
    overall = retention.retention_overall(fact)
    assert rows_of(cube, "days_since_cohort", "retained_users", "cohort_size") == rows_of(
        overall, "days_since_cohort", "retained_users", "cohort_size"
    )


def test_rolling_windows_nest_and_match_dau(spark, small_dir):
    r = metrics.rolling_active_users(spark, small_dir)
    assert r.where("active_1d > active_7d OR active_7d > active_28d").count() == 0
    d = metrics.dau(spark, small_dir)
    joined = r.join(d, "calendar_date")
    assert joined.where("active_1d != DAU").count() == 0


def test_growth_calendar_laws(spark, small_dir):
    g = metrics.growth_calendar(spark, small_dir)
    assert g.where("retained_users > resurrected_users OR churned_users != 0").count() == 0
    d = metrics.dau(spark, small_dir)
    assert g.join(d, "calendar_date").where("new_users + resurrected_users != DAU").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_miles_events(spark, small_dir)
    a = growth.growth_accounting(stage_events(raw), "week")
    b = growth.growth_accounting(stage_events(raw.repartition(13, "country")), "week")
    assert rows_of(a) == rows_of(b)


def test_repeated_rows_change_no_member_count(spark, small_dir):
    raw = read_miles_events(spark, small_dir)
    once = stage_events(raw)
    twice = stage_events(raw.unionByName(raw))
    assert rows_of(activity.active_users(once, "month")) == rows_of(activity.active_users(twice, "month"))
    assert rows_of(retention.retention_overall(once)) == rows_of(retention.retention_overall(twice))


def test_triangle_and_audit(spark, small_dir):
    tri = retention_jobs.triangle_retention(spark, small_dir)
    assert tri.where("retention_rate > 1").count() == 0
    from cohortlens.plans import quality as quality_jobs

    audit = quality_jobs.audit_cohorts(spark, small_dir)
    assert audit.where("NOT matches").count() == 0
