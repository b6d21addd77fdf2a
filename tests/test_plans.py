"""Physical plans stay JVM-side, prune columns, push filters and avoid unbounded nested loops."""

import contextlib
import io

import pytest

from cohortlens.plans import explore, loads, metrics, quality, retention

BATCH_JOBS = {
    "dau": metrics.dau,
    "wau": metrics.wau,
    "growth_daily": metrics.growth_daily,
    "growth_calendar": metrics.growth_calendar,
    "rolling_active_users": metrics.rolling_active_users,
    "approx_mau": metrics.approx_mau,
    "first_touch": retention.first_touch,
    "retention_country": retention.retention_country,
    "retention_segment_cube": retention.retention_segment_cube,
    "triangle_retention": retention.triangle_retention,
    "category_engagement": retention.category_engagement,
    "last_active_asof": explore.last_active_asof,
    "inactivity_gaps": explore.inactivity_gaps,
    "duplicate_events": loads.duplicate_events,
    "reconcile_load_counts": loads.reconcile_load_counts,
    "check_unique": quality.check_unique,
}
# Jobs that attach a single-row total to every row (a broadcast of one row).
ONE_ROW_CROSS = {"retention_overall", "approx_retention_overall", "reconcile_users"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = plan_text(BATCH_JOBS[name](spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert op not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(ONE_ROW_CROSS))
def test_cross_joins_only_one_row_totals(spark, small_dir, name):
    job = getattr(metrics, name, None) or getattr(retention, name, None) or getattr(quality, name)
    plan = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(metrics.dau(spark, small_dir))
    assert "ReadSchema: struct<event_time:timestamp,user_id:string,event_type:string>" in plan


def test_type_filter_pushed_to_scan(spark, small_dir):
    plan = plan_text(retention.category_engagement(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(event_type, [miles_earned,miles_redeemed])" in line for line in pushed)
    plan = plan_text(explore.user_active_dates(spark, small_dir))
    assert "EqualTo(user_id,u_00000042)" in plan


PER_MEMBER_JOBS = [
    metrics.dau,
    metrics.growth_daily,
    metrics.growth_calendar,
    metrics.rolling_active_users,
    retention.first_touch,
    retention.retention_country,
    retention.retention_segment_cube,
    retention.triangle_retention,
    retention.first_week_earnings,
    retention.category_engagement,
    explore.user_profile,
    explore.inactivity_gaps,
    explore.last_active_asof,
    quality.check_unique,
]


def _raw_rows_reach_member_shuffle(plan) -> bool:
    """True when an exchange keyed by user_id takes rows straight from the scan side.

    Walks the physical plan: below each hash exchange on ``user_id`` the first
    non-trivial node must be an aggregate (a map-side partial reduction) or
    another exchange, not a scan, filter or project chain over the scan.
    """
    def walk(node, under_member_exchange):
        name = node.nodeName()
        if under_member_exchange:
            if "Aggregate" in name or "Exchange" in name or "Window" in name or "Generate" in name:
                under_member_exchange = False
            elif "Scan" in name:
                return True
        if name == "ShuffleExchange" or name.startswith("Exchange"):
            part = node.outputPartitioning().toString()
            if part.startswith("hashpartitioning(user_id"):
                under_member_exchange = True
        children = node.children()
        return any(walk(children.apply(i), under_member_exchange) for i in range(children.size()))

    return walk(plan, False)


@pytest.mark.parametrize("job", PER_MEMBER_JOBS, ids=lambda j: j.__name__)
def test_member_shuffles_see_reduced_rows(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    assert not _raw_rows_reach_member_shuffle(plan)


def test_detector_flags_raw_rows_shuffled_by_member(spark, small_dir):
    from cohortlens.sources.tables import read_miles_events

    df = read_miles_events(spark, small_dir).repartition("user_id").groupBy("user_id").count()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    assert _raw_rows_reach_member_shuffle(plan)


def test_member_histories_shuffle_rows_once_per_reduction(spark, small_dir):
    from cohortlens.operators.member_history import histories
    from cohortlens.operators.staging import stage_events
    from cohortlens.sources.tables import read_miles_events

    plan = histories(stage_events(read_miles_events(spark, small_dir)))._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    # rows to member-days, and member-days to members
    assert plan.toString().count("Exchange hashpartitioning") == 2
    assert not _raw_rows_reach_member_shuffle(plan)
