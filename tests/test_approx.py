"""Sketch-based metrics stay within their error bounds of the exact answers."""

import math

import pytest

from cohortlens.operators import activity, retention, sketches
from cohortlens.operators.staging import stage_events
from cohortlens.sources.tables import read_miles_events


@pytest.fixture(scope="module")
def fact(spark, mid_dir):
    cached = stage_events(read_miles_events(spark, mid_dir)).cache()
    yield cached
    cached.unpersist()


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_approx_dau_within_five_percent(fact):
    exact = {r[0]: r[1] for r in activity.active_users(fact, "day").select("calendar_date", "DAU").collect()}
    est = {r[0]: r[1] for r in sketches.approx_dau(fact).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_mau_merges_daily_sketches(fact):
    exact = {r[0]: r[1] for r in activity.active_users(fact, "month").select("month_start", "MAU").collect()}
    est = {r[0]: r[1] for r in sketches.approx_mau(fact).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_retention_within_five_percent(fact):
    exact = {r[0]: (r[1], r[2], r[3]) for r in retention.retention_overall(fact).collect()}
    est = {r[0]: (r[1], r[2], r[3]) for r in sketches.approx_retention_overall(fact).collect()}
    assert set(est) == set(exact)
    for k, (r, c, rate) in exact.items():
        er, ec, erate = est[k]
        assert _within(er, r) and _within(ec, c) and _within(erate, rate)


def test_dates_with_only_memberless_rows_estimate_zero(spark):
    from cohortlens.operators.staging import stage_events
    from tests.helpers import raw_frame, utc

    # Invented rows: one day has a member, the next only a row without a member.
    fact = stage_events(raw_frame(spark, [
        (utc(2025, 3, 1), "u1", "like", None, None, "iOS", None, "SG"),
        (utc(2025, 3, 2), None, "like", None, None, "iOS", None, "SG"),
    ]))
    got = {r[0].day: r[1] for r in sketches.approx_dau(fact).collect()}
    assert got == {1: 1.0, 2: 0.0}


def test_quantiles_rank_within_one_percent(fact):
    got = sketches.miles_amount_quantiles(fact).collect()
    rows = fact.where("event_type IN ('miles_earned','miles_redeemed') AND miles_amount IS NOT NULL")
    values = {}
    for r in rows.select("event_type", "transaction_category", "miles_amount").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r["event_type"], r["transaction_category"])])
        n = len(vals)
        assert r["n_amounts"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            lo = sum(v < q for v in vals) + 1
            hi = sum(v <= q for v in vals)
            assert q in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
