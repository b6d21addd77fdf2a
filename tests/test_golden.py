"""Metrics on the invented golden log against results worked out by hand."""

import datetime as dt

import pytest

from cohortlens.operators import activity, engagement, explore, growth, retention, value
from cohortlens.operators.staging import stage_events
from tests.golden import golden_raw
from tests.helpers import rows_of

D = dt.date


@pytest.fixture(scope="module")
def fact(spark):
    cached = stage_events(golden_raw(spark)).cache()
    yield cached
    cached.unpersist()


def test_dau_zero_filled_spine(spark, fact):
    out = activity.dau(fact, spark)
    got = {r[0]: (r[1], r[2]) for r in out.collect()}
    assert len(got) == 2847
    assert got[D(2025, 3, 1)] == (2, 1)
    assert got[D(2025, 3, 2)] == (3, 2)
    for d in [D(2025, 3, 3), D(2025, 3, 8), D(2025, 4, 1), D(2025, 6, 1), D(2025, 6, 2)]:
        assert got[d] == (1, 1)
    nonzero = {d for d, v in got.items() if v != (0, 0)}
    assert len(nonzero) == 7


def test_wau_and_mau(fact):
    assert rows_of(activity.active_users(fact, "week")) == [
        (D(2025, 2, 24), 3, 2),
        (D(2025, 3, 3), 1, 1),
        (D(2025, 3, 31), 1, 1),
        (D(2025, 5, 26), 1, 1),
        (D(2025, 6, 2), 1, 1),
    ]
    assert rows_of(activity.active_users(fact, "month")) == [
        (D(2025, 3, 1), 3, 2),
        (D(2025, 4, 1), 1, 1),
        (D(2025, 6, 1), 2, 2),
    ]


GROWTH = {
    "day": [
        (D(2025, 3, 1), 1, 0, 0, 1, None, None),
        (D(2025, 3, 2), 1, 1, 0, 2, 0, None),
        (D(2025, 3, 3), 0, 1, 0, 1, 1, 0.0),
        (D(2025, 3, 8), 0, 0, 1, 1, 1, 1.0),
        (D(2025, 4, 1), 0, 0, 1, 1, 1, 1.0),
        (D(2025, 6, 1), 0, 0, 1, 1, 1, 1.0),
        (D(2025, 6, 2), 1, 0, 0, 1, 1, 1.0),
    ],
    "week": [
        (D(2025, 2, 24), 2, 0, 0, 2, None, None),
        (D(2025, 3, 3), 0, 1, 0, 1, 1, 0.0),
        (D(2025, 3, 31), 0, 0, 1, 1, 1, 1.0),
        (D(2025, 5, 26), 0, 0, 1, 1, 1, 1.0),
        (D(2025, 6, 2), 1, 0, 0, 1, 1, 1.0),
    ],
    "month": [
        (D(2025, 3, 1), 2, 0, 0, 2, None, None),
        (D(2025, 4, 1), 0, 1, 0, 1, 1, 0.0),
        (D(2025, 6, 1), 1, 0, 1, 2, 1, 2.0),
    ],
}


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_growth_accounting(fact, grain):
    assert rows_of(growth.growth_accounting(fact, grain)) == GROWTH[grain]


def test_growth_dense_books_churn_next_day(fact):
    rows = {r[0]: r for r in growth.growth_accounting(fact, "day", dense=True).collect()}
    assert len(rows) == (D(2025, 6, 2) - D(2025, 3, 1)).days + 1
    assert rows[D(2025, 3, 4)][1:6] == (0, 0, 0, 0, 1)
    assert rows[D(2025, 3, 5)][5] == 0


def test_retention_overall(fact):
    got = rows_of(retention.retention_overall(fact), "days_since_cohort", "retained_users", "cohort_size")
    assert got == [(0, 4, 4), (1, 2, 4), (2, 1, 4), (7, 1, 4), (31, 1, 4), (92, 1, 4)]


def test_retention_by_country_and_platform(fact):
    country = rows_of(retention.retention_by_segment(fact, "country"), "country", "days_since_cohort", "retained_users", "cohort_size")
    assert country == sorted(
        [("SG", n, c, 3) for n, c in [(0, 2), (1, 1), (2, 1), (7, 1), (92, 1)]]
        + [("MY", n, c, 1) for n, c in [(0, 1), (1, 1), (31, 1)]]
    )
    platform = rows_of(retention.retention_by_segment(fact, "platform"), "platform", "days_since_cohort", "retained_users", "cohort_size")
    assert platform == sorted(
        [("iOS", n, c, 3) for n, c in [(0, 2), (1, 1), (2, 1), (7, 1), (92, 1)]]
        + [("Android", n, c, 1) for n, c in [(0, 1), (1, 1), (31, 1)]]
    )
    day0 = [r for r in retention.retention_by_segment(fact, "country").collect() if r[0] == 0 and r[1] == "SG"][0]
    assert day0["retention_rate"] == pytest.approx(2 / 3)


def test_retention_utm_drops_null_and_late_only_segments(fact):
    got = rows_of(retention.retention_by_segment(fact, "utm_source"), "utm_source", "days_since_cohort", "retained_users", "cohort_size")
    assert got == [("search", n, c, 2) for n, c in [(0, 2), (1, 1), (2, 1), (7, 1), (92, 1)]]


def test_first_week_earnings_and_triangle(fact):
    earnings = rows_of(value.first_week_earnings(fact))
    assert earnings == [("u_0001", 1000.0), ("u_0002", None), ("u_0004", 1200.0)]
    buckets = dict(value.earnings_buckets(value.first_week_earnings(fact)).select("user_id", "earnings_bucket").collect())
    assert buckets == {"u_0001": "1000–1499", "u_0002": "4000+", "u_0004": "1000–1499"}
    tri = rows_of(value.triangle_retention(fact), "earnings_bucket", "days_since_first_event", "retained_users", "cohort_size")
    assert tri == sorted(
        [("1000–1499", n, 1, 2) for n in (0, 1, 2, 7)] + [("4000+", n, 1, 1) for n in (0, 1, 31)]
    )


def test_category_engagement(fact):
    got = rows_of(engagement.category_engagement(fact))
    assert got == sorted(
        [
            (D(2025, 3, 1), "earned", "dining", 2, 2, 1.0, 6000.0, 3000.0, 1500.0),
            (D(2025, 3, 1), "redeemed", "flight", 1, 2, 0.5, 300.0, 300.0, 300.0),
            (D(2025, 4, 1), "redeemed", None, 1, 1, 1.0, 200.0, 200.0, 200.0),
        ],
        key=lambda t: tuple((x is None, x) for x in t),
    )


def test_inactivity_gaps(fact):
    assert rows_of(explore.inactivity_gaps(fact)) == [
        ("u_0001", D(2025, 6, 1), D(2025, 3, 8), 85),
        ("u_0002", D(2025, 4, 1), D(2025, 3, 2), 30),
    ]


def test_last_active_asof_for_one_member(spark, fact):
    out = explore.last_active_asof(fact, spark, end=D(2025, 3, 10)).where("user_id = 'u_0001'")
    got = dict((r[0], r[2]) for r in out.collect())
    assert D(2025, 3, 2) not in got
    assert got[D(2025, 3, 3)] == D(2025, 3, 1)
    assert got[D(2025, 3, 4)] == D(2025, 3, 2)
    for day in range(5, 10):
        assert got[D(2025, 3, day)] == D(2025, 3, 3)
    assert got[D(2025, 3, 10)] == D(2025, 3, 8)


def test_growth_calendar_overlapping_definitions(spark, fact):
    rows = {r[0]: tuple(r[1:]) for r in growth.calendar_growth(fact, spark).collect()}
    assert rows[D(2025, 3, 1)] == (2, 0, 0, 0)
    assert rows[D(2025, 3, 2)] == (3, 0, 0, 0)
    assert rows[D(2025, 3, 3)] == (0, 1, 1, 0)
    for d in (D(2025, 3, 8), D(2025, 4, 1), D(2025, 6, 1)):
        assert rows[d] == (0, 0, 1, 0)
    assert rows[D(2025, 6, 2)] == (1, 0, 0, 0)
    assert sum(1 for v in rows.values() if v != (0, 0, 0, 0)) == 7


def test_first_touch_tie_break(fact):
    got = {r[0]: tuple(r[1:]) for r in retention.first_touch(fact).collect()}
    assert got["u_0001"] == (D(2025, 3, 1), "SG", "iOS", "search")
    assert got["u_0002"] == (D(2025, 3, 1), "MY", "Android", None)


def test_cohort_ltv_curve(fact):
    got = rows_of(value.cohort_ltv_curve(fact), "cohort_month", "days_since_cohort", "earned_miles", "cumulative_miles", "cohort_size")
    march = [(0, 600.0, 600.0), (1, 400.0, 1000.0), (2, 0.0, 1000.0), (7, 5000.0, 6000.0), (31, 0.0, 6000.0), (92, 100.0, 6100.0)]
    assert got == [(D(2025, 3, 1), n, e, c, 3) for n, e, c in march] + [(D(2025, 6, 1), 0, 1200.0, 1200.0, 1)]


def test_redemption_latency(fact):
    from cohortlens.operators import engagement as eng

    got = rows_of(eng.redemption_latency(fact))
    # u_0001 earns 03-01, 03-02, 03-08 and redeems 03-03; u_0002 earns 03-02 and redeems 04-01;
    # u_0001 earns 06-01 and u_0004 earns 06-02 without a later redeem.
    assert got == [
        (D(2025, 3, 1), 4, 3, 2, 3, (2 + 1 + 30) / 3),
        (D(2025, 6, 1), 2, 0, 0, 0, None),
    ]
