"""Edge cases of the column rules: bands, calendar weeks, event classes, UTC dates.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.events import earnings_bucket, event_flag
from cohortlens.operators import activity, quality, value
from cohortlens.operators.staging import calendar, stage_events, stage_users
from tests.helpers import raw_frame, rows_of, utc

D = dt.date


@pytest.mark.parametrize(
    "amount,label",
    [
        (-5.0, "0–999"),
        (0.0, "0–999"),
        (999.0, "0–999"),
        (999.5, "0–999"),
        (1000.0, "1000–1499"),
        (1499.0, "1000–1499"),
        (1500.0, "1500–1999"),
        (1999.0, "1500–1999"),
        (2000.0, "2000–2999"),
        (2999.0, "2000–2999"),
        (3000.0, "3000–3999"),
        (3999.0, "3000–3999"),
        (4000.0, "4000+"),
        (1499.5, "4000+"),
        (None, "4000+"),
    ],
)
def test_earnings_band_edges(spark, amount, label):
    df = spark.createDataFrame([(amount,)], "a double")
    assert df.select(earnings_bucket("a")).first()[0] == label


def test_band_labels_use_en_dash(spark):
    df = spark.createDataFrame([(1200.0,)], "a double")
    assert "–" in df.select(earnings_bucket("a")).first()[0]


def test_event_flag_is_exact(spark):
    types = ["miles_earned", "Miles_Earned", "share", "share ", "login", None, "reward_search"]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    got = [r[0] for r in df.select(event_flag("t")).collect()]
    assert got == ["primary_action", "NA", "secondary_action", "NA", "NA", "NA", "secondary_action"]


CALENDAR_ROWS = [
    (D(2022, 1, 1), 0, "2022-00", 7, True),
    (D(2022, 1, 2), 1, "2022-00", 1, True),
    (D(2022, 1, 3), 1, "2022-01", 2, False),
    (D(2024, 1, 1), 0, "2024-01", 2, False),
    (D(2024, 2, 29), 8, "2024-09", 5, False),
    (D(2024, 12, 31), 52, "2024-53", 3, False),
    (D(2032, 12, 13), 50, "2032-50", 2, False),
]


def test_calendar_weeks(spark):
    cal = calendar(spark)
    assert cal.count() == 4000
    assert cal.agg(F.max("calendar_date")).first()[0] == D(2032, 12, 13)
    got = {r[0]: tuple(r[1:]) for r in cal.select("calendar_date", "week", "year_week", "day_of_week", "is_weekend").collect()}
    for row in CALENDAR_ROWS:
        assert got[row[0]] == row[1:]


def test_calendar_week_matches_strftime(spark):
    rows = calendar(spark).select("calendar_date", "week", "year_week").collect()
    for d, week, year_week in rows:
        assert week == int(d.strftime("%U"))
        assert year_week == d.strftime("%Y-%W")


def test_offset_time_gets_utc_date(spark):
    t = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-2)))
    fact = stage_events(raw_frame(spark, [(t, "u1", "like", None, None, "iOS", None, "SG")]))
    assert fact.select("event_date").first()[0] == D(2025, 3, 2)


def test_utc_date_ignores_session_time_zone(spark):
    fact = stage_events(raw_frame(spark, [(utc(2025, 3, 1, 23, 30), "u1", "like", None, None, "iOS", None, "SG")]))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
        assert fact.select("event_date").first()[0] == D(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unknown_and_null_types_count_as_active_not_core(spark):
    rows = [
        (utc(2025, 3, 1, 1), "u1", "login", None, None, "iOS", None, "SG"),
        (utc(2025, 3, 1, 2), "u2", None, None, None, "iOS", None, "SG"),
        (utc(2025, 3, 1, 3), None, "miles_earned", None, 5.0, "iOS", None, "SG"),
        (None, "u3", "miles_earned", None, 5.0, "iOS", None, "SG"),
    ]
    fact = stage_events(raw_frame(spark, rows))
    out = activity.dau(fact, spark, start=D(2025, 3, 1), end=D(2025, 3, 2))
    assert rows_of(out) == [(D(2025, 3, 1), 2, 0), (D(2025, 3, 2), 0, 0)]
    assert quality.check_not_null(fact, "user_id").count() == 1
    assert rows_of(quality.check_accepted_values(fact, "event_type", ["like"]), "value") == [("login",), ("miles_earned",)]


def test_week_with_only_null_members_has_zero_row(spark):
    rows = [(utc(2025, 3, 4), None, "like", None, None, "iOS", None, "SG")]
    out = activity.active_users(stage_events(raw_frame(spark, rows)), "week")
    assert rows_of(out) == [(D(2025, 3, 3), 0, 0)]


def test_duplicate_rows_change_counts_not_members(spark):
    row = (utc(2025, 3, 1, 9), "u1", "miles_earned", "dining", 999.0, "iOS", "search", "SG")
    once = stage_events(raw_frame(spark, [row]))
    twice = stage_events(raw_frame(spark, [row, row]))
    span = dict(start=D(2025, 3, 1), end=D(2025, 3, 1))
    assert rows_of(activity.dau(once, spark, **span)) == rows_of(activity.dau(twice, spark, **span))
    assert value.earnings_buckets(value.first_week_earnings(once)).first()["earnings_bucket"] == "0–999"
    assert value.earnings_buckets(value.first_week_earnings(twice)).first()["earnings_bucket"] == "1500–1999"


def test_member_in_two_countries_has_two_user_rows(spark):
    rows = [
        (utc(2025, 3, 1), "u1", "like", None, None, "iOS", None, "SG"),
        (utc(2025, 3, 2), "u1", "like", None, None, "iOS", None, "  SG"),
        (utc(2025, 3, 2), "u2", "like", None, None, "iOS", None, None),
    ]
    users = stage_users(raw_frame(spark, rows))
    assert users.count() == 3
    assert rows_of(quality.check_unique(users, "user_id")) == [("u1", 2)]


def test_empty_log(spark):
    empty = stage_events(raw_frame(spark, []))
    dau = activity.dau(empty, spark, start=D(2025, 3, 1), end=D(2025, 3, 3))
    assert rows_of(dau) == [(D(2025, 3, d), 0, 0) for d in (1, 2, 3)]
    assert activity.active_users(empty, "week").count() == 0
