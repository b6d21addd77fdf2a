"""A small invented event log with results worked out by hand.

All rows are made up for the tests.  ``u_0001`` has a first-day tie, earns
exactly 1000 in week one, earns again on day 7 and returns on 2025-06-01;
``u_0002`` straddles midnight and has a null first-touch source, a null amount
and a null category; ``u_0003`` never takes a primary action; ``u_0004`` joins
after the 2025-06-01 cutoff.
"""

from tests.helpers import raw_frame, utc

GOLDEN_ROWS = [
    (utc(2025, 3, 1, 9), "u_0001", "miles_earned", "dining", 600.0, "iOS", "search", "SG"),
    (utc(2025, 3, 1, 18), "u_0001", "like", None, None, "Android", "social", "SG"),
    (utc(2025, 3, 2, 10), "u_0001", "miles_earned", "dining", 400.0, "iOS", "search", "SG"),
    (utc(2025, 3, 3, 10), "u_0001", "miles_redeemed", "flight", 300.0, "iOS", "search", "SG"),
    (utc(2025, 3, 8, 10), "u_0001", "miles_earned", "dining", 5000.0, "iOS", "search", "SG"),
    (utc(2025, 6, 1, 0), "u_0001", "miles_earned", "hotel", 100.0, "iOS", "search", "SG"),
    (utc(2025, 3, 1, 23, 59, 59), "u_0002", "share", None, None, "Android", None, "MY"),
    (utc(2025, 3, 2, 0), "u_0002", "miles_earned", "dining", None, "Android", "social", "MY"),
    (utc(2025, 4, 1, 12), "u_0002", "miles_redeemed", None, 200.0, "Android", "social", "MY"),
    (utc(2025, 3, 2, 8), "u_0003", "reward_search", None, None, "iOS", "search", "SG"),
    (utc(2025, 6, 2, 12), "u_0004", "miles_earned", "hotel", 1200.0, "iOS", "social", "SG"),
]


def golden_raw(spark):
    return raw_frame(spark, GOLDEN_ROWS)
