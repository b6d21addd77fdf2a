"""Event classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types that move miles: the programme's primary actions.
PRIMARY_EVENT_TYPES = ("miles_earned", "miles_redeemed")
# Engagement event types without a miles movement: secondary actions.
SECONDARY_EVENT_TYPES = ("like", "share", "reward_search")
# The five event types the event log accepts.
ACCEPTED_EVENT_TYPES = PRIMARY_EVENT_TYPES + SECONDARY_EVENT_TYPES
# The three values of the derived event_flag column.
ACCEPTED_EVENT_FLAGS = ("primary_action", "secondary_action", "NA")

# First-week earnings bands: (label, lowest, highest), both ends inclusive.
# Anything below the first band's lower end falls in the first band; anything
# that fits no band (a null, a fraction between bands, 4000 and up) is "4000+".
EARNINGS_BANDS = (
    ("0–999", None, 999),
    ("1000–1499", 1000, 1499),
    ("1500–1999", 1500, 1999),
    ("2000–2999", 2000, 2999),
    ("3000–3999", 3000, 3999),
)
TOP_EARNINGS_BAND = "4000+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_primary(event_type: Column | str = "event_type") -> Column:
    """True for exactly ``miles_earned`` or ``miles_redeemed``; false (never null) otherwise."""
    return F.coalesce(_col(event_type).isin(*PRIMARY_EVENT_TYPES), F.lit(False))


def event_flag(event_type: Column | str = "event_type") -> Column:
    """``primary_action``, ``secondary_action`` or ``NA``; comparison is exact."""
    c = _col(event_type)
    return (
        F.when(c.isin(*PRIMARY_EVENT_TYPES), F.lit("primary_action"))
        .when(c.isin(*SECONDARY_EVENT_TYPES), F.lit("secondary_action"))
        .otherwise(F.lit("NA"))
    )


def earnings_bucket(amount: Column | str = "first_week_earnings") -> Column:
    """Label of the first-week earnings band holding ``amount``."""
    c = _col(amount)
    label, _, top = EARNINGS_BANDS[0]
    expr = F.when(c < top + 1, F.lit(label))
    for label, low, high in EARNINGS_BANDS[1:]:
        expr = expr.when(c.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(TOP_EARNINGS_BAND))
