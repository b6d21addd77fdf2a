"""Column expressions shared by the operators."""

from cohortlens.functions.dates import (
    month_index,
    month_start,
    period_start,
    utc_date,
    utc_hour,
    week_start,
)
from cohortlens.functions.events import (
    ACCEPTED_EVENT_FLAGS,
    ACCEPTED_EVENT_TYPES,
    PRIMARY_EVENT_TYPES,
    SECONDARY_EVENT_TYPES,
    earnings_bucket,
    event_flag,
    is_primary,
)

__all__ = [
    "ACCEPTED_EVENT_FLAGS",
    "ACCEPTED_EVENT_TYPES",
    "PRIMARY_EVENT_TYPES",
    "SECONDARY_EVENT_TYPES",
    "earnings_bucket",
    "event_flag",
    "is_primary",
    "month_index",
    "month_start",
    "period_start",
    "utc_date",
    "utc_hour",
    "week_start",
]
