"""Clean event rows: one spelling per value, and a reason for every row that can't be used."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.events import ACCEPTED_EVENT_TYPES
from cohortlens.sources.tables import EVENT_COLUMNS
from cohortlens.tuning import partitions_for

PLATFORMS = ("iOS", "Android", "web")
COUNTRY_CODES = {"SINGAPORE": "SG", "MALAYSIA": "MY"}


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _trimmed(name: str) -> Column:
    text = F.btrim(F.col(name), F.lit(" \t\r\n"))
    return F.when(text != "", text)


def clean_values(raw: DataFrame) -> DataFrame:
    """Every raw row with its event columns cleaned, the raw row in ``as_loaded``, and a ``reason``.

    Outer blanks go and empty text becomes null.  Member, type and category are lower case;
    known platforms and countries take one spelling.  A time of 1970-01-01 00:00:00 UTC or
    later than the load is a placeholder or a wrong clock and becomes null.  ``reason`` names
    the first test that a row fails (``no_user_id``, ``no_event_time``, ``no_event_type``,
    ``no_country``, ``unknown_event_type``) and is null for usable rows.
    """
    platform, country = _trimmed("platform"), F.translate(_trimmed("country"), ascii_lowercase, ascii_uppercase)
    for known in PLATFORMS:
        platform = F.when(_lower(platform) == known.lower(), F.lit(known)).otherwise(platform)
    for name, code in COUNTRY_CODES.items():
        country = F.when(country == name, F.lit(code)).otherwise(country)
    time = F.col("event_time")
    values = {
        "event_time": F.when((time != F.timestamp_seconds(F.lit(0))) & ~F.coalesce(time > F.col("loaded_at"), F.lit(False)), time),
        "user_id": _lower(_trimmed("user_id")),
        "event_type": _lower(_trimmed("event_type")),
        "transaction_category": _lower(_trimmed("transaction_category")),
        "miles_amount": F.col("miles_amount"),
        "platform": platform,
        "utm_source": _trimmed("utm_source"),
        "country": country,
    }
    cleaned = raw.select(*(values[c].alias(c) for c in EVENT_COLUMNS), F.struct(*raw.columns).alias("as_loaded"))
    reason = F.lit(None).cast("string")
    reason = F.when(~F.col("event_type").isin(*ACCEPTED_EVENT_TYPES), F.lit("unknown_event_type")).otherwise(reason)
    for name in ("country", "event_type", "event_time", "user_id"):
        reason = F.when(F.col(name).isNull(), F.lit(f"no_{name}")).otherwise(reason)
    return cleaned.withColumn("reason", reason)


def clean_events(cleaned: DataFrame) -> DataFrame:
    """One row per distinct usable event of :func:`clean_values`, nulls equal to nulls.

    Few events repeat, so rows are shuffled first and then compared once, in tasks of bounded size.
    """
    usable = cleaned.where("reason IS NULL").select(*EVENT_COLUMNS)
    return usable.repartition(partitions_for(cleaned), "user_id", "event_time").distinct()


def set_aside(cleaned: DataFrame) -> DataFrame:
    """The unusable rows of :func:`clean_values` as they were loaded, with the reason."""
    return cleaned.where("reason IS NOT NULL").select("as_loaded.*", "reason")
