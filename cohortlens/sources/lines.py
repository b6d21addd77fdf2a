"""Parse lines of CSV event batch files into typed raw event rows.

The parser works line by line with built-in regular expressions, so files are
split across tasks like any other column data and a malformed line never
aborts a load: it is returned with a reason instead.

Rules:

* one trailing carriage return is dropped; blank lines and header lines (after
  removing a leading byte-order mark) are skipped;
* fields are comma separated and may be double-quoted, with doubled quotes
  inside; an empty field is null; text is otherwise kept exactly as written;
* a line is good when it has exactly eight fields, an empty or parsable
  ``event_time`` and an empty or plain decimal ``miles_amount``.

A time is ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss`` with an optional
fraction, then `` UTC``, ``Z``, an offset ``+hh:mm``/``-hh:mm`` (local time), or
nothing (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import EVENT_COLUMNS

# The header line every batch file starts with.
HEADER = ",".join(EVENT_COLUMNS)

_BOM = "\ufeff"
# One CSV field after its separating comma: a quoted field with doubled quotes
# inside, or unquoted text.  Matched over "," + line, every field has a comma
# in front, so no match is empty.  Possessive repeats keep long fields off the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)( UTC|Z|[+-]\d{2}:\d{2})?\z"
_AMOUNT = r"^-?\d+(?:\.\d+)?\z"
LINE_COLUMNS = ("file_name", "line_no", "line")


def _unquote(field: Column) -> Column:
    """CSV field text to its value: strip quotes, undouble inner quotes, empty to null."""
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(field.startswith('"'), inner).otherwise(field)


def parse_time(text: Column) -> Column:
    """Parse an event time string into a UTC instant; null when it does not parse."""
    zone = F.regexp_extract(text, _TIME, 3)
    offset = F.when(zone.isin("", " UTC", "Z"), F.lit("+00:00")).otherwise(zone)
    iso = F.concat(F.regexp_extract(text, _TIME, 1), F.lit("T"), F.regexp_extract(text, _TIME, 2), offset)
    return F.when(text.rlike(_TIME), iso.try_cast("timestamp"))


def check_event_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its parsed columns and a ``reason`` (null when good).

    Columns: ``file_name, line_no, line``, the eight raw event columns (typed)
    and ``reason`` (``field_count``, ``bad_event_time`` or ``bad_miles_amount``).
    Each line is split by one regular-expression pass; the split is valid when
    it has exactly eight fields that join back to the whole line.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    staged = lines.select(*LINE_COLUMNS, text.alias("_text")).where(
        (F.trim(F.col("_text")) != "") & (F.regexp_replace(F.col("_text"), "^" + _BOM, "") != HEADER)
    )
    split = staged.select(
        *LINE_COLUMNS, "_text", F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD), 1).alias("_raw")
    )
    shaped = split.select(
        *LINE_COLUMNS,
        ((F.size("_raw") == len(EVENT_COLUMNS)) & (F.array_join("_raw", ",") == F.col("_text"))).alias("_shape_ok"),
        F.transform("_raw", _unquote).alias("_f"),
    )
    f = F.col("_f")
    # get() is null past the end of a short split, so malformed lines never raise.
    typed = shaped.select(
        *LINE_COLUMNS,
        "_shape_ok",
        F.get(f, 0).alias("_time_text"),
        F.get(f, 4).alias("_amount_text"),
        *[F.get(f, i).alias(f"_f{i}") for i in range(1, len(EVENT_COLUMNS)) if i != 4],
    )
    timed = typed.withColumn("_time", parse_time(F.col("_time_text")))
    time_text, amount_text, event_time = F.col("_time_text"), F.col("_amount_text"), F.col("_time")
    reason = (
        F.when(~F.col("_shape_ok"), F.lit("field_count"))
        .when(time_text.isNotNull() & event_time.isNull(), F.lit("bad_event_time"))
        .when(amount_text.isNotNull() & ~amount_text.rlike(_AMOUNT), F.lit("bad_miles_amount"))
    )
    ok = F.col("_shape_ok")
    values = {
        "event_time": event_time,
        "miles_amount": amount_text.try_cast("double"),
        **{name: F.col(f"_f{i}") for i, name in enumerate(EVENT_COLUMNS) if name not in ("event_time", "miles_amount")},
    }
    return timed.select(
        *LINE_COLUMNS,
        *[F.when(ok, values[name]).alias(name) for name in EVENT_COLUMNS],
        reason.alias("reason"),
    )


def good_lines(checked: DataFrame) -> DataFrame:
    """Good rows of :func:`check_event_lines`: the eight raw columns plus ``file_name, line_no``."""
    return checked.where(F.col("reason").isNull()).select(*EVENT_COLUMNS, "file_name", "line_no")


def bad_lines(checked: DataFrame) -> DataFrame:
    """Quarantined lines of :func:`check_event_lines`: ``file_name, line_no, line, reason``."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(file_name, line_no, line)`` rows into good events and bad lines.

    Returns ``(good, bad)``. ``good`` has the eight raw event columns in header
    order plus ``file_name`` and ``line_no``; repeated lines give repeated rows.
    ``bad`` has ``file_name, line_no, line, reason`` for every non-blank,
    non-header line that fails a rule; ``line`` is the text as stored.  Jobs
    that need both should store :func:`check_event_lines` once and split the
    stored table, so the parse runs once.
    """
    checked = check_event_lines(lines)
    return good_lines(checked), bad_lines(checked)
