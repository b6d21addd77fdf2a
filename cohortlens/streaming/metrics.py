"""Live metrics over the raw event table as it lands.

The source is a folder that receives raw event files (the ``miles_events``
schema) in load order.  Distinct counts keep their keys in Spark's state store
with no watermark: rows may arrive up to months late and must still count, so
the state is exactly the set of keys an exact answer needs (member-days, or one
date per member), never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date, utc_hour
from cohortlens.functions.events import ACCEPTED_EVENT_TYPES, PRIMARY_EVENT_TYPES, is_primary
from cohortlens.operators.activity import trailing_counts
from cohortlens.operators.growth import churn_and_ratio
from cohortlens.sources.tables import RAW_EVENT_SCHEMA
from cohortlens.streaming.sinks import batch_writer, read_batches, read_latest, run_query


def read_raw_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream the raw event files arriving in ``landing``, oldest file first.

    A micro-batch takes all files that have landed, or ``max_files`` of them.
    """
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA)
    return (stream.option("maxFilesPerTrigger", max_files) if max_files else stream).parquet(landing)


def _valid(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


# ---------------------------------------------------------------- DAU


def run_dau(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Maintain daily active and core members per event date, late rows included.

    Each row becomes an ``all`` key and, for a primary action, a ``core`` key;
    streaming deduplication on ``(event_date, user_id, kind)`` keeps each key
    once, and the following update-mode count changes a day's figures as soon
    as a new member-day for it lands.
    """
    rows = read_raw_stream(spark, landing, max_files).where(F.col("event_time").isNotNull())
    kinds = F.when(is_primary("event_type"), F.array(F.lit("all"), F.lit("core"))).otherwise(F.array(F.lit("all")))
    keys = rows.select(utc_date("event_time").alias("event_date"), "user_id", F.explode(kinds).alias("kind"))
    member = F.col("user_id").isNotNull()
    counts = keys.dropDuplicates(["event_date", "user_id", "kind"]).groupBy("event_date").agg(
        F.count_if(member & (F.col("kind") == "all")).alias("DAU"),
        F.count_if(member & (F.col("kind") == "core")).alias("core_DAU"),
    )
    run_query(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, trigger)


def read_dau(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``event_date, DAU, core_DAU`` from the DAU sink."""
    latest = read_latest(spark, sink, ["event_date"])
    return latest.select("event_date", F.col("DAU").cast("long"), F.col("core_DAU").cast("long"))


# ---------------------------------------------------------------- new members


def run_new_members(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Maintain each member's earliest event time as streaming state.

    The update-mode minimum emits every member that a micro-batch has rows of;
    readers take the earliest time per member.
    """
    rows = _valid(read_raw_stream(spark, landing, max_files))
    first = rows.groupBy("user_id").agg(F.min("event_time").alias("first_event_time"))
    run_query(first.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, trigger)


def read_new_members(spark: SparkSession, sink: str) -> DataFrame:
    """``cohort_date, new_members``: members counted once, on their current cohort date."""
    members = read_batches(spark, sink).groupBy("user_id").agg(F.min("first_event_time").alias("t"))
    return members.groupBy(utc_date("t").alias("cohort_date")).agg(F.count(F.lit(1)).alias("new_members"))


# ---------------------------------------------------------------- category miles


def run_category_miles(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Maintain hourly event counts and miles per action and category."""
    rows = read_raw_stream(spark, landing, max_files).where(
        F.col("event_type").isin(*PRIMARY_EVENT_TYPES) & F.col("event_time").isNotNull()
    )
    agg = rows.groupBy(utc_hour("event_time").alias("event_hour"), "event_type", "transaction_category").agg(
        F.count(F.lit(1)).alias("events"), F.sum("miles_amount").alias("total_miles")
    )
    run_query(agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, trigger)


def read_category_miles(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``event_hour, event_type, transaction_category, events, total_miles``."""
    latest = read_latest(spark, sink, ["event_hour", "event_type", "transaction_category"])
    return latest.select(
        "event_hour", "event_type", "transaction_category", F.col("events").cast("long"), F.col("total_miles").cast("double")
    )


# ---------------------------------------------------------------- quality counts


def run_quality_counts(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Maintain per-load-batch counts of rows failing the declared column tests."""
    rows = read_raw_stream(spark, landing, max_files)
    agg = rows.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("event_time").isNull()).alias("null_event_time"),
        F.count_if(F.col("event_type").isNull()).alias("null_event_type"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*ACCEPTED_EVENT_TYPES)).alias(
            "unknown_event_type"
        ),
    )
    run_query(agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, trigger)


def read_quality_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-batch failure counts."""
    cols = ["rows", "null_user_id", "null_event_time", "null_event_type", "null_country", "unknown_event_type"]
    latest = read_latest(spark, sink, ["load_batch"])
    return latest.select("load_batch", *[F.col(c).cast("long") for c in cols])


# ---------------------------------------------------------------- growth accounting


def _status_changes(days: Column, delta: int) -> Column:
    """The status of each of a member's sorted active days, each counted ``delta`` times."""
    previous = F.slice(F.concat(F.array(F.lit(None).cast("int")), days), 1, F.size(days))

    def change(day: Column, before: Column) -> Column:
        status = F.when(before.isNull(), "new").when(day - before == 1, "retained").otherwise("resurrected")
        return F.struct(F.date_from_unix_date(day).alias("calendar_date"), status.alias("user_status"), F.lit(delta).cast("long").alias("delta"))

    return F.zip_with(days, previous, change)


def run_growth_daily(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Maintain daily growth accounting with each member's active days as state.

    Primary-action rows are reduced to one per ``(user_id, day)``, so an account's
    many rows never reach a single task.  The state holds each member's days with the time of
    the micro-batch that brought them.  A new day may change the status of the next later one
    (say from resurrected to retained), so a member with new days gives up the statuses it had
    without them and takes those it has now.  The sink gets the sums of these changes.
    """
    rows = _valid(read_raw_stream(spark, landing, max_files)).where(is_primary("event_type"))
    days = rows.select("user_id", F.unix_date(utc_date("event_time")).alias("day")).dropDuplicates(["user_id", "day"])
    # in a stream, the current time is that of the micro-batch, also when it is replayed
    now = F.current_timestamp()
    members = days.withColumn("arrived", now).groupBy("user_id").agg(F.collect_list(F.struct("day", "arrived")).alias("seen"))
    known = F.filter("seen", lambda s: s["arrived"] != now)
    before, after = (F.array_sort(F.transform(seen, lambda s: s["day"])) for seen in (known, F.col("seen")))
    changes = members.select(F.explode(F.concat(_status_changes(before, -1), _status_changes(after, 1))).alias("change")).select("change.*")

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("calendar_date", "user_status").agg(F.sum("delta").alias("delta"))
        batch_writer(sink)(sums.where("delta != 0"), batch_id)

    run_query(changes.writeStream.outputMode("update").foreachBatch(store), checkpoint, trigger)


def read_growth_daily(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily growth accounting from the summed status deltas."""
    deltas = read_batches(spark, sink)
    counts = deltas.groupBy("calendar_date").agg(
        F.sum(F.when(F.col("user_status") == "new", F.col("delta")).otherwise(0)).alias("new_users"),
        F.sum(F.when(F.col("user_status") == "retained", F.col("delta")).otherwise(0)).alias("retained_users"),
        F.sum(F.when(F.col("user_status") == "resurrected", F.col("delta")).otherwise(0)).alias("resurrected_users"),
        F.sum("delta").alias("active"),
    ).where(F.col("active") > 0)
    return churn_and_ratio(counts, "day")


# ---------------------------------------------------------------- member-days: trailing actives and cohort retention


def run_member_days(spark: SparkSession, landing: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None) -> None:
    """Store each micro-batch as one row per member, day and marketing source with its earliest time.

    Such rows merge by taking minimums, so the job needs no state in memory and a late row
    of any age counts as soon as its micro-batch is stored.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("user_id", utc_date("event_time").alias("event_date"), "utm_source").agg(F.min("event_time").alias("event_time"))
        batch_writer(sink)(days, batch_id)

    rows = _valid(read_raw_stream(spark, landing, max_files))
    run_query(rows.writeStream.foreachBatch(store), checkpoint, trigger)


def read_rolling_active_users(spark: SparkSession, sink: str) -> DataFrame:
    """Members active in the 7 and 28 days up to each date with events, from the member-day sink."""
    days = read_batches(spark, sink).select("user_id", "event_date").distinct()
    first, last = read_batches(spark, sink).agg(F.min("event_date"), F.max("event_date")).first()
    counts = trailing_counts(days, spark, F.lit(first).cast("date"), F.lit(last).cast("date"), (1, 7, 28))
    return counts.where("active_1d > 0").select(F.col("calendar_date").alias("event_date"), "active_7d", "active_28d")


def read_cohort_retention(spark: SparkSession, sink: str) -> DataFrame:
    """Retention of each day's new members by first-touch marketing source, from the member-day sink.

    A late row that moves a member's first event moves all their activity to the new group.
    """
    touch = F.struct("event_time", F.col("utm_source").isNull().alias("none"), "utm_source")
    days = read_batches(spark, sink).groupBy("user_id", "event_date").agg(F.min(touch).alias("touch"))
    member = Window.partitionBy("user_id")
    placed = days.select(
        "event_date", F.min("event_date").over(member).alias("cohort_date"), F.min("touch").over(member)["utm_source"].alias("first_utm_source")
    )
    group = ["cohort_date", "first_utm_source"]
    offset = F.datediff("event_date", "cohort_date").cast("long").alias("days_since_cohort")
    counts = placed.groupBy(*group, offset).agg(F.count("*").alias("retained_users"))
    at_zero = F.when(F.col("days_since_cohort") == 0, F.col("retained_users"))
    sized = counts.withColumn("cohort_size", F.sum(at_zero).over(Window.partitionBy(*group)))
    return sized.withColumn("retention_rate", F.col("retained_users") / F.col("cohort_size"))
