"""Data tests and reconciliations.

Each check returns its violations as a DataFrame (empty means pass) so it runs
on executors like any query; only the small report of failure counts is meant
to reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.events import ACCEPTED_EVENT_FLAGS, ACCEPTED_EVENT_TYPES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` found on more than one row: ``value, n_records``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return counts.where(F.col("n_records") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns kept."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Non-null values of ``column`` outside ``values`` (exact match), with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


# The declared tests of the event fact: (column, check, accepted values).
FACT_TESTS = (
    ("user_id", "not_null", None),
    ("event_time", "not_null", None),
    ("event_date", "not_null", None),
    ("event_type", "not_null", None),
    ("event_type", "accepted_values", ACCEPTED_EVENT_TYPES),
    ("event_flag", "accepted_values", ACCEPTED_EVENT_FLAGS),
    ("country", "not_null", None),
)


def quality_report(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Failure counts of the nine declared tests on the event fact and the user table.

    Columns ``model, column_name, check_name, failures, passed``.  The fact's
    seven tests run as one aggregation (a single scan); the user table needs one
    more for uniqueness.
    """
    fact_aggs = []
    for column, check, values in FACT_TESTS:
        if check == "not_null":
            cond = F.col(column).isNull()
        else:
            cond = F.col(column).isNotNull() & ~F.col(column).isin(*values)
        fact_aggs.append(F.count_if(cond).alias(f"{column}:{check}"))
    fact_counts = fact.agg(*fact_aggs)
    fact_rows = fact_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit("fct_events").alias("model"),
                        F.lit(column).alias("column_name"),
                        F.lit(check).alias("check_name"),
                        F.col(f"`{column}:{check}`").alias("failures"),
                    )
                    for column, check, _ in FACT_TESTS
                ]
            )
        ).alias("r")
    ).select("r.*")
    per_user = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    user_counts = per_user.agg(
        F.count_if(F.col("user_id").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("not_null"),
    )
    user_rows = user_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit("dim_users").alias("model"),
                        F.lit("user_id").alias("column_name"),
                        F.lit(check).alias("check_name"),
                        F.col(check).cast("long").alias("failures"),
                    )
                    for check in ("unique", "not_null")
                ]
            )
        ).alias("r")
    ).select("r.*")
    report = user_rows.unionByName(fact_rows)
    return report.withColumn("failures", F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long"))).withColumn(
        "passed", F.col("failures") == 0
    )


def reconcile_users(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Distinct non-null members per named stage and the difference from the first stage."""
    counts = [
        df.where(F.col("user_id").isNotNull()).agg(F.count_distinct("user_id").alias("users")).select(
            F.lit(name).alias("stage"), F.lit(i).alias("_order"), "users"
        )
        for i, (name, df) in enumerate(stages)
    ]
    allc = reduce(DataFrame.unionByName, counts)
    base = allc.where(F.col("_order") == 0).select(F.col("users").alias("_base"))
    return allc.crossJoin(F.broadcast(base)).select(
        "stage", F.col("users").cast("long").alias("users"), (F.col("users") - F.col("_base")).cast("long").alias("delta")
    )


def audit_cohorts(cohorts: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare ``cohort_date`` per member with ``expected_date`` from another definition.

    Full outer join on ``user_id``; ``matches`` is true when both dates are equal
    or both null.
    """
    left = cohorts.select("user_id", "cohort_date")
    right = expected.select("user_id", F.col("cohort_date").alias("expected_date"))
    joined = left.join(right, "user_id", "full")
    return joined.select(
        "user_id", "cohort_date", "expected_date", F.col("cohort_date").eqNullSafe(F.col("expected_date")).alias("matches")
    )
