"""Predictive models over member activity: churn risk, 90-day value and behaviour segments.

Features are built with DataFrame aggregations over member-days and trained
with Spark ML, so both feature building and training are distributed; no
member's history is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.events import ACCEPTED_EVENT_TYPES, is_primary
from cohortlens.operators.staging import valid_activity

# ---------------------------------------------------------------- member-day activity


def member_day_activity(fact: DataFrame) -> DataFrame:
    """Per member and active day: events, primary events, miles earned and redeemed."""
    rows = valid_activity(fact)
    earned = F.when(F.col("event_type") == "miles_earned", F.col("miles_amount"))
    redeemed = F.when(F.col("event_type") == "miles_redeemed", F.col("miles_amount"))
    return rows.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_primary("event_type")).alias("primary_events"),
        F.coalesce(F.sum(earned), F.lit(0.0)).alias("earned"),
        F.coalesce(F.sum(redeemed), F.lit(0.0)).alias("redeemed"),
    )


# ---------------------------------------------------------------- churn

CHURN_FEATURES = [
    "recency_days",
    "active_days_7",
    "active_days_28",
    "active_days_84",
    "events_28",
    "primary_events_28",
    "log_earned_28",
    "tenure_days",
]


def churn_features(days: DataFrame, anchors: list[dt.date], lookback: int = 84, horizon: int = 28) -> DataFrame:
    """Features and outcome per member and anchor date ``t``, for members active in ``[t-28, t-1]``.

    Each member-day is sent to the (few) anchors whose look-back or outcome
    window holds it, then one aggregation per ``(user_id, anchor)`` builds
    every feature.  Features use only days before the anchor; ``active_after``
    counts active days in ``[t, t + horizon - 1]`` and is the outcome.
    """
    anchor_arr = F.array(*[F.lit(a) for a in anchors])
    near = F.filter(
        anchor_arr,
        lambda t: (F.col("event_date") >= F.date_sub(t, lookback)) & (F.col("event_date") < F.date_add(t, horizon)),
    )
    spread = days.select("*", F.explode(near).alias("anchor"))
    age = F.datediff("anchor", "event_date")
    before = age > 0

    def within(n: int):
        return before & (age <= n)

    feats = spread.groupBy("user_id", "anchor").agg(
        F.min(F.when(before, age)).alias("recency_days"),
        F.count_if(within(7)).alias("active_days_7"),
        F.count_if(within(28)).alias("active_days_28"),
        F.count_if(within(lookback)).alias("active_days_84"),
        F.sum(F.when(within(28), F.col("events")).otherwise(0)).alias("events_28"),
        F.sum(F.when(within(28), F.col("primary_events")).otherwise(0)).alias("primary_events_28"),
        F.log1p(F.greatest(F.sum(F.when(within(28), F.col("earned")).otherwise(0.0)), F.lit(0.0))).alias("log_earned_28"),
        F.count_if(~before).alias("active_after"),
    )
    first = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    feats = feats.where(F.col("active_days_28") > 0).join(first, "user_id")
    return feats.withColumn("tenure_days", F.datediff("anchor", "cohort_date")).withColumn(
        "label", (F.col("active_after") == 0).cast("double")
    )


def train_churn_model(features: DataFrame, seed: int = 7):
    """Fit a gradient-boosted churn classifier on rows with a ``label``."""
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(features)


def churn_scores(model, features: DataFrame) -> DataFrame:
    """``user_id, churn_probability`` (and ``label`` when present) from a fitted model."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    cols = ["user_id", prob.alias("churn_probability")]
    if "label" in features.columns:
        cols.append("label")
    return scored.select(*cols)


def churn_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``churn_probability`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def churn_anchors(as_of: dt.date, windows: int = 6, horizon: int = 28) -> list[dt.date]:
    """Training anchors every ``horizon`` days before ``as_of`` whose outcome window ends before it."""
    return [as_of - dt.timedelta(days=horizon * k) for k in range(1, windows + 1)]


# ---------------------------------------------------------------- 90-day value

VALUE_FEATURES = [
    "week1_active_days",
    "week1_events",
    "week1_primary_events",
    "week1_log_earned",
    "week1_log_redeemed",
    "week1_earn_share",
]


def value_features(days: DataFrame, first_days: int = 7, horizon: int = 90) -> DataFrame:
    """Per member: first-week behaviour and miles earned in the first ``horizon`` days.

    Member-days are joined once to the cohort dates (both one row per member
    or member-day); days past the horizon are dropped before the aggregation.
    """
    first = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    joined = days.join(first, "user_id").withColumn("age", F.datediff("event_date", "cohort_date"))
    joined = joined.where(F.col("age") < horizon)
    wk = F.col("age") < first_days
    feats = joined.groupBy("user_id", "cohort_date").agg(
        F.count_if(wk).alias("week1_active_days"),
        F.sum(F.when(wk, F.col("events")).otherwise(0)).alias("week1_events"),
        F.sum(F.when(wk, F.col("primary_events")).otherwise(0)).alias("week1_primary_events"),
        F.log1p(F.greatest(F.sum(F.when(wk, F.col("earned")).otherwise(0.0)), F.lit(0.0))).alias("week1_log_earned"),
        F.log1p(F.greatest(F.sum(F.when(wk, F.col("redeemed")).otherwise(0.0)), F.lit(0.0))).alias("week1_log_redeemed"),
        F.sum(F.when(wk, F.col("earned")).otherwise(0.0)).alias("first_week_earned"),
        F.sum("earned").alias("miles_90d"),
    )
    share = F.col("week1_primary_events") / F.greatest(F.col("week1_events"), F.lit(1))
    return feats.withColumn("week1_earn_share", share.cast("double"))


def train_value_model(features: DataFrame, seed: int = 11):
    """Fit a gradient-boosted regressor of ``log1p(miles_90d)`` on first-week features."""
    data = features.withColumn("target", F.log1p(F.greatest(F.col("miles_90d"), F.lit(0.0))))
    assembler = VectorAssembler(inputCols=VALUE_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol="target", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(data)


def value_predictions(model, features: DataFrame) -> DataFrame:
    """Add ``predicted_miles_90d`` (back-transformed from the log scale)."""
    out = model.transform(features.withColumn("target", F.log1p(F.greatest(F.col("miles_90d"), F.lit(0.0)))))
    return out.withColumn("predicted_miles_90d", F.expm1(F.col("prediction"))).drop("features", "prediction")


def value_r2(predictions: DataFrame) -> float:
    """Coefficient of determination on the log scale."""
    return float(RegressionEvaluator(labelCol="target", predictionCol="_p", metricName="r2").evaluate(
        predictions.withColumn("_p", F.log1p(F.col("predicted_miles_90d")))
    ))


# ---------------------------------------------------------------- behaviour segments

PLATFORMS = ("ios", "android", "web")


def behavior_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member: event-type mix, miles, activity, recency and platform mix up to ``as_of``.

    Platform values are compared after trimming and lower-casing, so ``iOS``
    and ``ios`` count as one platform.
    """
    rows = valid_activity(fact).where(F.col("event_date") < F.lit(as_of))
    plat = F.lower(F.trim(F.col("platform")))
    aggs = [F.count(F.lit(1)).alias("events"), F.count_distinct("event_date").alias("active_days")]
    aggs += [F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in ACCEPTED_EVENT_TYPES]
    aggs += [F.count_if(plat == p).alias(f"n_{p}") for p in PLATFORMS]
    aggs += [
        F.coalesce(F.sum(F.when(F.col("event_type") == "miles_earned", F.col("miles_amount"))), F.lit(0.0)).alias("earned"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "miles_redeemed", F.col("miles_amount"))), F.lit(0.0)).alias("redeemed"),
        F.max("event_date").alias("last_date"),
    ]
    per = rows.groupBy("user_id").agg(*aggs)
    cols = [F.col("user_id")]
    cols += [(F.col(f"n_{t}") / F.col("events")).alias(f"share_{t}") for t in ACCEPTED_EVENT_TYPES]
    cols += [(F.col(f"n_{p}") / F.col("events")).alias(f"share_{p}") for p in PLATFORMS]
    cols += [
        F.log1p(F.greatest(F.col("earned"), F.lit(0.0))).alias("log_earned"),
        F.log1p(F.greatest(F.col("redeemed"), F.lit(0.0))).alias("log_redeemed"),
        F.log1p(F.col("active_days")).alias("log_active_days"),
        F.log1p(F.datediff(F.lit(as_of), F.col("last_date"))).alias("log_recency_days"),
    ]
    return per.select(*cols)


def behavior_feature_names() -> list[str]:
    return (
        [f"share_{t}" for t in ACCEPTED_EVENT_TYPES]
        + [f"share_{p}" for p in PLATFORMS]
        + ["log_earned", "log_redeemed", "log_active_days", "log_recency_days"]
    )


def fit_segments(features: DataFrame, k: int = 5, seed: int = 3, max_iter: int = 500, tol: float = 1e-6):
    """Standardise features and run k-means (k-means|| start) until centres stop moving."""
    assembler = VectorAssembler(inputCols=behavior_feature_names(), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"segments still moved after {max_iter} passes")
    return model


def assign_segments(model, features: DataFrame) -> DataFrame:
    """``user_id, segment`` plus the standardised feature vector as an array."""
    out = model.transform(features)
    return out.select(
        "user_id",
        F.col("segment").cast("long").alias("segment"),
        vector_to_array("features").alias("scaled_features"),
        *behavior_feature_names(),
    )
