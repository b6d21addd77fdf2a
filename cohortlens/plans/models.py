"""Jobs that train, store and apply the member models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.operators import models
from cohortlens.plans.common import event_fact
from cohortlens.sources.storage import new_run_dir, publish, read_table
from cohortlens.sources.tables import read_miles_events

# Default scoring date of the churn model.
CHURN_AS_OF = dt.date(2026, 3, 1)


def score_churn(spark: SparkSession, fact: DataFrame, as_of: dt.date, model_dir: str) -> DataFrame:
    """Train on anchors before ``as_of``, store the model and its window, score members active in the last 28 days.

    Only rows dated before ``as_of`` feed training and features.  The model is
    saved to ``model_dir/model``; ``model_dir/info`` records the training
    window, row counts and the ROC AUC measured on the scored members once
    their next four weeks are known.
    """
    days = models.member_day_activity(fact)
    anchors = models.churn_anchors(as_of)
    history = days.where(F.col("event_date") < F.lit(as_of))
    train = models.churn_features(history, anchors).cache()
    model = models.train_churn_model(train)
    model.write().overwrite().save(f"{model_dir}/model")
    scoring = models.churn_features(days, [as_of]).cache()
    scored = models.churn_scores(model, scoring)
    publish(scored, f"{model_dir}/scores")
    stored = read_table(spark, f"{model_dir}/scores")
    auc = models.churn_auc(stored)
    info = spark.createDataFrame(
        [(as_of, min(anchors), max(anchors), train.count(), stored.count(), auc)],
        "as_of date, first_anchor date, last_anchor date, training_rows long, scored_members long, roc_auc double",
    )
    publish(info.coalesce(1), f"{model_dir}/info")
    train.unpersist()
    scoring.unpersist()
    return stored.select("user_id", "churn_probability")


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of members active in the four weeks before 2026-03-01."""
    return score_churn(spark, event_fact(spark, tables_dir), CHURN_AS_OF, new_run_dir(spark, "churn_prediction"))


def predict_first_90_days(spark: SparkSession, fact: DataFrame, last_day: dt.date, model_dir: str, horizon: int = 90) -> DataFrame:
    """Predict each member's miles earned in their first ``horizon`` days from their first week.

    Members whose ``horizon`` days ended by ``last_day``, the day of the last load, train the model;
    a random fifth of them is held out to measure accuracy.  Every member gets
    a prediction.  The model and its held-out R2 (log scale) are stored under
    ``model_dir``.
    """
    raw_known = fact.where(F.col("event_time").isNotNull())
    days = models.member_day_activity(raw_known)
    feats = models.value_features(days, horizon=horizon).cache()
    complete = feats.where(F.datediff(F.lit(last_day), F.col("cohort_date")) >= horizon)
    train, held = complete.randomSplit([0.8, 0.2], seed=5)
    model = models.train_value_model(train)
    model.write().overwrite().save(f"{model_dir}/model")
    r2 = models.value_r2(models.value_predictions(model, held))
    spark.createDataFrame([(last_day, horizon, r2)], "last_day date, horizon_days int, holdout_r2 double").coalesce(
        1
    ).write.mode("overwrite").parquet(f"{model_dir}/info")
    out = models.value_predictions(model, feats).select(
        "user_id",
        "cohort_date",
        "first_week_earned",
        "predicted_miles_90d",
        F.when(F.datediff(F.lit(last_day), F.col("cohort_date")) >= horizon, F.col("miles_90d")).alias("actual_miles_90d"),
    )
    publish(out, f"{model_dir}/predictions")
    feats.unpersist()
    return read_table(spark, f"{model_dir}/predictions")


def first_week_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted first-90-day miles earned for every member."""
    last_day = read_miles_events(spark, tables_dir).agg(F.max(utc_date("loaded_at"))).first()[0]
    return predict_first_90_days(spark, event_fact(spark, tables_dir), last_day, new_run_dir(spark, "first_week_value_model"))


def segment_members(spark: SparkSession, fact: DataFrame, as_of: dt.date, model_dir: str, k: int = 5) -> DataFrame:
    """Cluster members into ``k`` behaviour segments with k-means run to convergence; store model and assignments."""
    feats = models.behavior_features(fact, as_of).cache()
    model = models.fit_segments(feats, k=k)
    model.write().overwrite().save(f"{model_dir}/model")
    publish(models.assign_segments(model, feats), f"{model_dir}/segments")
    feats.unpersist()
    return read_table(spark, f"{model_dir}/segments")


def behavior_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segment of every member, from activity up to the day after the last load."""
    raw = read_miles_events(spark, tables_dir)
    as_of = raw.agg(F.max(utc_date("loaded_at"))).first()[0] + dt.timedelta(days=1)
    return segment_members(spark, event_fact(spark, tables_dir), as_of, new_run_dir(spark, "behavior_segments"))
