"""Model quality: held-out churn AUC, converged segment assignments, 90-day value accuracy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.staging import stage_events
from cohortlens.plans import models
from cohortlens.sources.tables import read_miles_events


@pytest.fixture(scope="module")
def fact(spark, mid_dir):
    cached = stage_events(read_miles_events(spark, mid_dir)).cache()
    yield cached
    cached.unpersist()


def test_churn_auc_on_scored_members(spark, fact, tmp_path):
    as_of = models.CHURN_AS_OF
    scores = models.score_churn(spark, fact, as_of, str(tmp_path))
    info = spark.read.parquet(str(tmp_path / "info")).first()
    assert info["roc_auc"] >= 0.70
    assert info["last_anchor"] <= as_of - dt.timedelta(days=28)
    assert scores.where("churn_probability < 0 OR churn_probability > 1").count() == 0
    recent = fact.where(
        F.col("user_id").isNotNull()
        & (F.col("event_date") >= F.lit(as_of - dt.timedelta(days=28)))
        & (F.col("event_date") < F.lit(as_of))
    ).select("user_id").distinct()
    assert scores.select("user_id").distinct().count() == scores.count() == recent.count()


def test_segments_are_nearest_centres(spark, fact, tmp_path):
    seg = models.segment_members(spark, fact, dt.date(2026, 7, 1), str(tmp_path), k=4)
    from pyspark.ml import PipelineModel

    centres = np.array(PipelineModel.load(str(tmp_path / "model")).stages[-1].clusterCenters())
    rows = seg.select("segment", "scaled_features").collect()
    x = np.array([r[1] for r in rows])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    assert (nearest == np.array([r[0] for r in rows])).all()
    assert seg.count() == fact.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("user_id").distinct().count()


def test_value_model_beats_mean_on_held_out(spark, fact, tmp_path):
    out = models.predict_first_90_days(spark, fact, dt.date(2026, 6, 30), str(tmp_path))
    r2 = spark.read.parquet(str(tmp_path / "info")).first()["holdout_r2"]
    assert r2 > 0.3
    assert out.where("predicted_miles_90d IS NULL").count() == 0
