"""Settings sized to the data."""

import pytest
from pyspark.sql import functions as F

from cohortlens import tuning
from cohortlens.operators import cleaning, explore, loads
from cohortlens.operators.staging import stage_events
from cohortlens.sources.tables import read_miles_events
from cohortlens.tuning import MB, scale_settings


def test_partitions_follow_input_size():
    hundred_tb = 100 * 1024 * 1024 * MB
    conf = scale_settings(hundred_tb, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = scale_settings(10 * MB, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_settings_apply_to_a_session(spark):
    conf = scale_settings(64 * MB, total_cores=4)
    for key in ("spark.sql.adaptive.enabled", "spark.sql.files.maxPartitionBytes"):
        old = spark.conf.get(key)
        try:
            spark.conf.set(key, conf[key])
            assert spark.conf.get(key) == conf[key]
        finally:
            spark.conf.set(key, old)


JOBS = [
    loads.dedupe_events,
    lambda raw: explore.event_timeline(stage_events(raw)),
    lambda raw: cleaning.clean_events(cleaning.clean_values(raw)),
]


@pytest.mark.parametrize("job", JOBS)
def test_tasks_of_whole_event_rows_stay_small(spark, small_dir, monkeypatch, job):
    raw = read_miles_events(spark, small_dir)
    monkeypatch.setattr(tuning.partitions_for, "__defaults__", (100,))
    out = job(raw)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > raw.count() / 200
    assert out._jdf.queryExecution().executedPlan().toString().count("partitioning(") == 1


def test_daily_lookup_makes_its_rows_in_many_tasks(spark, small_dir, monkeypatch):
    raw = read_miles_events(spark, small_dir)
    monkeypatch.setattr(explore, "LOOKUP_ROWS_PER_TASK", 100)
    out = explore.last_active_asof(stage_events(raw), spark)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > raw.count() / 200
    assert max(sizes) < sum(sizes) / 8
