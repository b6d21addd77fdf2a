"""Metric tables that follow new rows equal those built from all rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import member_history
from cohortlens.operators.staging import stage_events
from cohortlens.plans import metric_store
from cohortlens.plans.marts import metric_builders
from cohortlens.sources.tables import read_miles_events
from cohortlens.sources.versions import current_version, read_version
from tests.helpers import raw_frame, utc


def _rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


def _assert_equals_full_build(spark, raw, path, names=None):
    fact = stage_events(raw)
    for name, build in metric_builders(spark).items():
        if names is None or name in names:
            stored, built = read_version(spark, f"{path}/{name}"), build(fact)
            assert stored.dtypes == built.dtypes, name
            assert _rounded(stored) == _rounded(built), name


def test_later_loads_change_the_tables_as_a_full_build_would(spark, data_dir, tmp_path):
    raw, path = read_miles_events(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path)
    for day in (dt.date(2025, 9, 1), dt.date(2026, 3, 1), dt.date(9999, 1, 1)):
        loaded = raw.where(F.col("loaded_at") < F.lit(day))
        metric_store.refresh_metrics(spark, loaded, path)
    _assert_equals_full_build(spark, raw, path)


DAY = [
    (utc(2025, 5, 30, 9), "u1", "miles_earned", "dining", 1200.0, "iOS", "search", "SG"),
    (utc(2025, 6, 2, 9), "u1", "like", None, None, "web", None, "SG"),
    (utc(2025, 6, 2, 9), None, "like", None, None, "web", None, "SG"),
    (None, "u2", "like", None, None, "iOS", None, "SG"),
]
# a late row moves u1 to an earlier first day, with another source
LATE = [
    (utc(2025, 5, 29, 9), "u1", "miles_earned", None, 400.0, "Android", None, "MY"),
    (utc(2025, 6, 3, 9), "u2", "miles_redeemed", "dining", None, "iOS", "social", None),
]


def test_a_stop_between_steps_and_a_restart_end_in_the_same_tables(spark, tmp_path, monkeypatch):
    first = [(*row, 1, utc(2025, 7, 1)) for row in DAY]
    later = first + [(*row, 2, utc(2025, 7, 2)) for row in LATE]
    path, raw = str(tmp_path), raw_frame(spark, later)
    metric_store.refresh_metrics(spark, raw_frame(spark, first), path)

    def stop_before(name):
        write = metric_store.write_version

        def stop(df, target, *args, **kwargs):
            if target.endswith(name):
                raise RuntimeError("stopped")
            return write(df, target, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(metric_store, "write_version", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                metric_store.refresh_metrics(spark, raw, path)

    stop_before("/counts")
    stop_before("/growth_daily")
    metric_store.refresh_metrics(spark, raw, path)
    _assert_equals_full_build(spark, raw, path)
    changed = {tuple(r)[:3]: tuple(r)[3:] for r in metric_store.changed_figures(spark, path).collect()}
    assert changed["dau", dt.date(2025, 5, 29), "DAU"] == (0, 1)
    assert changed["growth_daily", dt.date(2025, 5, 30), "new_users"] == (1, 0)
    assert changed["growth_daily", dt.date(2025, 5, 29), "new_users"] == (None, 1)
    assert ("dau", dt.date(2025, 5, 30), "DAU") not in changed

    again = raw_frame(spark, later + [(*row, 3, utc(2025, 7, 3)) for row in LATE])
    metric_store.refresh_metrics(spark, again, path)
    assert metric_store.changed_figures(spark, path).count() == 0
    assert current_version(spark, f"{path}/counts").number == 3
