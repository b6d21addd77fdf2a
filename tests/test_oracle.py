"""Every query with reference SQL against DuckDB over the same tables.

The reference SQL files sit next to the jobs in ``cohortlens/plans/sql``; each
is run by DuckDB over views named after the tables and compared row for row
(order-free, floats to 1e-9) with the Spark job of the same name.
"""

import importlib
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

SQL_DIR = Path(__file__).resolve().parents[1] / "cohortlens" / "plans" / "sql"
PLAN_MODULES = ["metrics", "retention", "explore", "quality", "loads", "marts", "models"]
SLOW = {"last_active_asof", "event_timeline"}


def _job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"cohortlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            vals = s.dropna()
            if len(vals) and hasattr(vals.iloc[0], "year") and not isinstance(vals.iloc[0], str):
                df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame):
    assert list(spark_df.columns) == list(duck_df.columns)
    a, b = _normalise(spark_df), _normalise(duck_df)
    assert len(a) == len(b)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
        else:
            ok = x.astype(object).where(x.notna(), None).values == y.astype(object).where(y.notna(), None).values
        assert ok.all(), f"column {c} differs on {int((~ok).sum())} rows"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("miles_events", "event_lines", "load_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(data_dir, "sf0.001")
    if folder == "odd" and name in SLOW:
        pytest.skip("covered on the smaller folder")
    got = _job(name)(spark, tables).toPandas()
    want = duck(tables).execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same(got, want)
