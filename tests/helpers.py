"""Comparison helpers: Spark results against DuckDB SQL or pandas references."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "glider_obs",
    "glider_profiles",
    "ascii_segments",
    "file_listing",
    "camera_images",
    "camera_config_lines",
    "bottle_samples",
    "deployments",
    "sensor_defs",
    "decoded_files",
    "coast_obs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(list)
    return out


def spark_pdf(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def assert_frames_match(left: pd.DataFrame, right: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    """Same columns, same rows (matched on ``keys``), floats within tolerance."""
    left, right = _normalise(left), _normalise(right)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    keys = list(keys)
    left = left.sort_values(keys, na_position="first").reset_index(drop=True)
    right = right.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same_null = np.isnan(av) == np.isnan(bv)
            bad = ~same_null | (~np.isnan(av) & ~np.isclose(av, bv, rtol=rtol, atol=atol))
            assert not bad.any(), f"column {c}: {left[bad].head()} vs {right[bad][c].head()}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c} nulls differ"
            av = a[~an].astype(str).to_numpy()
            bv = b[~bn].astype(str).to_numpy()
            assert (av == bv).all(), f"column {c}: {av[av != bv][:5]} vs {bv[av != bv][:5]}"


def compare_with_sql(df, sql: str, root: str, keys, rtol=1e-9, atol=1e-9):
    got = spark_pdf(df)
    want = duck(root).execute(sql).fetchdf()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    assert_frames_match(got, want, keys, rtol=rtol, atol=atol)
    return got
