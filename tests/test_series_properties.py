"""The bucketed and chunked primitives give the same answer as a whole-series pass.

Random series are checked against plain pandas computations and against each
other under different bucket widths and chunk sizes, so that cutting a long
deployment into pieces can never change a result.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glissade.operators import qc as Q
from glissade.operators.joins import asof_nearest
from glissade.operators.series import interpolate_time, with_positions, with_time_bucket

T0 = dt.datetime(2024, 1, 1)


def _series(spark, steps, values, keys=("a",)):
    rows = []
    for k in keys:
        t = T0
        for s, v in zip(steps, values):
            t = t + dt.timedelta(seconds=s)
            rows.append((k, "rt", t, v))
    return spark.createDataFrame(rows, "deployment string, mode string, time timestamp, x double")


def _pandas_interp(times, values):
    s = pd.Series(values, index=pd.DatetimeIndex(times), dtype=float)
    us = s.index.asi8.astype(float)
    out = s.copy()
    known = ~s.isna()
    if known.sum() >= 1:
        first, last = us[known.values].min(), us[known.values].max()
        inside = (us > first) & (us < last) & ~known.values
        out[inside] = np.interp(us[inside], us[known.values], s[known].values)
    return out.values


values_st = st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_interpolation_matches_pandas_for_any_bucket_width(spark, data):
    vals = data.draw(values_st)
    steps = data.draw(st.lists(st.integers(1, 5000), min_size=len(vals), max_size=len(vals)))
    width = data.draw(st.sampled_from([1, 7, 60, 3600, 86400]))
    df = with_time_bucket(_series(spark, steps, vals), bucket_seconds=width)
    got = interpolate_time(df, {"xi": "x"}, ["deployment", "mode"]).orderBy("time").toPandas()
    want = _pandas_interp(got["time"], vals)
    assert np.allclose(got["xi"].to_numpy(dtype=float), want, equal_nan=True, rtol=1e-9, atol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_positions_independent_of_bucket_width(spark, data):
    n = data.draw(st.integers(1, 80))
    steps = data.draw(st.lists(st.integers(1, 4000), min_size=n, max_size=n))
    width = data.draw(st.sampled_from([1, 30, 600, 86400]))
    df = with_time_bucket(_series(spark, steps, [1.0] * n, keys=("a", "b")), bucket_seconds=width)
    got = with_positions(df, ["deployment", "mode"], [F.col("time")]).toPandas()
    for _, g in got.groupby("deployment"):
        g = g.sort_values("time")
        assert list(g["_pos"]) == list(range(n))
        assert (g["_count"] == n).all()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_rolling_filters_independent_of_chunk_size(spark, data):
    vals = data.draw(st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)), min_size=1, max_size=50))
    steps = [1 + (i * 7) % 13 for i in range(len(vals))]
    df = _series(spark, steps, vals)
    chunk = data.draw(st.sampled_from([5, 7, 12]))
    a = Q.rolling_stats(df, "x", 5, chunk_rows=chunk).orderBy("time").toPandas()
    b = Q.rolling_stats(df, "x", 5, chunk_rows=100000).orderBy("time").toPandas()
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9, atol=1e-12)
    c = Q.despike(df, "x", "minmax", 5, chunk_rows=chunk).orderBy("time").toPandas()
    d = Q.despike(df, "x", "minmax", 5, chunk_rows=100000).orderBy("time").toPandas()
    pd.testing.assert_frame_equal(c, d, check_exact=False, rtol=1e-9, atol=1e-12)
    e = Q.savitzky_golay(df, "x", 5, 2, chunk_rows=chunk).orderBy("time").toPandas()
    x = pd.Series([v for v in vals if v is not None], dtype=float)
    w = np.array([-3, 12, 17, 12, -3]) / 35.0
    want = x.copy()
    for i in range(2, len(x) - 2):
        want.iloc[i] = float(np.dot(w, x.iloc[i - 2 : i + 3]))
    assert np.allclose(e["smooth"].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_small_cases(spark):
    # interior gaps filled linearly in time; leading and trailing gaps stay null
    df = spark.createDataFrame(
        [("a", "rt", T0 + dt.timedelta(seconds=s), v) for s, v in
         [(0, None), (10, 10.0), (11, None), (14, None), (20, 20.0), (30, None)]],
        "deployment string, mode string, time timestamp, x double",
    )
    got = interpolate_time(with_time_bucket(df, bucket_seconds=5), {"xi": "x"}, ["deployment", "mode"])
    assert [r.xi for r in got.orderBy("time").collect()] == [None, 10.0, 11.0, 14.0, 20.0, None]

    # nearest row for images; clamped at the ends, exact ties go to the later row
    track = spark.createDataFrame(
        [("d", T0 + dt.timedelta(seconds=s), float(s)) for s in (100, 110, 120)], "deployment string, time timestamp, v double"
    )
    images = spark.createDataFrame(
        [("d", f"i{s}", T0 + dt.timedelta(seconds=s)) for s in (90, 104, 105, 110, 115, 500)],
        "deployment string, name string, t timestamp",
    )
    m = asof_nearest(images, track, ["deployment"], "t", "time", ["v"], ties="later", bucket_seconds=7)
    got = {r.name: r.v for r in m.collect()}
    assert got == {"i90": 100.0, "i104": 100.0, "i105": 110.0, "i110": 110.0, "i115": 120.0, "i500": 120.0}


def test_trailing_mean_small_case(spark):
    df = spark.createDataFrame(
        [("d", "rt", float(i), v) for i, v in enumerate([1.0, 2.0, None, 4.0, 5.0])],
        "deployment string, mode string, dive double, mld double",
    )
    got = [r.mld_mean for r in Q.trailing_mean(df, "mld").orderBy("dive").collect()]
    assert got[:3] == [None, None, None]
    assert abs(got[3] - 7 / 3) < 1e-12 and abs(got[4] - 3.0) < 1e-12


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_asof_matches_brute_force(spark, data):
    track_t = sorted(set(data.draw(st.lists(st.integers(0, 20000), min_size=1, max_size=40))))
    probe_t = data.draw(st.lists(st.integers(-500, 21000), min_size=1, max_size=30))
    width = data.draw(st.sampled_from([1, 37, 600, 86400]))
    ties = data.draw(st.sampled_from(["later", "earlier"]))
    track = spark.createDataFrame(
        [("d", T0 + dt.timedelta(seconds=t), float(t)) for t in track_t], "deployment string, time timestamp, v double"
    )
    probes = spark.createDataFrame(
        [("d", i, T0 + dt.timedelta(seconds=t)) for i, t in enumerate(probe_t)], "deployment string, id long, t timestamp"
    )
    got = {r.id: r.v for r in asof_nearest(probes, track, ["deployment"], "t", "time", ["v"], ties=ties, bucket_seconds=width).collect()}
    for i, t in enumerate(probe_t):
        best = min(track_t, key=lambda s: (abs(s - t), -s if ties == "later" else s))
        assert got[i] == float(best), (t, got[i], best)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_profile_detection_independent_of_bucket_width(spark, data):
    from glissade.operators.profiles import detect_profiles

    steps = data.draw(st.lists(st.integers(-3, 3), min_size=2, max_size=120))
    depth, d = [], 50.0
    for s in steps:
        d += s * 2.0
        depth.append(d)
    rows = [("a", "rt", T0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate(depth)]
    df = spark.createDataFrame(rows, "deployment string, mode string, time timestamp, depth double")
    runs = [
        sorted((r.start_time, r.end_time, r.direction, r.n_samples) for r in detect_profiles(df, min_depth_span=4, min_seconds=20, bucket_seconds=w).collect())
        for w in (30, 3600)
    ]
    assert runs[0] == runs[1]
    # brute force: signs with flat steps filled, maximal runs
    sg = [None] + [int(np.sign(b - a)) for a, b in zip(depth, depth[1:])]
    nz = [s for s in sg[1:] if s != 0]
    fill, last = [], (nz[0] if nz else None)
    for s in sg:
        if s not in (None, 0):
            last = s
        fill.append(last)
    fill[0] = nz[0] if nz else None
    want, start = [], 0
    for i in range(1, len(depth) + 1):
        if i == len(depth) or fill[i] != fill[start]:
            seg = depth[start:i]
            if fill[start] is not None and max(seg) - min(seg) >= 4 and (i - 1 - start) * 10 >= 20:
                want.append((rows[start][2], rows[i - 1][2], "d" if fill[start] > 0 else "u", i - start))
            start = i
    assert [(a.replace(tzinfo=None), b.replace(tzinfo=None), c, n) for a, b, c, n in runs[0]] == [
        (a, b, c, n) for a, b, c, n in want
    ]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_fused_median_and_smoothing_equal_separate_filters(spark, data):
    vals = data.draw(st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)), min_size=1, max_size=60))
    steps = [1 + (i * 5) % 11 for i in range(len(vals))]
    df = _series(spark, steps, vals)
    chunk = data.draw(st.sampled_from([8, 9, 30]))
    fused = Q.median_then_savgol(df, "x", 5, 11, 2, chunk_rows=chunk).orderBy("time").toPandas()
    med = Q.despike(df, "x", "median", 5).select("deployment", "mode", "time", F.col("baseline").alias("m"))
    sep = Q.savitzky_golay(med, "m", 11, 2).orderBy("time").toPandas()
    assert np.allclose(fused["smooth"].to_numpy(), sep["smooth"].to_numpy(), rtol=1e-9, atol=1e-9)


def test_ordered_passes_cut_large_series_into_small_tasks(spark):
    names = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        second = F.timestamp_seconds(F.col("id"))
        rows = spark.range(1_000_000).select(F.lit("a").alias("deployment"), F.lit("rt").alias("mode"), second.alias("time"), F.rand(1).alias("x"))
        found = interpolate_time(with_time_bucket(rows), {"ix": "x"}, ["deployment", "mode"])
        tasks = found.groupBy(F.spark_partition_id()).agg(F.count("ix")).collect()
        assert sum(n for _, n in tasks) == 1_000_000
        assert max(n for _, n in tasks) < 500_000
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_tasks_of_ordered_passes_stay_small_when_the_series_grows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")

    def largest_task(n: int) -> int:
        time = F.timestamp_seconds(F.col("id") * 60)
        rows = session.range(n).select(F.lit("a").alias("deployment"), F.lit("rt").alias("mode"), time.alias("time"), F.rand(1).alias("x"))
        found = interpolate_time(with_time_bucket(rows), {"ix": "x"}, ["deployment", "mode"])
        tasks = [count for _, count in found.groupBy(F.spark_partition_id()).agg(F.count("ix")).collect()]
        assert sum(tasks) == n
        return max(tasks)

    assert largest_task(200_000) < 2 * largest_task(50_000)
