"""Hand-made cases for the cleaning, naming, pairing and configuration rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from glissade.functions.columns import decimal_degrees, season_label
from glissade.operators.clean import clean_series, dedup_keep_last, drop_epoch_zero
from glissade.operators.profiles import number_dives
from glissade.plans.configs import config_timeline
from glissade.plans.manifests import plan_segment_conversion
from glissade.plans.timeseries import slice_time_rows

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def test_epoch_zero_exactly(spark):
    df = spark.createDataFrame([(EPOCH + dt.timedelta(seconds=s),) for s in (0, 1, 3600)], "time timestamp")
    assert drop_epoch_zero(df).count() == 2


def test_slice_with_date_end_covers_day(spark):
    start = dt.datetime(2023, 1, 10, tzinfo=UTC)
    df = spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in range(24 * 6)], "time timestamp")
    assert slice_time_rows(df, "2023-01-10", "2023-01-13").count() == 96
    assert slice_time_rows(df, "2023-01-10", "2023-01-13 00:00:00").count() == 73


def test_last_row_wins_whole(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [("d", "rt", t, "a", 1, 1.0), ("d", "rt", t, "a", 2, None), ("d", "rt", t, "a", 2, None)],
        "deployment string, mode string, time timestamp, source_file string, line_no long, x double",
    )
    rows = dedup_keep_last(df).collect()
    assert len(rows) == 1 and rows[0].x is None and rows[0].line_no == 2


def test_clean_series_nan_and_order(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        ("d", "rt", "s", "f", 1, t, float("nan"), 0.1, 0.2, 0.3),
        ("d", "rt", "s", "f", 2, t + dt.timedelta(seconds=10), 10.0, None, None, None),
        ("d", "rt", "s", "f", 3, EPOCH, 5.0, None, None, None),
        ("d", "rt", "s", "f", 4, t + dt.timedelta(seconds=20), 30.0, 0.5, 0.6, 0.7),
    ]
    df = spark.createDataFrame(
        rows,
        "deployment string, mode string, segment string, source_file string, line_no long, time timestamp, "
        "depth double, m_depth double, m_pitch double, m_roll double",
    )
    out = clean_series(df).orderBy("time").collect()
    assert [r.line_no for r in out] == [1, 2, 4]
    assert out[0].depth is None and out[0].idepth is None
    assert out[1].idepth == 10.0 and abs(out[1].imdepth - 0.3) < 1e-12


def test_half_dive_numbers(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    p = [("d", "rt", t + dt.timedelta(minutes=m), t + dt.timedelta(minutes=m - 1), t + dt.timedelta(minutes=m + 1), 120.0, "d")
         for m in (10, 10, 20, 30)]
    df = spark.createDataFrame(
        p, "deployment string, mode string, profile_time timestamp, start_time timestamp, end_time timestamp, "
        "total_seconds double, direction string"
    )
    assert [r.dive for r in number_dives(df).orderBy("start_time").collect()] == [1.0, 1.5, 2.0]


def test_season_labels(spark):
    df = spark.createDataFrame([("FREEBYRD", "20230731"), ("FREEBYRD", "20230801"), ("SANDIEGO", "20230801")], "p string, d string")
    got = df.select(season_label(F.col("p"), F.substring("d", 1, 4), F.substring("d", 5, 2)).alias("s")).collect()
    assert [r.s for r in got] == ["2022-23", "2023-24", "2023"]


def test_decimal_degrees(spark):
    df = spark.createDataFrame([(-6230.0,), (69696969.0,), (None,)], "v double")
    got = [r[0] for r in df.select(decimal_degrees("v", 90.0)).collect()]
    assert got == [-62.5, None, None]


def test_segment_pairing_rules(spark):
    head = "num_ascii_tags: 3\nfull_filename: {n}\nsensor_list_crc: AB12\n"
    # made-up listing for the test: lower-case pair, mixed-case pair, science without flight
    rows = [
        ("sfmc/g/from-glider/a.sbd", 1, head.format(n="g-2024-001-0-0")),
        ("sfmc/g/from-glider/a.tbd", 1, head.format(n="g-2024-001-0-0")),
        ("sfmc/g/from-glider/b.SBD", 1, head.format(n="g-2024-001-0-1")),
        ("sfmc/g/from-glider/b.tbd", 1, head.format(n="g-2024-001-0-1")),
        ("sfmc/g/from-glider/c.ebd", 1, head.format(n="g-2024-001-0-2")),
        ("cache/ab12.cac", 1, None),
    ]
    df = spark.createDataFrame(rows, "path string, length long, head string")
    plan = {r.flight_path.rsplit("/", 1)[1]: r for r in plan_segment_conversion(df).collect()}
    assert set(plan) == {"a.sbd", "b.SBD"}
    assert plan["a.sbd"].status == "merged" and plan["a.sbd"].output_name == "g_2024_001_0_0_sbd.dat"
    assert plan["b.SBD"].status == "flight_only" and plan["b.SBD"].science_path is None


def test_proglet_lines_once_and_commented_dropped(spark):
    rows = [
        ("d", "20240101_proglets.dat", 1, "proglet = x"),
        ("d", "20240101_proglets.dat", 2, "proglet = x"),
        ("d", "20240101_proglets.dat", 3, "proglet = y # off"),
    ]
    df = spark.createDataFrame(rows, "deployment string, file_name string, line_no int, line string")
    got = config_timeline(df).collect()
    assert [(r.line_no, r.line) for r in got] == [(1, "proglet = x")]


def test_missing_caches_listed(spark):
    from glissade.plans.manifests import missing_cache_files

    head = "full_filename: g-1\nsensor_list_crc: {c}\n"
    rows = [("a.sbd", head.format(c="AB12")), ("b.sbd", head.format(c="CD34")), ("cache/ab12.cac", None)]
    df = spark.createDataFrame(rows, "path string, head string")
    got = [r.cache_path for r in missing_cache_files(df).collect()]
    assert got == ["cache/cd34.cac"]


def test_rolling_apply_matches_builtin_quantile(spark):
    import numpy as np

    from glissade.operators import qc as Q

    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    vals = [3.0, None, 1.0, 4.0, 1.5, 9.0, 2.6, None, 5.0]
    df = spark.createDataFrame(
        [("d", "rt", t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)],
        "deployment string, mode string, time timestamp, x double",
    )
    a = Q.rolling_apply(df, "x", lambda s: np.percentile(s, 75), w=5, chunk_rows=3).orderBy("time").toPandas()
    b = Q.rolling_quantile(df, "x", w=5, q=0.75).orderBy("time").toPandas()
    assert np.allclose(a["roll_value"], b["roll_q"])


def test_deployments_do_not_affect_each_other(spark, odd):
    from helpers import assert_frames_match, spark_pdf

    obs = spark.read.parquet(f"{odd}/glider_obs.parquet")
    full = clean_series(obs)
    for dep in [r.deployment for r in obs.select("deployment").distinct().collect()]:
        alone = clean_series(obs.filter(F.col("deployment") == dep))
        part = full.filter(F.col("deployment") == dep)
        assert_frames_match(spark_pdf(alone), spark_pdf(part), ["deployment", "mode", "time"])


def test_every_image_is_kept(spark, odd):
    from glissade.plans.imagery import image_metadata

    images = spark.read.parquet(f"{odd}/camera_images.parquet").filter(F.col("path").endswith(".jpg"))
    got = image_metadata(spark, odd)
    assert got.count() == images.count()
    assert got.select("path").distinct().count() == images.select("path").distinct().count()
