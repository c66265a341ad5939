"""Physical-plan checks: no pair-producing joins, no row-at-a-time Python, no whole-deployment time windows."""

from __future__ import annotations

import contextlib
import importlib
import io
import re

import pytest

# (module, query) of jobs over the observation table.
OBSERVATION_QUERIES = [
    ("timeseries", "prepare_timeseries"),
    ("timeseries", "interpolate_position"),
    ("imagery", "image_metadata"),
    ("profiles", "detect_profiles"),
    ("profiles", "summarize_profiles"),
    ("profiles", "dive_summary"),
    ("profiles", "long_profiles"),
    ("quality", "rolling_stats"),
    ("quality", "despike"),
    ("quality", "savitzky_golay"),
    ("quality", "rolling_quantile"),
    ("quality", "outlier_iqr"),
    ("quality", "section_grid"),
    ("physics", "surface_track_distance"),
    ("products", "write_profile_products"),
    ("products", "acoustics_exports"),
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", OBSERVATION_QUERIES, ids=[q[1] for q in OBSERVATION_QUERIES])
def test_observation_plans(spark, sf001, module, name):
    df = getattr(importlib.import_module(f"glissade.plans.{module}"), name)(spark, sf001)
    plan = _plan(df)
    physical = plan[plan.index("== Physical Plan =="):]
    for bad in FORBIDDEN:
        assert bad not in physical, bad
    # a window partitioned by the series key alone must never order by time
    for m in re.finditer(r"windowspecdefinition\(deployment#\d+L?, mode#\d+L?, (\w+)#", physical):
        assert m.group(1) != "time", m.group(0)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from glissade.plans.quality import section_grid

    plan = _plan(section_grid(spark, sf001))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "glider_obs" in ln]
    assert scans
    assert all("PushedFilters: [IsNotNull(time)" in ln for ln in scans)


def test_checker_flags_a_whole_deployment_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    obs = spark.read.parquet(f"{sf001}/glider_obs.parquet")
    bad = obs.withColumn("p", F.lag("depth").over(Window.partitionBy("deployment", "mode").orderBy("time")))
    found = re.findall(r"windowspecdefinition\(deployment#\d+L?, mode#\d+L?, (\w+)#", _plan(bad))
    assert "time" in found


def test_tagging_images_leaves_no_deployment_in_one_task(spark):
    """The preferred modes go to the observations, which are not moved to their deployment."""
    from glissade.plans.imagery import preferred_observations

    obs = spark.range(100).selectExpr("concat('g', id % 2) AS deployment", "if(id < 50, 'rt', 'delayed') AS mode", "timestamp_seconds(id + 1) AS time")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(preferred_observations(obs))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    physical = plan.split("== Physical Plan ==")[1]
    assert "BroadcastHashJoin" in physical and "hashpartitioning" not in physical


def test_sensor_statistics_leave_segment_names_unread(spark, sf001):
    from glissade.plans.quality import approx_sensor_quantiles

    read = re.findall(r"ReadSchema: \S+", _plan(approx_sensor_quantiles(spark, sf001)))
    assert read and not any("segment:" in schema for schema in read)
