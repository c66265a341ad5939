"""Round trips of the written products in a fresh folder."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from glissade.plans import products as P


def test_trajectory_products_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "products")
    P.write_trajectory_products(spark, sf001, out)
    core = spark.read.parquet(f"{out}/trajectory")
    want = P.write_trajectory(spark, sf001)
    assert core.count() == want.count()
    assert core.select("product").distinct().count() == want.select("deployment", "mode").distinct().count()
    temp = [f for f in core.schema.fields if f.name == "temperature"][0]
    assert temp.metadata.get("units") == "Celsius" and temp.metadata.get("source_name") == "sci_water_temp"
    full = spark.read.parquet(f"{out}/trajectory-full")
    assert "imdepth" in full.columns and "conductivity" in full.columns
    assert spark.read.parquet(f"{out}/trajectory-attributes").count() == want.select("deployment", "mode").distinct().count()


def test_profile_products_concatenate(spark, sf001, scratch):
    folder = os.path.join(scratch, "profiles")
    P.write_profile_product_files(spark, sf001, folder)
    rows = P.write_profile_products(spark, sf001)
    back = P.concat_profile_products(spark, sf001, folder)
    assert back.count() == rows.count()
    assert back.select("profile_name").distinct().count() == rows.select("profile_name").distinct().count()
    assert back.columns[:6] == ["deployment", "mode", "profile_name", "profile_time", "profile_direction", "time"]


def test_acoustics_files_are_ordered_with_evl_header(spark, sf001, scratch):
    out = os.path.join(scratch, "acoustics")
    P.write_acoustics_files(spark, sf001, out)
    rows = P.acoustics_exports(spark, sf001)
    counts = {f"{r.deployment}-{r.mode}": r["count"] for r in rows.groupBy("deployment", "mode").count().collect()}
    for prefix, n in counts.items():
        parts = sorted(glob.glob(f"{out}/depth/product={prefix}-depth.evl/part-*"))
        lines = [ln.rstrip("\n") for p in parts for ln in open(p)]
        assert lines[0] == "EVBD 3 8.0.73.30735"
        assert lines[1] == str(n)
        assert len(lines) == n + 2
        body = [ln.split("\t") for ln in lines[2:]]
        stamps = [b[0] + b[1] for b in body]
        assert stamps == sorted(stamps)
        assert all(b[3] == "3" for b in body)
        pitch_parts = sorted(glob.glob(f"{out}/pitch/product={prefix}-pitch.csv/part-*"))
        pitch = [ln for p in pitch_parts for ln in open(p) if not ln.startswith("Pitch_date")]
        assert len(pitch) == n


def test_acoustics_requires_navigation_columns(spark):
    import pytest

    df = spark.createDataFrame([("d", "rt", None)], "deployment string, mode string, time timestamp")
    with pytest.raises(ValueError, match="impitch"):
        P.acoustics_rows(df.withColumn("x", F.lit(1)))


def test_exports_refuse_deployments_without_attitude(spark, sf001, scratch):
    from glissade.plans.products import write_acoustics_files

    obs = spark.read.parquet(f"{sf001}/glider_obs.parquet")
    # a made-up second deployment whose pitch sensor never reported
    silent = obs.withColumns({"deployment": F.lit("silent"), "m_pitch": F.lit(None).cast("double")})
    obs.unionByName(silent).write.parquet(f"{scratch}/glider_obs.parquet")
    refused = write_acoustics_files(spark, scratch, f"{scratch}/out").collect()
    assert refused and all(r.deployment == "silent" and r.missing == ["impitch"] for r in refused)
    written = [r["product"] for r in spark.read.csv(f"{scratch}/out/gps").select("product").distinct().collect()]
    assert written and not any(name.startswith("silent") for name in written)


def test_a_profile_is_one_file(spark, scratch):
    """A made-up descent of five hours, whose rows are cleaned by several tasks."""
    start = F.lit("2024-01-01 00:00:00").cast("timestamp")
    lead = [F.lit("gl01-20240101").alias("deployment"), F.lit("rt").alias("mode")]
    sensors = [F.col("id").cast("double").alias(c) for c in P.PROFILE_VARIABLES if not c.startswith("i")]
    time = F.timestamp_seconds(F.unix_timestamp(start) + F.col("id")).alias("time")
    rows = spark.range(18_000).select(*lead, time, F.lit("a").alias("source_file"), F.col("id").alias("line_no"), *sensors)
    rows.write.parquet(f"{scratch}/glider_obs.parquet")
    end = start + F.expr("INTERVAL 5 HOURS")
    profile = spark.range(1).select(
        *lead, start.alias("profile_time"), start.alias("start_time"), end.alias("end_time"), F.lit(18_000.0).alias("total_seconds"), F.lit("d").alias("direction")
    )
    profile.write.parquet(f"{scratch}/glider_profiles.parquet")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        P.write_profile_product_files(spark, scratch, f"{scratch}/out")
    finally:
        spark.conf.unset(coalesce)
    written = spark.read.parquet(f"{scratch}/out")
    assert written.count() == 18_000
    assert len(written.inputFiles()) == 1
