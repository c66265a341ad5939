"""Streams equal batch results, including a restart part-way and late arrivals."""

from __future__ import annotations

import os

from helpers import assert_frames_match, spark_pdf
from pyspark.sql import Window
from pyspark.sql import functions as F

from glissade.streaming import jobs


def _split(spark, table, order, folder, parts=3):
    """Write ``table`` ordered by ``order`` as several files (arrivals), returning the file paths."""
    df = table.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for k in range(1, parts + 1):
        p = os.path.join(folder, f"part{k}")
        df.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(paths, source):
    """Move arrival k into the watched folder (hard links keep the originals)."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def test_ingest_segments_stream_equals_batch_with_restart(spark, odd, scratch):
    from glissade.plans.segments import decode_segments

    table = spark.read.parquet(f"{odd}/ascii_segments.parquet")
    paths = _split(spark, table, "modification_time", os.path.join(scratch, "parts"))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive(paths[:1], source)
    jobs.ingest_segments(spark, source, out)
    _arrive(paths[1:], source)
    got = jobs.ingest_segments(spark, source, out, max_files_per_trigger=1)
    want = decode_segments(spark, odd)
    assert_frames_match(spark_pdf(got), spark_pdf(want), ["path", "line_no"])


def test_refresh_series_stream_equals_batch(spark, sf001, scratch):
    from glissade.plans.timeseries import prepare_timeseries

    table = spark.read.parquet(f"{sf001}/glider_obs.parquet")
    paths = _split(spark, table, "line_no", os.path.join(scratch, "parts"))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive(paths[:2], source)
    jobs.refresh_series(spark, source, out)
    _arrive(paths[2:], source)
    got = jobs.refresh_series(spark, source, out)
    want = prepare_timeseries(spark, sf001)
    assert_frames_match(spark_pdf(got), spark_pdf(want), ["deployment", "mode", "time"])


def test_refresh_series_writes_few_files(spark, scratch):
    """Sixty days of two deployments, read in many parts, leave one file for each deployment and month."""
    hours = spark.range(0, 60 * 24, 1, 6).crossJoin(spark.createDataFrame([("a",), ("b",)], "deployment string"))
    sensors = {c: F.col("id").cast("double") for c in ("depth", "m_depth", "m_pitch", "m_roll")}
    rows = hours.select(
        "deployment", F.lit("rt").alias("mode"), F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") * 3600).alias("time"),
        F.lit("f").alias("source_file"), F.col("id").alias("line_no"), *[v.alias(c) for c, v in sensors.items()],
    )
    rows.write.parquet(f"{scratch}/obs")
    assert jobs.refresh_series(spark, f"{scratch}/obs", f"{scratch}/out").count() == 2 * 60 * 24
    for table in ("raw", "rows", "anchors", "series"):
        files = [f for _, _, names in os.walk(f"{scratch}/out/{table}") for f in names if f.endswith(".parquet")]
        assert len(files) == 4


def test_pair_late_stream_equals_batch(spark, odd, scratch):
    from glissade.plans.manifests import segment_conversion

    table = spark.read.parquet(f"{odd}/file_listing.parquet")
    paths = _split(spark, table, "modification_time", os.path.join(scratch, "parts"))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive(paths[:1], source)
    jobs.pair_late(spark, source, out)
    _arrive(paths[1:], source)
    got = jobs.pair_late(spark, source, out, max_files_per_trigger=1)
    want = segment_conversion(spark, odd)
    assert_frames_match(spark_pdf(got), spark_pdf(want), ["flight_path"])


def test_stream_images_equals_batch(spark, sf001, scratch):
    from glissade.plans.imagery import image_metadata

    table = spark.read.parquet(f"{sf001}/camera_images.parquet")
    paths = _split(spark, table, "modification_time", os.path.join(scratch, "parts"))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive(paths, source)
    obs = spark.read.parquet(f"{sf001}/glider_obs.parquet")
    got = jobs.stream_images(spark, source, obs, out, max_files_per_trigger=1)
    want = image_metadata(spark, sf001)
    assert_frames_match(spark_pdf(got), spark_pdf(want), ["path"])


def test_refresh_series_recomputes_only_affected_days_exactly(spark, odd, scratch):
    from glissade.plans.timeseries import prepare_timeseries

    table = spark.read.parquet(f"{odd}/glider_obs.parquet")
    us = F.unix_micros("time")
    median = table.select(F.percentile(us, 0.5)).first()[0]
    early, later = table.filter(us < median), table.filter((us >= median) | F.col("time").isNull())
    # a few early rows arrive last, after the later days were processed
    late = early.filter(F.col("line_no") % 5 == 0)
    on_time = early.filter(F.col("line_no") % 5 != 0)
    folder = os.path.join(scratch, "parts")
    paths = []
    for i, part in enumerate((on_time, later, late)):
        p = os.path.join(folder, f"part{i + 1}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive(paths[:1], source)
    jobs.refresh_series(spark, source, out)
    _arrive(paths[1:2], source)
    jobs.refresh_series(spark, source, out)
    _arrive(paths[2:], source)
    got = jobs.refresh_series(spark, source, out)
    want = prepare_timeseries(spark, odd)
    assert_frames_match(spark_pdf(got), spark_pdf(want), ["deployment", "mode", "time"])


def test_pair_late_upgrades_when_caches_arrive_last(spark, odd, scratch):
    from glissade.plans.manifests import segment_conversion

    table = spark.read.parquet(f"{odd}/file_listing.parquet")
    is_cache = F.col("path").startswith("cache/")
    p1, p2 = os.path.join(scratch, "segments"), os.path.join(scratch, "caches")
    table.filter(~is_cache).coalesce(1).write.parquet(p1)
    table.filter(is_cache).coalesce(1).write.parquet(p2)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrive([p1], source)
    before = {r.flight_path: r.status for r in jobs.pair_late(spark, source, out).collect()}
    assert set(before.values()) <= {"failed"}
    _arrive([p2], source)
    got = jobs.pair_late(spark, source, out)
    assert_frames_match(spark_pdf(got), spark_pdf(segment_conversion(spark, odd)), ["flight_path"])


def test_first_batch_without_usable_rows(spark, sf001, scratch):
    """Observations without a valid time, and header-only files, leave empty tables that later runs fill."""
    from glissade.streaming.jobs import ingest_segments, refresh_series

    obs = spark.read.parquet(f"{sf001}/glider_obs.parquet").limit(20)
    obs.withColumn("time", F.lit(None).cast("timestamp")).write.parquet(f"{scratch}/obs")
    first = refresh_series(spark, f"{scratch}/obs", f"{scratch}/series")
    assert first.count() == 0
    obs.withColumn("time", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("line_no"))).write.mode("append").parquet(f"{scratch}/obs")
    later = refresh_series(spark, f"{scratch}/obs", f"{scratch}/series")
    assert later.count() > 0 and set(later.columns) == set(first.columns)

    # a made-up file with a header and no data rows
    files = [("p/d/rt/s_2023_1_0_0_sbd.dat", "num_ascii_tags: 1\nm_present_time\ntimestamp\n8\n")]
    table = spark.createDataFrame(files, "path string, content string").withColumn("modification_time", F.lit("2023-01-01").cast("timestamp"))
    table.select("path", "modification_time", "content").write.parquet(f"{scratch}/files")
    assert ingest_segments(spark, f"{scratch}/files", f"{scratch}/decoded").count() == 0


def test_pair_late_in_any_order_with_restarts(spark, odd, scratch):
    """Files arrive in random order over several runs; no batch but its own input is read again."""
    from glissade.plans.manifests import segment_conversion

    table = spark.read.parquet(f"{odd}/file_listing.parquet")
    paths = _split(spark, table, F.xxhash64("path", F.lit(3)), os.path.join(scratch, "parts"), parts=5)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for arrived in (paths[3:], paths[:1], paths[1:3]):
        _arrive(arrived, source)
        got = jobs.pair_late(spark, source, out, max_files_per_trigger=1)
    assert_frames_match(spark_pdf(got), spark_pdf(segment_conversion(spark, odd)), ["flight_path"])
    assert len([d for d in os.listdir(f"{out}/changes") if d.startswith("batch_id=")]) == 5


def test_only_wanted_partitions_are_scanned(spark, scratch):
    day = F.date_add(F.lit("2023-01-01"), (F.col("id") / 4).cast("int"))
    days = spark.range(40).select((F.col("id") % 4).cast("string").alias("deployment"), day.alias("day"), "id")
    days.write.partitionBy("deployment", "day").parquet(f"{scratch}/rows")
    read = jobs.only_keys(spark.read.parquet(f"{scratch}/rows"), ["deployment", "day"], days.filter("id IN (5, 9)"))
    assert sorted(r.id for r in read.collect()) == [5, 9]
    scans = [n for n in _nodes(read._jdf.queryExecution().executedPlan()) if "FileSourceScan" in n.getClass().getSimpleName()]
    assert [n.metrics().apply("numFiles").value() for n in scans] == [2]


def _nodes(plan):
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return _nodes(plan.executedPlan())
    children = plan.children()
    return [plan] + [n for i in range(children.size()) for n in _nodes(children.apply(i))]


def test_image_stream_without_images(spark, sf001, scratch):
    listed = spark.read.parquet(f"{sf001}/camera_images.parquet")
    listed.filter(~F.lower("path").endswith(".jpg")).limit(0).write.parquet(f"{scratch}/in")
    obs = spark.read.parquet(f"{sf001}/glider_obs.parquet").limit(100)
    first = jobs.stream_images(spark, f"{scratch}/in", obs, f"{scratch}/out")
    assert first.count() == 0
    listed.limit(50).write.mode("append").parquet(f"{scratch}/in")
    later = jobs.stream_images(spark, f"{scratch}/in", obs, f"{scratch}/out")
    assert later.count() > 0 and later.columns == first.columns
