"""Structured Streaming jobs that keep products current as files and rows arrive.

Each job reads a Parquet folder as a stream and handles every micro-batch in
``foreachBatch`` with idempotent, partition-scoped overwrites:

* a batch's own results are stored under ``batch_id=N`` (a replay rewrites the
  same partition, so nothing is stored twice), and the latest result of each
  key counts;
* what must be remembered between batches, such as a segment that waits for its
  partner, is Spark's streaming state;
* of tables that a batch changes, only the partitions it touched are read and
  replaced.

The stream checkpoint makes a restart resume where it stopped; running with
``availableNow`` processes everything present and then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.operators.clean import INTERPOLATED, dedup_keep_last, drop_epoch_zero, nan_as_null
from glissade.operators.series import BUCKET, interpolate_time, with_time_bucket
from glissade.plans.imagery import jpg_images, preferred_observations, tag_images
from glissade.plans.manifests import conversion_files, conversion_status
from glissade.plans.timeseries import clean_navigation
from glissade.sources.segments import decode_segments, latest_versions
from glissade.session import checkpoint_root
from glissade.sources.tables import read_if_exists


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, path) is not None


def only_keys(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """The rows of a table partitioned by ``keys`` whose keys are in ``wanted``; no other partition is listed in the scan.

    The wanted partitions are named in the filter. There are no more of them than partitions that a batch writes.
    """
    name = F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in keys]))
    names = [r[0] for r in wanted.select(name).distinct().collect()]
    return df.filter(name.isin(names))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, path)


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _overwrite_gathered(df: DataFrame, path: str, *cols: str) -> None:
    """Overwrite partitions with few files each: the rows of one come together first, and only large ones are split."""
    _overwrite_partitions(df.hint("rebalance", *cols), path, *cols)


def run_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process every file present under ``source`` with ``handle`` and stop (resumable).

    ``prepare`` may aggregate the stream: ``handle`` then gets the groups that a batch changed, over all rows so far.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if source.endswith(".parquet"):
        # a single table file is watched through a glob that matches only it,
        # since a file stream's base path must be a folder
        source = source[:-1] + "[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    q = (
        (prepare(stream) if prepare else stream)
        .writeStream.foreachBatch(handle)
        .outputMode("update" if prepare else "append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --- decoded segment files ---------------------------------------------------


def ingest_segments(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the decoded observation table current as segment files are written or rewritten.

    A batch decodes the files it brings and stores their rows and versions; it reads nothing older, and there is one folder per
    batch however many files come. Of each path the latest version counts, so a
    rewrite that lost all its data rows leaves none.  Returns the current table.
    """
    rows_path, versions_path = f"{out}/rows", f"{out}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(batch).persist()
        versions = latest.select("path", "modification_time")
        decoded = decode_segments(latest).join(versions, "path")
        _overwrite_partitions(decoded.withColumn("batch_id", F.lit(batch_id).cast("long")), rows_path, "batch_id")
        _overwrite_partitions(versions.withColumn("batch_id", F.lit(batch_id).cast("long")), versions_path, "batch_id")
        latest.unpersist()

    run_stream(spark, source, f"{out}/_checkpoint", handle, max_files_per_trigger)
    versions, rows = _read_if_exists(spark, versions_path), _read_if_exists(spark, rows_path)
    if rows is None:  # no file has had a data row yet
        source_files = spark.read.parquet(source).limit(0)
        return decode_segments(source_files)
    current = versions.groupBy("path").agg(F.max(F.struct("modification_time", "batch_id")).alias("v")).select("path", "v.*")
    return rows.join(current, ["path", "modification_time", "batch_id"], "left_semi").drop("modification_time", "batch_id")


# --- observation rows ----------------------------------------------------------


def refresh_series(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the cleaned series current as observation rows arrive, late rows included.

    State, all partitioned by (deployment, mode, UTC month): the raw rows of
    every batch, the deduplicated rows of each month, each month's first and last
    non-null value of every interpolated source column, and the series.  A
    batch re-deduplicates only the months it touched.  Interpolated values can
    change only between the nearest untouched anchors on either side of the
    touched months, so only the months in that span are recomputed, with the two
    outside anchors of each column added as carry rows.  Returns the series.

    Every file and folder is listed by the driver, so a partition covers a month
    and its rows are brought together before they are written.
    """
    raw_path, rows_path = f"{out}/raw", f"{out}/rows"
    anchors_path, series_path = f"{out}/anchors", f"{out}/series"
    checkpoint_root(spark)
    keys = ["deployment", "mode"]
    month_keys = [*keys, "month"]
    sources = list(INTERPOLATED.values())

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = drop_epoch_zero(batch).withColumn("month", F.trunc("time", "month"))
        if new.isEmpty():
            return
        _overwrite_gathered(new.withColumn("batch_id", F.lit(batch_id)), raw_path, *month_keys, "batch_id")
        touched = new.select(*month_keys).distinct().checkpoint()
        raw = only_keys(s.read.parquet(raw_path), month_keys, touched).drop("batch_id")
        rows = dedup_keep_last(nan_as_null(raw.drop("month")), [*keys, "time"]).withColumn("month", F.trunc("time", "month"))
        _overwrite_gathered(rows, rows_path, *month_keys)
        month_rows = only_keys(s.read.parquet(rows_path), month_keys, touched)
        marks = []
        for c in sources:
            t = F.when(F.col(c).isNotNull(), F.col("time"))
            marks += [F.min(t).alias(f"_ft_{c}"), F.min_by(c, t).alias(f"_fv_{c}"),
                      F.max(t).alias(f"_lt_{c}"), F.max_by(c, t).alias(f"_lv_{c}")]
        _overwrite_gathered(month_rows.groupBy(*month_keys).agg(*marks), anchors_path, *month_keys)

        # span of months whose interpolated values can change, per (deployment, mode)
        span = touched.groupBy(*keys).agg(F.min("month").alias("_t0"), F.max("month").alias("_t1"))
        all_anchors = only_keys(s.read.parquet(anchors_path), keys, touched)
        anchors = all_anchors.join(span, keys)
        bounds = []
        for c in sources:
            bounds.append(F.max(F.when((F.col("month") < F.col("_t0")) & F.col(f"_lt_{c}").isNotNull(), F.col("month"))).alias(f"_lo_{c}"))
            bounds.append(F.min(F.when((F.col("month") > F.col("_t1")) & F.col(f"_ft_{c}").isNotNull(), F.col("month"))).alias(f"_hi_{c}"))
        span = anchors.groupBy(*keys, "_t0", "_t1").agg(*bounds)
        lo = F.least(*[F.coalesce(F.col(f"_lo_{c}"), F.col("_t0")) for c in sources])
        hi = F.greatest(*[F.coalesce(F.col(f"_hi_{c}"), F.col("_t1")) for c in sources])
        span = span.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
        span = span.checkpoint()

        # carry rows: last anchor before the span and first after it, per column
        outside = all_anchors.join(span, keys)
        carry_aggs = []
        for c in sources:
            before = F.when(F.col("month") < F.col("_lo"), F.col(f"_lt_{c}"))
            after = F.when(F.col("month") > F.col("_hi"), F.col(f"_ft_{c}"))
            carry_aggs += [F.max(before).alias(f"_pt_{c}"), F.max_by(F.col(f"_lv_{c}"), before).alias(f"_pv_{c}"),
                           F.min(after).alias(f"_nt_{c}"), F.min_by(F.col(f"_fv_{c}"), after).alias(f"_nv_{c}")]
        carry = outside.groupBy(*keys).agg(*carry_aggs)
        carry_rows = None
        for c in sources:
            for t_col, v_col in ((f"_pt_{c}", f"_pv_{c}"), (f"_nt_{c}", f"_nv_{c}")):
                part = carry.filter(F.col(t_col).isNotNull()).select(
                    *keys, F.col(t_col).alias("time"), F.col(v_col).alias(c), F.lit(True).alias("_carry")
                )
                carry_rows = part if carry_rows is None else carry_rows.unionByName(part, allowMissingColumns=True)

        months = outside.filter((F.col("month") >= F.col("_lo")) & (F.col("month") <= F.col("_hi")))
        rows_in_span = only_keys(s.read.parquet(rows_path), month_keys, months).withColumn("_carry", F.lit(False))
        x = rows_in_span.unionByName(carry_rows, allowMissingColumns=True)
        x = interpolate_time(with_time_bucket(x), INTERPOLATED, keys)
        series = x.filter(~F.col("_carry")).drop("_carry", BUCKET)
        _overwrite_gathered(series, series_path, *month_keys)

    run_stream(spark, source, f"{out}/_checkpoint", handle, max_files_per_trigger)
    x = _read_if_exists(spark, series_path)
    lead = ["deployment", "mode", "time"]
    if x is None:  # no row has had a valid time yet
        rows = spark.read.parquet(source).limit(0)
        rest = [c for c in rows.columns if c not in lead]
        return rows.select(*lead, *rest, *[F.lit(None).cast("double").alias(c) for c in INTERPOLATED])
    x = x.drop("month")
    order = lead + [c for c in spark.read.parquet(raw_path).columns if c not in (*lead, "month", "batch_id")]
    return x.select(*order, *[c for c in x.columns if c not in order])


# --- raw segment arrivals ------------------------------------------------------


def arrived_segments(files: DataFrame) -> DataFrame:
    """What has arrived of each segment, by the path of its flight file: the latest flight and science file, or NULL.

    On a stream this is the state that remembers segments whose partner is missing, for as long as it takes. A cache
    file has a row of its own, with neither.
    """
    part = lambda kind: F.max(F.when(F.col("kind") == kind, F.struct("modification_time", "path", "full_filename", "sensor_list_crc"))).alias(kind)
    return conversion_files(files).groupBy("flight_path").agg(part("flight"), part("science"))


def pair_late(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the segment conversion plan current as raw files arrive.

    Flight files appear at once as flight-only (or failed) plans and are upgraded when their science file or cache file
    arrives; there is no limit on the wait.  A batch reads its own files and their segments' state, and stores the segments that
    it changed. Which cache files exist is looked up when the plan is read, so that a cache file that thousands of segments wait for changes one row.
    """
    changes_path = f"{out}/changes"

    def handle(changed: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), changes_path, "batch_id")

    run_stream(spark, source, f"{out}/_checkpoint", handle, max_files_per_trigger, prepare=arrived_segments)
    changes = _read_if_exists(spark, changes_path)
    if changes is None:
        changes = arrived_segments(spark.read.parquet(source).limit(0)).withColumn("batch_id", F.lit(0).cast("long"))
    latest = changes.groupBy("flight_path").agg(F.max_by(F.struct("flight", "science"), "batch_id").alias("s")).select("flight_path", "s.*")
    segments = latest.filter(F.col("flight").isNotNull()).select(
        "flight_path", F.col("science.path").alias("science_path"), "flight.full_filename", "flight.sensor_list_crc",
        F.col("science.sensor_list_crc").alias("science_crc"),
    )
    return conversion_status(segments, latest.filter(F.col("flight_path").startswith("cache/")).select(F.col("flight_path").alias("path")))


# --- camera images ------------------------------------------------------------


def stream_images(
    spark: SparkSession, source: str, observations: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tag newly listed images with the nearest glider state as they arrive.

    The navigation series is computed once from the observation table and
    written under ``out`` (cutting its lineage); every batch of images is
    matched against that stored table.
    """
    series_path, images_path = f"{out}/series", f"{out}/images"
    if not _exists(spark, series_path):
        obs = preferred_observations(observations)
        interp = {"idepth": "depth", "impitch": "m_pitch", "imroll": "m_roll"}
        clean_navigation(obs, columns=[], interpolate=interp).write.mode("overwrite").parquet(series_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        images = jpg_images(batch).select("deployment", "path", "img_file", "img_dt")
        tagged = tag_images(images, s.read.parquet(series_path)).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(tagged, images_path, "batch_id")

    run_stream(spark, source, f"{out}/_checkpoint", handle, max_files_per_trigger)
    tagged = _read_if_exists(spark, images_path)
    if tagged is None:  # no image has arrived yet
        images = jpg_images(spark.read.parquet(source).limit(0)).select("deployment", "path", "img_file", "img_dt")
        return tag_images(images, spark.read.parquet(series_path))
    return tagged.drop("batch_id")
