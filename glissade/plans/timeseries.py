"""Cleaned time series and the queries that read it directly.

``prepare_timeseries`` is the entry to most jobs: it turns the loader's
observation table into one cleaned, deduplicated and interpolated series per
deployment and mode.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.columns import SENSORS, decimal_degrees
from glissade.operators.clean import (
    INTERPOLATED,
    SERIES_KEYS,
    clean_series,
    dedup_keep_last,
    drop_epoch_zero,
    nan_as_null,
)
from glissade.operators.series import DEFAULT_BUCKET_SECONDS
from glissade.session import checkpoint_root, use_utc
from glissade.sources.tables import read_if_exists, read_table

_NAN_FREE = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SENSORS)

_INTERP = ",\n    ".join(
    f"""CASE WHEN {src} IS NOT NULL THEN {src}
         WHEN p_{out}_t IS NOT NULL AND n_{out}_t IS NOT NULL
         THEN p_{out}_x + (n_{out}_x - p_{out}_x) * (t - p_{out}_t)::DOUBLE / (n_{out}_t - p_{out}_t)::DOUBLE
    END AS {out}"""
    for out, src in INTERPOLATED.items()
)

_NEIGHBOURS = ",\n    ".join(
    f"""last_value(CASE WHEN {src} IS NOT NULL THEN t END IGNORE NULLS) OVER wp AS p_{out}_t,
    last_value({src} IGNORE NULLS) OVER wp AS p_{out}_x,
    first_value(CASE WHEN {src} IS NOT NULL THEN t END IGNORE NULLS) OVER wn AS n_{out}_t,
    first_value({src} IGNORE NULLS) OVER wn AS n_{out}_x"""
    for out, src in INTERPOLATED.items()
)

# Cleaned series in plain SQL over the observation table: NaN to NULL, drop NULL
# and epoch-zero times, keep the last row per time in source order, interpolate.
CLEANED_SERIES_SQL = f"""
WITH o AS (
  SELECT deployment, mode, time, segment, source_file, line_no,
    {_NAN_FREE}
  FROM glider_obs
  WHERE time IS NOT NULL AND epoch_us(time) <> 0
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deployment, mode, time
                                 ORDER BY source_file DESC, line_no DESC) AS rn
    FROM o) WHERE rn = 1
), n AS (
  SELECT *,
    {_NEIGHBOURS}
  FROM (SELECT *, epoch_us(time) AS t FROM d)
  WINDOW wp AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT deployment, mode, time, segment, source_file, line_no,
    {", ".join(SENSORS)},
    {_INTERP}
FROM n
"""

PREPARE_TIMESERIES_SQL = CLEANED_SERIES_SQL


def cleaned(
    spark: SparkSession,
    root: str,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    keep_bucket: bool = False,
    columns=None,
    interpolate: dict[str, str] | None = None,
) -> DataFrame:
    """The cleaned series of every deployment and mode (see ``clean_series``).

    ``columns`` limits the sensors read; ``interpolate`` limits the
    interpolated columns (an empty mapping skips the ordered pass).
    """
    use_utc(spark)
    return clean_series(
        read_table(spark, root, "glider_obs"),
        bucket_seconds=bucket_seconds,
        keep_bucket=keep_bucket,
        columns=columns,
        interpolate=interpolate,
    )


def prepare_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated, interpolated series: all input columns plus idepth, imdepth, impitch, imroll."""
    return cleaned(spark, root)


CLEANING_REPORT_SQL = """
WITH g AS (
  SELECT deployment, mode,
         count(*) AS rows_in,
         count(*) FILTER (WHERE time IS NULL) AS null_time,
         count(*) FILTER (WHERE time IS NOT NULL AND epoch_us(time) = 0) AS epoch_zero,
         count(*) FILTER (WHERE time IS NOT NULL AND epoch_us(time) <> 0) AS remaining,
         count(DISTINCT CASE WHEN epoch_us(time) <> 0 THEN time END) AS rows_out
  FROM glider_obs GROUP BY deployment, mode
)
SELECT deployment, mode, rows_in, null_time, epoch_zero,
       remaining - rows_out AS duplicates_removed, rows_out
FROM g
"""


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, NULL and epoch-zero times removed, duplicate times removed and rows kept per group."""
    use_utc(spark)
    return cleaning_counts(read_table(spark, root, "glider_obs"))


def cleaning_counts(obs: DataFrame) -> DataFrame:
    """Cleaning counts of loaded observations per (deployment, mode).

    Two-level aggregation: distinct times are counted by first grouping on
    (deployment, mode, time), which combines map-side, then summing per group.
    """
    obs = obs.select("deployment", "mode", "time")
    valid = F.col("time").isNotNull() & (F.unix_micros("time") != 0)
    per_time = (
        obs.withColumn("_valid", valid)
        .withColumn("_tk", F.when(F.col("_valid"), F.col("time")))
        .groupBy("deployment", "mode", "_tk")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("time").isNull(), 1).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.col("time").isNotNull() & ~F.col("_valid"), 1).otherwise(0)).alias("n_zero"),
        )
    )
    g = per_time.groupBy("deployment", "mode").agg(
        F.sum("n").alias("rows_in"),
        F.sum("n_null").alias("null_time"),
        F.sum("n_zero").alias("epoch_zero"),
        F.sum(F.when(F.col("_tk").isNotNull(), F.col("n")).otherwise(0)).alias("_remaining"),
        F.count("_tk").alias("rows_out"),
    )
    return g.select(
        "deployment",
        "mode",
        F.col("rows_in").cast("long"),
        F.col("null_time").cast("long"),
        F.col("epoch_zero").cast("long"),
        (F.col("_remaining") - F.col("rows_out")).cast("long").alias("duplicates_removed"),
        F.col("rows_out").cast("long"),
    )


def parse_bound(value: str, is_end: bool):
    """A range bound given as 'yyyy-MM-dd' or a timestamp; a date end covers its whole day."""
    v = value.strip()
    if len(v) == 10:
        d = F.to_timestamp(F.lit(v), "yyyy-MM-dd")
        return (d + F.expr("INTERVAL 1 DAY")) if is_end else d, True
    return F.to_timestamp(F.lit(v)), False


def slice_time_rows(df: DataFrame, start: str, end: str, time_col: str = "time") -> DataFrame:
    """Rows with start <= time and time <= end, or time < end + 1 day when end is a date."""
    lo, _ = parse_bound(start, False)
    hi, end_is_date = parse_bound(end, True)
    t = F.col(time_col)
    upper = (t < hi) if end_is_date else (t <= hi)
    return df.filter((t >= lo) & upper)


def anchored_range(obs: DataFrame, start: str, end: str, margin_days: int = 1) -> DataFrame:
    """The observations of a time range, with as many before and after it as interpolation inside the range needs.

    An interpolated value rests on the nearest rows with a value, which may lie outside the range.  Each side is extended, at
    first by ``margin_days`` and then twice as far each time, until every series with rows in
    the range has such a row there for every column, or has none further out.  Only these
    times are read, but for one pass that finds the first and last value of each column.
    """
    (lo, _), (hi, _) = parse_bound(start, False), parse_bound(end, True)
    first, last = obs.sparkSession.range(1).select(lo, hi).first()
    if first is None or last is None:
        return obs.limit(0)
    checkpoint_root(obs.sparkSession)
    sources = list(INTERPOLATED.values())
    narrow = drop_epoch_zero(nan_as_null(obs.select(*SERIES_KEYS, "time", "source_file", "line_no", *sources)))
    known = [F.when(F.col(c).isNotNull(), F.col("time")) for c in sources]
    spans = narrow.groupBy(*SERIES_KEYS).agg(
        F.max(F.col("time").between(F.lit(first), F.lit(last))).alias("inside"),
        *[f(t).alias(f"{side}_{c}") for c, t in zip(sources, known) for f, side in ((F.min, "from"), (F.max, "to"))],
    ).filter("inside").checkpoint()

    def bound(edge: datetime, step: int) -> datetime:
        """How far out the rows must go on one side."""
        side, days = ("from" if step < 0 else "to"), margin_days
        while True:
            out = edge + timedelta(days=step * days)
            near = sorted((edge, out))
            rows = dedup_keep_last(narrow.filter(F.col("time").between(*map(F.lit, near)) & (F.col("time") != F.lit(edge))), [*SERIES_KEYS, "time"])
            found = rows.groupBy(*SERIES_KEYS).agg(*[F.count(c).alias(f"n_{c}") for c in sources])
            beyond = lambda c: F.col(f"{side}_{c}") < F.lit(out) if step < 0 else F.col(f"{side}_{c}") > F.lit(out)
            wanting = [beyond(c) & (F.coalesce(f"n_{c}", F.lit(0)) == 0) for c in sources]
            if spans.join(found, list(SERIES_KEYS), "left").filter(reduce(Column.__or__, wanting)).isEmpty():
                return out
            days *= 2

    return obs.filter(F.col("time").between(F.lit(bound(first, -1)), F.lit(bound(last, 1))))


def slice_time(spark: SparkSession, root: str, start: str = "2023-12-01", end: str = "2023-12-03") -> DataFrame:
    """Cleaned rows inside an inclusive time range (a date end covers that whole day).

    Only the range and the neighbours that its interpolated values rest on are cleaned.
    """
    use_utc(spark)
    return slice_time_rows(clean_series(anchored_range(read_table(spark, root, "glider_obs"), start, end)), start, end)


SLICE_TIME_SQL = f"""
SELECT * FROM ({CLEANED_SERIES_SQL})
WHERE time >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AND time < TIMESTAMPTZ '2023-12-04 00:00:00+00'
"""


COVERAGE_ATTRIBUTES_SQL = f"""
SELECT deployment, mode, min(time) AS time_coverage_start, max(time) AS time_coverage_end,
       min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max,
       min(depth) AS depth_min, max(depth) AS depth_max, count(*) AS n_obs
FROM ({CLEANED_SERIES_SQL}) GROUP BY deployment, mode
"""


def coverage_extent(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Time, position and depth extent per dataset (partial aggregation, one shuffle of tiny rows)."""
    return df.groupBy(*keys).agg(
        F.min("time").alias("time_coverage_start"),
        F.max("time").alias("time_coverage_end"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.min("depth").alias("depth_min"),
        F.max("depth").alias("depth_max"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with all sensors, without the interpolated columns (no ordered pass needed)."""
    return cleaned(spark, root, columns=SENSORS, interpolate={})


def coverage_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Extent of each published dataset, for its global attributes.

    The extent needs the deduplicated rows but not the interpolated columns, so
    it skips the ordered pass.
    """
    return coverage_extent(cleaned(spark, root, columns=["latitude", "longitude", "depth"], interpolate={}))


def clean_navigation(
    obs: DataFrame, keep_bucket: bool = False, columns=None, interpolate: dict[str, str] | None = None
) -> DataFrame:
    """Cleaned series of ``obs`` with decoded GPS fixes and interpolated positions (one carry pass).

    Adds lat_dec and lon_dec (decoded fixes, NULL for impossible values) and
    ilatitude and ilongitude (interpolated in time) next to the interpolated
    depth and attitude.
    """
    derived = {"lat_dec": decimal_degrees("m_gps_lat", 90.0), "lon_dec": decimal_degrees("m_gps_lon", 180.0)}
    interp = {**(INTERPOLATED if interpolate is None else interpolate), "ilatitude": "lat_dec", "ilongitude": "lon_dec"}
    if columns is not None:
        columns = [*columns, "m_gps_lat", "m_gps_lon"]
    return clean_series(obs, interpolate=interp, keep_bucket=keep_bucket, derived=derived, columns=columns)


def navigation_series(
    spark: SparkSession,
    root: str,
    keep_bucket: bool = False,
    obs: DataFrame | None = None,
    columns=None,
    interpolate: dict[str, str] | None = None,
) -> DataFrame:
    """Cleaned series with decoded GPS fixes and interpolated positions (one carry pass).

    Adds lat_dec and lon_dec (decoded fixes) and ilatitude and ilongitude
    (interpolated in time) next to the interpolated depth and attitude.
    ``obs`` replaces the observation table (for example a subset of modes);
    ``columns`` and ``interpolate`` narrow the sensors read and interpolated.
    """
    use_utc(spark)
    obs = read_table(spark, root, "glider_obs") if obs is None else obs
    return clean_navigation(obs, keep_bucket, columns, interpolate)


def interpolate_position(spark: SparkSession, root: str) -> DataFrame:
    """Decoded GPS fixes and their time interpolation along each cleaned series."""
    return navigation_series(spark, root, columns=[], interpolate={}).select(
        "deployment", "mode", "time", "lat_dec", "lon_dec", "ilatitude", "ilongitude"
    )


INTERPOLATE_POSITION_SQL = f"""
WITH c AS (
  SELECT deployment, mode, time, epoch_us(time) AS t,
    CASE WHEN abs(sign(m_gps_lat) * (floor(abs(m_gps_lat) / 100) + (abs(m_gps_lat) % 100) / 60)) <= 90
         THEN sign(m_gps_lat) * (floor(abs(m_gps_lat) / 100) + (abs(m_gps_lat) % 100) / 60) END AS lat_dec,
    CASE WHEN abs(sign(m_gps_lon) * (floor(abs(m_gps_lon) / 100) + (abs(m_gps_lon) % 100) / 60)) <= 180
         THEN sign(m_gps_lon) * (floor(abs(m_gps_lon) / 100) + (abs(m_gps_lon) % 100) / 60) END AS lon_dec
  FROM ({CLEANED_SERIES_SQL})
), n AS (
  SELECT *,
    last_value(CASE WHEN lat_dec IS NOT NULL THEN t END IGNORE NULLS) OVER wp AS a_t0,
    last_value(lat_dec IGNORE NULLS) OVER wp AS a_x0,
    first_value(CASE WHEN lat_dec IS NOT NULL THEN t END IGNORE NULLS) OVER wn AS a_t1,
    first_value(lat_dec IGNORE NULLS) OVER wn AS a_x1,
    last_value(CASE WHEN lon_dec IS NOT NULL THEN t END IGNORE NULLS) OVER wp AS o_t0,
    last_value(lon_dec IGNORE NULLS) OVER wp AS o_x0,
    first_value(CASE WHEN lon_dec IS NOT NULL THEN t END IGNORE NULLS) OVER wn AS o_t1,
    first_value(lon_dec IGNORE NULLS) OVER wn AS o_x1
  FROM c
  WINDOW wp AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT deployment, mode, time, lat_dec, lon_dec,
  CASE WHEN lat_dec IS NOT NULL THEN lat_dec
       WHEN a_t0 IS NOT NULL AND a_t1 IS NOT NULL
       THEN a_x0 + (a_x1 - a_x0) * (t - a_t0)::DOUBLE / (a_t1 - a_t0)::DOUBLE END AS ilatitude,
  CASE WHEN lon_dec IS NOT NULL THEN lon_dec
       WHEN o_t0 IS NOT NULL AND o_t1 IS NOT NULL
       THEN o_x0 + (o_x1 - o_x0) * (t - o_t0)::DOUBLE / (o_t1 - o_t0)::DOUBLE END AS ilongitude
FROM n
"""


# Navigation columns that image tagging and echosounder files need, and where each comes from.
NAVIGATION = {"ilatitude": "lat_dec", "ilongitude": "lon_dec", "idepth": "depth", "impitch": "m_pitch", "imroll": "m_roll"}


def missing_navigation(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment and mode, the navigation variables that have no value on any cleaned row.

    An interpolated column has values exactly where its source has at least one, so
    counting the sources answers without the ordered pass.
    """
    rows = cleaned(spark, root, columns=["m_gps_lat", "m_gps_lon", "depth", "m_pitch", "m_roll"], interpolate={})
    rows = rows.withColumns({"lat_dec": decimal_degrees("m_gps_lat", 90.0), "lon_dec": decimal_degrees("m_gps_lon", 180.0)})
    found = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_obs"), *[F.count(source).alias(name) for name, source in NAVIGATION.items()]
    )
    groups = read_table(spark, root, "glider_obs").select(*SERIES_KEYS).distinct()
    g = groups.join(found, list(SERIES_KEYS), "left").na.fill(0)
    missing = F.array_compact(F.array(*[F.when(F.col(name) == 0, F.lit(name)) for name in NAVIGATION]))
    return g.select(*SERIES_KEYS, "n_obs", missing.alias("missing"), (F.size(missing) == 0).alias("ready"))


MISSING_NAVIGATION_SQL = f"""
WITH c AS (SELECT deployment, mode, count(*) AS n_obs, count(idepth) AS d, count(impitch) AS p, count(imroll) AS r
           FROM ({CLEANED_SERIES_SQL}) GROUP BY ALL),
g AS (SELECT deployment, mode, count(ilatitude) AS la, count(ilongitude) AS lo FROM ({INTERPOLATE_POSITION_SQL}) GROUP BY ALL),
m AS (SELECT k.deployment, k.mode, coalesce(n_obs, 0) AS n_obs,
             list_filter([CASE WHEN coalesce(la, 0) = 0 THEN 'ilatitude' END, CASE WHEN coalesce(lo, 0) = 0 THEN 'ilongitude' END,
                          CASE WHEN coalesce(d, 0) = 0 THEN 'idepth' END, CASE WHEN coalesce(p, 0) = 0 THEN 'impitch' END,
                          CASE WHEN coalesce(r, 0) = 0 THEN 'imroll' END], lambda x: x IS NOT NULL) AS missing
      FROM (SELECT DISTINCT deployment, mode FROM glider_obs) k LEFT JOIN c USING (deployment, mode) LEFT JOIN g USING (deployment, mode))
SELECT *, len(missing) = 0 AS ready FROM m
"""


def raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """The loader's observations with NaN as NULL, before any row is removed."""
    return nan_as_null(read_table(spark, root, "glider_obs"))


def write_raw_checkpoint(obs: DataFrame, profiles: DataFrame, out: str, clobber: bool = False) -> None:
    """Store the loaded observations and profiles per (deployment, mode), before any cleaning.

    One decision covers both tables: a (deployment, mode) already present in
    the stored observations is kept as it is unless ``clobber`` is set; new
    ones are added.  Only the partitions written are replaced.  Observations are written
    last, so a run that ends early stores both again.
    """
    spark = obs.sparkSession
    keys = list(SERIES_KEYS)
    if not clobber:
        existing = read_if_exists(spark, f"{out}/observations")
        if existing is not None:
            done = existing.select(*keys).distinct()
            obs = obs.join(done, keys, "left_anti")
            profiles = profiles.join(done, keys, "left_anti")
    for df, name in ((profiles, "profiles"), (obs, "observations")):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{out}/{name}")


def run_prepare_timeseries(spark: SparkSession, root: str, out: str, clobber: bool = False) -> DataFrame:
    """Checkpoint the raw tables, clean from the checkpoint and write the cleaned series.

    A rerun reads the stored raw checkpoint instead of the sources (unless
    ``clobber``) and replaces the cleaned series of every (deployment, mode).
    Returns the cleaning counts of the checkpointed observations.
    """
    use_utc(spark)
    write_raw_checkpoint(read_table(spark, root, "glider_obs"), read_table(spark, root, "glider_profiles"), out, clobber)
    raw = spark.read.parquet(f"{out}/observations")
    lead = ["deployment", "mode", "time"]
    raw = raw.select(*lead, *[c for c in raw.columns if c not in lead])
    series = clean_series(raw).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    series.partitionBy(*SERIES_KEYS).parquet(f"{out}/series")
    return cleaning_counts(raw)


def scan_checkpoint(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The stored raw observations and profiles of ``write_raw_checkpoint``."""
    return spark.read.parquet(f"{out}/observations"), spark.read.parquet(f"{out}/profiles")
