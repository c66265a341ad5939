"""Profile and dive queries: numbering, selection, detection, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.operators.clean import clean_series
from glissade.operators.joins import asof_nearest, interval_join
from glissade.operators.profiles import (
    KEYS,
    assign_dive,
    detect_profiles as detect_runs,
    distinct_profiles,
    number_dives as number_profile_dives,
    profile_positions,
)
from glissade.operators.series import BUCKET, with_time_bucket
from glissade.plans.timeseries import CLEANED_SERIES_SQL, INTERPOLATE_POSITION_SQL, cleaned, navigation_series
from glissade.session import checkpoint_root, use_utc
from glissade.sources.tables import read_table


def dives(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return number_profile_dives(read_table(spark, root, "glider_profiles"))


def number_dives(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile with its half-dive number in time order."""
    return dives(spark, root).select(
        "deployment", "mode", "profile_time", "start_time", "end_time", "direction", "dive"
    )


# Distinct profiles with direction, numbered in (start, end, profile time) order.
DIVES_SQL = """
SELECT deployment, mode, profile_time, start_time, end_time, direction, total_seconds,
       (row_number() OVER (PARTITION BY deployment, mode
                           ORDER BY start_time, end_time, profile_time) - 1) / 2.0 + 1.0 AS dive
FROM (SELECT DISTINCT * FROM glider_profiles WHERE direction IS NOT NULL)
"""

NUMBER_DIVES_SQL = f"""
SELECT deployment, mode, profile_time, start_time, end_time, direction, dive FROM ({DIVES_SQL})
"""

# Cleaned rows with the dive of the earliest profile containing them.
SERIES_WITH_DIVE_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT c.*, p.dive, row_number() OVER (PARTITION BY c.deployment, c.mode, c.time ORDER BY p.dive) AS rk
  FROM ({CLEANED_SERIES_SQL}) c JOIN ({DIVES_SQL}) p
    ON c.deployment = p.deployment AND c.mode = p.mode AND c.time BETWEEN p.start_time AND p.end_time
) WHERE rk = 1
"""


def series_with_dive(
    spark: SparkSession, root: str, keep_bucket: bool = False, columns=None, interpolate=None
) -> DataFrame:
    """Cleaned rows that lie in a profile, each with the dive of the earliest such profile.

    ``columns`` and ``interpolate`` narrow what is read and interpolated.
    """
    x = assign_dive(cleaned(spark, root, keep_bucket=True, columns=columns, interpolate=interpolate), dives(spark, root))
    return x if keep_bucket else x.drop(BUCKET)


def select_dive(spark: SparkSession, root: str, n: float = 10.0) -> DataFrame:
    """Observations of dive ``n`` in every deployment and mode.

    The dive's times filter the scan, and each deployment's own times the rows, before anything is cleaned.
    """
    cols = ["depth", "sci_water_temp", "salinity"]
    checkpoint_root(spark)
    numbered = dives(spark, root)
    wanted = numbered.filter(F.col("dive") == F.lit(float(n))).select(*KEYS, "start_time", "end_time").checkpoint()
    first, last = wanted.agg(F.min("start_time"), F.max("end_time")).first()
    obs = read_table(spark, root, "glider_obs").filter(F.col("time").between(F.lit(first), F.lit(last)))
    obs = interval_join(with_time_bucket(obs), wanted, KEYS, how="left_semi").drop(BUCKET)
    x = assign_dive(clean_series(obs, columns=cols, interpolate={}, keep_bucket=True), numbered)
    return x.filter(F.col("dive") == F.lit(float(n))).select(*KEYS, "time", "dive", *cols)


SELECT_DIVE_SQL = f"""
SELECT deployment, mode, time, dive, depth, sci_water_temp, salinity
FROM ({SERIES_WITH_DIVE_SQL}) WHERE dive = 10.0
"""


def long_profiles(spark: SparkSession, root: str, min_seconds: float = 300.0) -> DataFrame:
    """Cleaned rows lying in at least one profile of ``min_seconds`` or more (each row once)."""
    use_utc(spark)
    prof = (
        read_table(spark, root, "glider_profiles")
        .dropDuplicates()
        .filter(F.col("total_seconds") >= min_seconds)
        .select(*KEYS, "start_time", "end_time")
    )
    obs = cleaned(spark, root, keep_bucket=True)
    return interval_join(obs, prof, KEYS, how="left_semi").drop(BUCKET)


LONG_PROFILES_SQL = f"""
SELECT c.* FROM ({CLEANED_SERIES_SQL}) c
WHERE EXISTS (SELECT 1 FROM glider_profiles p
              WHERE p.total_seconds >= 300 AND p.deployment = c.deployment AND p.mode = c.mode
                AND c.time BETWEEN p.start_time AND p.end_time)
"""


def sample_profiles_by_position(spark: SparkSession, root: str, start: int = 203, stop: int = 230) -> DataFrame:
    """Consecutive profiles at positions start <= position < stop of each deployment and mode."""
    use_utc(spark)
    p = profile_positions(distinct_profiles(read_table(spark, root, "glider_profiles")))
    p = p.filter((F.col("_pos") >= start) & (F.col("_pos") < stop))
    return p.select(
        "deployment",
        "mode",
        "profile_time",
        "start_time",
        "end_time",
        "total_seconds",
        "direction",
        F.col("_pos").cast("int").alias("position"),
    )


SAMPLE_PROFILES_BY_POSITION_SQL = """
SELECT * FROM (
  SELECT deployment, mode, profile_time, start_time, end_time, total_seconds, direction,
         CAST(row_number() OVER (PARTITION BY deployment, mode
                                 ORDER BY start_time, end_time, profile_time) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT * FROM glider_profiles WHERE direction IS NOT NULL))
WHERE position >= 203 AND position < 230
"""


def detect_profiles(
    spark: SparkSession, root: str, min_depth_span: float = 10.0, min_seconds: float = 60.0
) -> DataFrame:
    """Descents and ascents found in each cleaned depth series."""
    runs = detect_runs(cleaned(spark, root, columns=["depth"], interpolate={}), KEYS, min_depth_span, min_seconds)
    return runs.drop("_mean_us", "_mean_floor_us")


_STEPS_SQL = f"""
WITH s AS (
  SELECT deployment, mode, time, depth,
         sign(depth - lag(depth) OVER (PARTITION BY deployment, mode ORDER BY time)) AS sgn,
         lag(depth) OVER (PARTITION BY deployment, mode ORDER BY time) IS NULL AS is_first
  FROM ({CLEANED_SERIES_SQL}) WHERE depth IS NOT NULL
), f AS (
  SELECT *, coalesce(
      last_value(CASE WHEN sgn <> 0 THEN sgn END IGNORE NULLS) OVER
        (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(CASE WHEN sgn <> 0 THEN sgn END IGNORE NULLS) OVER
        (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS dir
  FROM s
), b AS (
  SELECT *, CASE WHEN is_first OR dir IS DISTINCT FROM lag(dir) OVER
              (PARTITION BY deployment, mode ORDER BY time) THEN 1 ELSE 0 END AS boundary
  FROM f
), r AS (
  SELECT *, sum(boundary) OVER (PARTITION BY deployment, mode ORDER BY time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM b
)
SELECT deployment, mode, run, min(time) AS start_time, max(time) AS end_time, max(dir) AS dir,
       count(*) AS n_samples, min(depth) AS depth_min, max(depth) AS depth_max,
       sum(epoch_us(time)::HUGEINT)::DOUBLE / count(*) AS mean_us,
       CAST(sum(epoch_us(time)::HUGEINT) // count(*) AS BIGINT) AS mean_floor_us
FROM r GROUP BY deployment, mode, run
HAVING max(depth) - min(depth) >= 10 AND (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 >= 60
"""

DETECT_PROFILES_SQL = f"""
SELECT deployment, mode, start_time, end_time,
       CASE WHEN dir > 0 THEN 'd' WHEN dir < 0 THEN 'u' END AS direction,
       n_samples, depth_min, depth_max
FROM ({_STEPS_SQL})
"""


def summarize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per detected profile: times, duration, direction, mean-time id and mid-point position.

    The mid-point position is an as-of lookup of the profile time in the
    navigation series (ties to the earlier row).
    """
    runs = detect_runs(cleaned(spark, root, columns=["depth"], interpolate={}), KEYS)
    runs = runs.select(
        *KEYS,
        "start_time",
        "end_time",
        "direction",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / 1e6).alias("total_seconds"),
        (F.col("_mean_us") / 1e6).alias("profile_id"),
        F.timestamp_micros(F.col("_mean_floor_us")).alias("profile_time"),
    )
    nav = navigation_series(spark, root, columns=[], interpolate={})
    m = asof_nearest(
        runs, nav, KEYS, "profile_time", "time", ["ilatitude", "ilongitude"], ties="earlier", prefix="_n_"
    )
    return m.select(
        *KEYS,
        "start_time",
        "end_time",
        "direction",
        "total_seconds",
        "profile_id",
        "profile_time",
        F.col("_n_ilatitude").alias("lat"),
        F.col("_n_ilongitude").alias("lon"),
    )


DIVE_SUMMARY_SQL = f"""
SELECT deployment, mode, dive, min(time) AS start_time, max(time) AS end_time, count(*) AS n_obs,
       max(depth) AS max_depth, avg(sci_water_temp) AS mean_temp, avg(salinity) AS mean_salinity
FROM ({SERIES_WITH_DIVE_SQL}) GROUP BY deployment, mode, dive
"""


def dive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dive: time span, sample count, maximum depth, mean temperature and salinity."""
    x = series_with_dive(spark, root, columns=["depth", "sci_water_temp", "salinity"], interpolate={})
    return x.groupBy(*KEYS, "dive").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("n_obs"),
        F.max("depth").alias("max_depth"),
        F.avg("sci_water_temp").alias("mean_temp"),
        F.avg("salinity").alias("mean_salinity"),
    )


# Detected profiles with mean-time id and the interpolated position of the
# cleaned row nearest the mean time (ties to the earlier row).
SUMMARIZE_PROFILES_SQL = f"""
WITH r AS ({_STEPS_SQL}),
p AS (SELECT deployment, mode, start_time, end_time,
             CASE WHEN dir > 0 THEN 'd' WHEN dir < 0 THEN 'u' END AS direction,
             (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
             mean_us / 1e6 AS profile_id, make_timestamp(mean_floor_us)::TIMESTAMPTZ AS profile_time
      FROM r),
nav AS ({INTERPOLATE_POSITION_SQL}),
a AS (SELECT p.*, n.time AS pt, n.ilatitude AS plat, n.ilongitude AS plon
      FROM p ASOF LEFT JOIN nav n ON p.deployment = n.deployment AND p.mode = n.mode AND p.profile_time >= n.time),
b AS (SELECT a.*, n.time AS nt, n.ilatitude AS nlat, n.ilongitude AS nlon
      FROM a ASOF LEFT JOIN nav n ON a.deployment = n.deployment AND a.mode = n.mode AND a.profile_time <= n.time)
SELECT deployment, mode, start_time, end_time, direction, total_seconds, profile_id, profile_time,
  CASE WHEN nt IS NULL OR (pt IS NOT NULL AND epoch_us(profile_time) - epoch_us(pt) <= epoch_us(nt) - epoch_us(profile_time))
       THEN plat ELSE nlat END AS lat,
  CASE WHEN nt IS NULL OR (pt IS NOT NULL AND epoch_us(profile_time) - epoch_us(pt) <= epoch_us(nt) - epoch_us(profile_time))
       THEN plon ELSE nlon END AS lon
FROM b
"""
