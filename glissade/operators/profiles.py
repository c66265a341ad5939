"""Profiles and dives: numbering, assignment of observations, detection from depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glissade.operators.joins import earliest_match, interval_join
from glissade.operators.series import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    Anchor,
    nearest_anchors,
    with_positions,
    with_time_bucket,
)

KEYS = ("deployment", "mode")


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows with exact repeats counted once and rows without direction dropped."""
    return profiles.filter(F.col("direction").isNotNull()).dropDuplicates()


def profile_positions(
    profiles: DataFrame, keys: Sequence[str] = KEYS, bucket_seconds: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Position from 0 of each profile in (start_time, end_time, profile_time) order within keys.

    The remaining columns break any further tie, so positions are the same
    whenever a task is recomputed.
    """
    p = with_time_bucket(profiles, "start_time", bucket_seconds)
    order = ["start_time", "end_time", "profile_time"]
    rest = [c for c in profiles.columns if c not in (*keys, *order)]
    p = with_positions(p, keys, [F.col(c) for c in (*order, *rest)])
    return p.drop(BUCKET, "_count")


def number_dives(profiles: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Half-dive numbers 1.0, 1.5, 2.0, ... for the k-th profile in time order (dive = k/2 + 0.5)."""
    p = profile_positions(distinct_profiles(profiles), keys)
    return p.withColumn("dive", F.col("_pos").cast("double") / 2.0 + 1.0).drop("_pos")


def assign_dive(obs: DataFrame, dives: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Give each observation the dive of the earliest profile containing its time; drop the rest.

    ``obs`` must carry the time bucket.  The matching profile is found by an
    equi-join on (keys, bucket) plus the range test; the earliest of several is
    chosen by a window on the row key that reuses the join's partitioning.
    """
    d = dives.select(*keys, "start_time", "end_time", "dive")
    j = interval_join(obs, d, keys)
    j = earliest_match(j, [*keys, BUCKET, "time"], "dive")
    return j.drop("start_time", "end_time")


def detect_profiles(
    series: DataFrame,
    keys: Sequence[str] = KEYS,
    min_depth_span: float = 10.0,
    min_seconds: float = 60.0,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    with_samples: bool = False,
) -> DataFrame:
    """Split each depth series into descents ('d') and ascents ('u').

    Each sample after the first takes the sign of its depth step; a flat step
    keeps the previous sign, and the first sample takes the first non-zero
    sign.  Maximal runs of one sign are profiles; runs spanning less than
    ``min_depth_span`` metres or ``min_seconds`` seconds are dropped without
    merging neighbours.  Three carry passes over (key, time bucket) replace a
    window over each whole deployment.  With ``with_samples`` the samples are
    returned with their run start instead of the run table.
    """
    keys = list(keys)
    s = series.filter(F.col("depth").isNotNull()).select(*keys, "time", "depth")
    s = with_time_bucket(s, "time", bucket_seconds)
    # 1. step sign against the previous sample
    s = nearest_anchors(s, keys, {"d": Anchor(F.lit(True), {"v": F.col("depth")})}, strict=True)
    s = s.withColumn("_sgn", F.signum(F.col("depth") - F.col("d_prev")["v"])).drop("d_prev", "d_next")
    # 2. fill flat steps from the previous non-zero sign (leading ones from the next)
    nz = Anchor(F.col("_sgn").isNotNull() & (F.col("_sgn") != 0), {"s": F.col("_sgn")})
    s = nearest_anchors(s, keys, {"nz": nz}, strict=True)
    own = F.when(F.col("_sgn") != 0, F.col("_sgn"))
    s = s.withColumn("_dir", F.coalesce(own, F.col("nz_prev")["s"], F.col("nz_next")["s"]))
    first = F.col("_sgn").isNull()
    turn = own.isNotNull() & F.col("nz_prev").isNotNull() & (own != F.col("nz_prev")["s"])
    s = s.withColumn("_start", first | turn).drop("nz_prev", "nz_next")
    # 3. each sample's run starts at the latest boundary at or before it
    s = nearest_anchors(s, keys, {"run": Anchor(F.col("_start"), {"t0": F.col("time")})})
    s = s.withColumn("run_start", F.col("run_prev")["t0"]).drop("run_prev", "run_next", "_sgn", "_start")
    if with_samples:
        return s
    # offsets from the run start keep the mean time exact (integer sum, no rounding)
    s = s.withColumn("_off", F.unix_micros("time") - F.unix_micros("run_start"))
    runs = s.groupBy(*keys, "run_start").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.max("_dir").alias("_dir"),
        F.count(F.lit(1)).alias("n_samples"),
        F.min("depth").alias("depth_min"),
        F.max("depth").alias("depth_max"),
        F.sum("_off").alias("_off_sum"),
    )
    start_us = F.unix_micros("run_start")
    runs = runs.withColumn("_mean_floor_us", start_us + F.expr("_off_sum div n_samples"))
    runs = runs.withColumn("_mean_us", start_us + F.col("_off_sum") / F.col("n_samples"))
    dur = (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / 1e6
    runs = runs.filter(
        ((F.col("depth_max") - F.col("depth_min")) >= min_depth_span) & (dur >= min_seconds)
    )
    return runs.select(
        *keys,
        "start_time",
        "end_time",
        F.when(F.col("_dir") > 0, "d").when(F.col("_dir") < 0, "u").alias("direction"),
        F.col("n_samples").cast("long"),
        "depth_min",
        "depth_max",
        "_mean_us",
        "_mean_floor_us",
    )
