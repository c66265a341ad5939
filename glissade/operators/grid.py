"""Gridding of profiles into dive-by-depth sections, and sampling histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("deployment", "mode")

# Default section bins: (top, bottom, step) in metres.
DEFAULT_SEGMENTS = ((0.0, 100.0, 0.5), (100.0, 400.0, 1.0), (400.0, 1000.0, 2.0))


def bin_lower_edge(depth: Column, segments: Sequence[tuple[float, float, float]]) -> tuple[Column, Column]:
    """Half-open bin [lo, hi) of each depth for piecewise regular edges; NULL outside all bins."""
    lo = hi = None
    for top, bottom, step in segments:
        n = F.floor((depth - F.lit(top)) / F.lit(step))
        seg_lo = F.lit(top) + n * F.lit(step)
        seg_hi = F.least(seg_lo + F.lit(step), F.lit(bottom))
        cond = (depth >= top) & (depth < bottom)
        lo = F.when(cond, seg_lo) if lo is None else lo.when(cond, seg_lo)
        hi = F.when(cond, seg_hi) if hi is None else hi.when(cond, seg_hi)
    return lo, hi


def grid_section(
    df: DataFrame,
    x: str,
    segments: Sequence[tuple[float, float, float]] = DEFAULT_SEGMENTS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Mean and count per occupied (dive, depth bin); the bin is labelled by its centre."""
    rows = df.filter(F.col("depth").isNotNull() & F.col(x).isNotNull())
    lo, hi = bin_lower_edge(F.col("depth"), segments)
    rows = rows.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo").isNotNull())
    return rows.groupBy(*keys, "dive", ((F.col("_lo") + F.col("_hi")) / 2.0).alias("depth_bin")).agg(
        F.avg(x).alias("value"), F.count(F.lit(1)).alias("n")
    )


def vertical_spacing(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """|depth - previous depth| within each dive in time order (NULL on a dive's first row).

    A dive spans one descent or ascent, so the window per dive stays small.
    """
    w = Window.partitionBy(*keys, "dive").orderBy("time")
    return df.withColumn("spacing", F.abs(F.col("depth") - F.lag("depth").over(w)))


def grid_section_auto(df: DataFrame, x: str, band: float = 50.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Grid with a bin size per depth band from the mean sample spacing, rounded up to 0.5 m."""
    keys = list(keys)
    rows = df.filter(F.col("depth").isNotNull() & F.col(x).isNotNull())
    rows = vertical_spacing(rows, keys).withColumn("_band", F.floor(F.col("depth") / band))
    sizes = rows.groupBy(*keys, "_band").agg(F.avg("spacing").alias("_ms"))
    sizes = sizes.select(
        *keys,
        "_band",
        F.coalesce(F.greatest(F.lit(0.5), F.ceil(F.col("_ms") / 0.5) * 0.5), F.lit(0.5)).cast("double").alias("band_size"),
    )
    j = rows.join(sizes, [*keys, "_band"], "left")
    top = F.col("_band") * band
    lo = top + F.floor((F.col("depth") - top) / F.col("band_size")) * F.col("band_size")
    hi = F.least(lo + F.col("band_size"), top + band)
    return j.groupBy(*keys, "dive", ((lo + hi) / 2.0).alias("depth_bin"), "band_size").agg(
        F.avg(x).alias("value"), F.count(F.lit(1)).alias("n")
    ).select(*keys, "dive", "depth_bin", "band_size", "value", "n")


def sampling_histogram(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Counts by 10 m depth bin and 0.25 m vertical-spacing bin."""
    rows = vertical_spacing(df.filter(F.col("depth").isNotNull()), keys).filter(F.col("spacing").isNotNull())
    return rows.groupBy(
        *keys,
        (F.floor(F.col("depth") / 10.0) * 10.0).cast("double").alias("depth_bin"),
        (F.floor(F.col("spacing") / 0.25) * 0.25).cast("double").alias("spacing_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))
