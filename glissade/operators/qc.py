"""Quality control: outlier bounds, rolling filters, despiking, smoothing and dive tests.

Group statistics (quartiles, means, deviations) are computed by aggregation
with map-side partial results and joined back on the group key.  The joined
side has one row per group; adaptive execution broadcasts it once its measured
size is below the broadcast threshold and otherwise splits skewed groups of
the large side.  Row-order filters use the chunked position frames of
``glissade.operators.series``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.operators.joins import join_small
from glissade.operators.series import DEFAULT_CHUNK_ROWS, ordered_samples
from glissade.operators.stats import exact_quantiles
from glissade.session import checkpoint_root

KEYS = ("deployment", "mode")

# Relative tolerance of threshold comparisons that can tie exactly.
TIE_TOLERANCE = 1e-9


def iqr_bounds(df: DataFrame, x: str, k: float, keys: Sequence[str] = KEYS, approx: bool = False) -> DataFrame:
    """Per group: lower = Q1 - k·IQR, upper = Q3 + k·IQR over non-null ``x``.

    Exact quartiles interpolate linearly between order statistics and are
    found by sketch-and-refine (``exact_quantiles``); ``approx`` stops at the
    mergeable sketch (rank error below 1/10000).
    """
    if approx:
        q = F.percentile_approx(F.col(x), [0.25, 0.75], 10000)
        s = df.filter(F.col(x).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    else:
        s = exact_quantiles(df, keys, x, [0.25, 0.75])
    q1, q3 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    return s.select(*keys, (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))


def std_bounds(df: DataFrame, x: str, k: float, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per group: mean ± k · population standard deviation of non-null ``x``."""
    s = df.filter(F.col(x).isNotNull()).groupBy(*keys).agg(
        F.avg(x).alias("_m"), F.stddev_pop(x).alias("_s")
    )
    return s.select(*keys, (F.col("_m") - k * F.col("_s")).alias("lower"), (F.col("_m") + k * F.col("_s")).alias("upper"))


def within(x: Column, lower: Column, upper: Column) -> Column:
    """``x`` when lower <= x <= upper (values on a bound are kept), else NULL."""
    return F.when((x >= lower) & (x <= upper), x)


def apply_bounds(df: DataFrame, bounds: DataFrame, x: str, out: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Null ``x`` outside its group's [lower, upper] into column ``out``."""
    j = join_small(df, bounds, list(keys), "left")
    return j.withColumn(out, within(F.col(x), F.col("lower"), F.col("upper")))


@lru_cache(maxsize=64)
def savgol_weights(window: int, order: int) -> tuple[float, ...]:
    """Savitzky-Golay smoothing weights: centre value of the least-squares polynomial.

    Row 0 of the pseudo-inverse of the Vandermonde matrix of positions -h..h.
    Window 5, order 2 gives (-3, 12, 17, 12, -3) / 35.
    """
    if window % 2 != 1 or order >= window:
        raise ValueError("window must be odd and greater than order")
    h = window // 2
    pos = np.arange(-h, h + 1, dtype=float)
    vander = np.vander(pos, order + 1, increasing=True)
    return tuple(float(v) for v in np.linalg.pinv(vander)[0])


def _stored(df, keys, x, carry=()):
    checkpoint_root(df.sparkSession)
    return df.select(*keys, "time", F.col(x).alias("x"), *carry).checkpoint()


def _samples(df, keys, x, halo, chunk_rows, carry=()):
    """Numbered non-null samples; stored first, as they are read once to be counted and once to be numbered."""
    return ordered_samples(_stored(df.filter(F.col(x).isNotNull()), keys, x, carry), keys, "x", halo=halo, chunk_rows=chunk_rows)


def rolling_stats(
    df: DataFrame, x: str, w: int = 5, keys: Sequence[str] = KEYS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Centred rolling mean, median, population std, min and max over ``w`` non-null samples."""
    h = w // 2
    s, win = _samples(df, keys, x, h, chunk_rows)
    fr = win.rowsBetween(-h, h)
    out = s.select(
        *keys,
        "time",
        "x",
        "_own",
        F.avg("x").over(fr).alias("roll_mean"),
        F.percentile(F.col("x"), 0.5).over(fr).alias("roll_median"),
        F.stddev_pop("x").over(fr).alias("roll_std"),
        F.min("x").over(fr).alias("roll_min"),
        F.max("x").over(fr).alias("roll_max"),
    )
    return out.filter("_own").drop("_own")


def rolling_quantile(
    df: DataFrame, x: str, w: int = 5, q: float = 0.75, keys: Sequence[str] = KEYS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Centred rolling q-quantile (linear interpolation) over ``w`` non-null samples."""
    h = w // 2
    s, win = _samples(df, keys, x, h, chunk_rows)
    out = s.select(*keys, "time", "x", "_own", F.percentile(F.col("x"), q).over(win.rowsBetween(-h, h)).alias("roll_q"))
    return out.filter("_own").drop("_own")


def rolling_apply(
    df: DataFrame,
    x: str,
    reducer,
    w: int = 5,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    name: str = "roll_value",
) -> DataFrame:
    """Apply a caller's reducer (pandas Series -> float) to each centred window of ``w`` samples.

    The reducer runs in a grouped-aggregate pandas UDF over a bounded row frame,
    so values travel to Python in Arrow batches, never row by row.
    """
    @F.pandas_udf("double")
    def _reduce(v: pd.Series) -> float:
        return float(reducer(v))

    h = w // 2
    s, win = _samples(df, keys, x, h, chunk_rows)
    out = s.select(*keys, "time", "x", "_own", _reduce(F.col("x")).over(win.rowsBetween(-h, h)).alias(name))
    return out.filter("_own").drop("_own")


def despike(
    df: DataFrame,
    x: str,
    method: str = "minmax",
    w: int = 7,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    carry: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Baseline and spikes: rolling median, or rolling min then rolling max; spike = x - baseline.

    Columns named in ``carry`` stay with their rows. Rows without a value have no part in the windows; they are
    returned only if ``keep_nulls`` is set.
    """
    h = w // 2
    stored = _stored(df if keep_nulls else df.filter(F.col(x).isNotNull()), keys, x, carry)
    samples = stored.filter(F.col("x").isNotNull())
    if method == "median":
        s, win = ordered_samples(samples, keys, "x", halo=h, chunk_rows=chunk_rows)
        base = s.withColumn("baseline", F.percentile(F.col("x"), 0.5).over(win.rowsBetween(-h, h)))
    elif method == "minmax":
        s, win = ordered_samples(samples, keys, "x", halo=2 * h, chunk_rows=chunk_rows)
        fr = win.rowsBetween(-h, h)
        base = s.withColumn("_m", F.min("x").over(fr)).withColumn("baseline", F.max("_m").over(fr)).drop("_m")
    else:
        raise ValueError("method must be 'median' or 'minmax'")
    out = base.filter("_own").select(*keys, "time", "x", "baseline", (F.col("x") - F.col("baseline")).alias("spike"), *carry)
    return out.unionByName(stored.filter(F.col("x").isNull()), allowMissingColumns=True) if keep_nulls else out


def savitzky_golay(
    df: DataFrame,
    x: str,
    w: int = 11,
    order: int = 2,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Savitzky-Golay smoothing over non-null samples; the input is kept where the window is incomplete."""
    weights = savgol_weights(w, order)
    h = w // 2
    s, win = _samples(df, keys, x, h, chunk_rows)
    terms = []
    for i, wt in enumerate(weights):
        off = i - h
        v = F.col("x") if off == 0 else (F.lead("x", off).over(win) if off > 0 else F.lag("x", -off).over(win))
        terms.append(F.lit(wt) * v)
    smooth = terms[0]
    for t in terms[1:]:
        smooth = smooth + t
    complete = (F.col("_pos") >= h) & (F.col("_pos") <= F.col("_count") - 1 - h)
    out = s.withColumn("smooth", F.when(complete, smooth).otherwise(F.col("x")))
    return out.filter("_own").select(*keys, "time", "x", "smooth")


def median_then_savgol(
    df: DataFrame,
    x: str,
    median_window: int = 5,
    sg_window: int = 11,
    order: int = 2,
    keys: Sequence[str] = KEYS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rolling median followed by Savitzky-Golay smoothing, in one chunked pass.

    The median is non-null exactly where the input is, so both filters run
    over the same numbered samples; a halo covering both windows keeps every
    row exact at chunk edges.  Columns named in ``carry`` stay with their rows.  Same result as ``despike`` (median) then
    ``savitzky_golay`` on its baseline.
    """
    h1, h2 = median_window // 2, sg_window // 2
    weights = savgol_weights(sg_window, order)
    s, win = _samples(df, keys, x, h1 + h2, chunk_rows, carry)
    s = s.withColumn("_med", F.percentile(F.col("x"), 0.5).over(win.rowsBetween(-h1, h1)))
    smooth = None
    for i, wt in enumerate(weights):
        off = i - h2
        v = F.col("_med") if off == 0 else (F.lead("_med", off).over(win) if off > 0 else F.lag("_med", -off).over(win))
        smooth = F.lit(wt) * v if smooth is None else smooth + F.lit(wt) * v
    complete = (F.col("_pos") >= h2) & (F.col("_pos") <= F.col("_count") - 1 - h2)
    out = s.withColumn("smooth", F.when(complete, smooth).otherwise(F.col("_med")))
    return out.filter("_own").select(*keys, "time", "x", F.col("_med").alias("baseline"), "smooth", *carry)


def horizontal_outliers(
    df: DataFrame,
    x: str,
    multiplier: float = 3.0,
    depth_threshold: float = 400.0,
    mask_frac: float = 0.1,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Dives whose 1 m cells stray too often from the mean of the neighbouring dives at that depth.

    Cells (dive, floor(depth)) hold the mean value.  Each cell is compared with
    the mean of the same bin in the dives at positions -2..+2 among dives having
    that bin; a cell is flagged when |residual| > multiplier x the population
    deviation of all residuals of the group.  ``bad`` when the flagged share of
    cells at or below ``depth_threshold`` exceeds ``mask_frac``.
    """
    keys = list(keys)
    rows = df.filter(F.col("depth").isNotNull() & F.col(x).isNotNull())
    cells = rows.groupBy(*keys, "dive", F.floor("depth").cast("double").alias("bin")).agg(F.avg(x).alias("cell"))
    wb = Window.partitionBy(*keys, "bin").orderBy("dive").rowsBetween(-2, 2)
    cells = cells.withColumn("residual", F.col("cell") - F.avg("cell").over(wb))
    spread = cells.groupBy(*keys).agg(F.stddev_pop("residual").alias("_s"))
    cells = cells.join(spread, keys, "left").withColumn(
        "flag", F.abs(F.col("residual")) > F.lit(multiplier) * F.col("_s")
    )
    counted = F.col("bin") >= depth_threshold
    per_dive = cells.groupBy(*keys, "dive").agg(
        F.count(F.when(counted, 1)).alias("n_cells"),
        F.count(F.when(counted & F.col("flag"), 1)).alias("n_flagged"),
    )
    frac = F.when(F.col("n_cells") > 0, F.col("n_flagged") / F.col("n_cells")).otherwise(F.lit(0.0))
    return per_dive.select(
        *keys,
        "dive",
        F.col("n_cells").cast("long"),
        F.col("n_flagged").cast("long"),
        frac.cast("double").alias("frac"),
        (frac > mask_frac).alias("bad"),
    )


def find_bad_profiles(
    df: DataFrame,
    x: str,
    ref_depth: float = 300.0,
    stdev_multiplier: float = 1.0,
    method: str = "median",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Dives whose mean below ``ref_depth`` exceeds the centre of all dives' deep means by k deviations."""
    keys = list(keys)
    rows = df.filter(F.col("depth").isNotNull() & F.col(x).isNotNull())
    per_dive = rows.groupBy(*keys, "dive").agg(F.avg(F.when(F.col("depth") > ref_depth, F.col(x))).alias("deep_mean"))
    if method == "median":
        centre = F.percentile(F.col("deep_mean"), 0.5)
    elif method == "mean":
        centre = F.avg("deep_mean")
    else:
        raise ValueError("method must be 'median' or 'mean'")
    stats = per_dive.groupBy(*keys).agg(centre.cast("double").alias("centre"), F.stddev_pop("deep_mean").alias("s"))
    j = per_dive.join(stats, keys, "left")
    # exact ties (two dives: the larger mean is exactly centre + s) must not be
    # decided by rounding, so the limit carries a relative tolerance
    limit = F.col("centre") + F.lit(stdev_multiplier) * F.col("s")
    limit = limit + F.lit(TIE_TOLERANCE) * (F.abs(F.col("centre")) + F.lit(stdev_multiplier) * F.col("s"))
    bad = F.coalesce(F.col("deep_mean") > limit, F.lit(False))
    return j.select(*keys, "dive", "deep_mean", "centre", "s", bad.alias("bad"))


def subtract_dark(df: DataFrame, x: str, band: tuple[float, float], out: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``dark``, the 95th percentile of ``x`` in the group's depth band, and ``out``, ``x`` less it and at least 0.

    Without values in the band ``out`` is ``x``; all rows and columns stay.
    """
    keys = list(keys)
    in_band = df.filter(F.col(x).isNotNull() & F.col("depth").between(band[0], band[1]))
    dark = exact_quantiles(in_band, keys, x, [0.95]).select(*keys, F.col("_q")[0].alias("dark"))
    less = F.greatest(F.col(x) - F.col("dark"), F.lit(0.0))
    return join_small(df, dark, keys, "left").withColumn(out, F.when(F.col("dark").isNull() | F.col(x).isNull(), F.col(x)).otherwise(less))


def dark_count(
    df: DataFrame, x: str, band: tuple[float, float], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Subtract the 95th percentile of values in the depth band, floored at 0; unchanged when the band is empty."""
    j = subtract_dark(df.filter(F.col(x).isNotNull()), x, band, "x_corr", keys)
    return j.select(*keys, "time", F.col(x).alias("x"), "depth", "dark", "x_corr")


def mixed_layer_depth(
    df: DataFrame, x: str = "density", threshold: float = 0.03, ref: float = 10.0, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Per dive: value at the depth nearest ``ref`` and the shallowest deeper depth differing by more than ``threshold``."""
    keys = list(keys)
    rows = df.filter(F.col("depth").isNotNull() & F.col(x).isNotNull())
    wd = Window.partitionBy(*keys, "dive")
    order = F.struct(F.abs(F.col("depth") - ref).alias("a"), F.col("depth").alias("d"), F.col("time").alias("t"))
    rows = rows.withColumn("_ref", F.min_by(F.struct(F.col("depth").alias("d"), F.col(x).alias("v")), order).over(wd))
    exceeds = (F.col("depth") > ref) & (F.abs(F.col(x) - F.col("_ref")["v"]) > threshold)
    return rows.groupBy(*keys, "dive").agg(
        F.first(F.col("_ref")["d"]).alias("ref_depth"),
        F.first(F.col("_ref")["v"]).alias("ref_value"),
        F.min(F.when(exceeds, F.col("depth"))).alias("mld"),
    )


def trailing_mean(df: DataFrame, x: str, keys: Sequence[str] = KEYS, n: int = 10, min_periods: int = 3) -> DataFrame:
    """Mean of the non-null values among the current and n-1 preceding dives; NULL below ``min_periods``."""
    w = Window.partitionBy(*keys).orderBy("dive").rowsBetween(-(n - 1), 0)
    return df.withColumn(
        f"{x}_mean", F.when(F.count(x).over(w) >= min_periods, F.avg(x).over(w))
    )


def linear_fit(y: Column, x: Column) -> tuple[Column, Column, Column]:
    """Least-squares intercept, slope and count of (x, y) pairs, as aggregates."""
    return F.regr_intercept(y, x), F.regr_slope(y, x), F.regr_count(y, x)
