"""Quality-control, statistics and gridding queries over the cleaned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.columns import SENSORS
from glissade.operators import grid as G
from glissade.operators import qc as Q
from glissade.operators.joins import join_small
from glissade.operators.series import DEFAULT_CHUNK_ROWS
from glissade.operators.stats import exact_quantiles
from glissade.plans.profiles import SERIES_WITH_DIVE_SQL, series_with_dive
from glissade.plans.timeseries import CLEANED_SERIES_SQL, cleaned, deduplicated
from glissade.session import checkpoint_root
from glissade.sources.tables import read_table

KEYS = ("deployment", "mode")


def _bounded(spark, root, variable, bounds_fn) -> DataFrame:
    rows = cleaned(spark, root, columns=[variable], interpolate={}).filter(F.col(variable).isNotNull())
    rows = rows.select(*KEYS, "time", F.col(variable).alias("x"))
    b = bounds_fn(rows)
    j = join_small(rows, b, list(KEYS), "left")
    return j.select(*KEYS, "time", "x", "lower", "upper", Q.within(F.col("x"), F.col("lower"), F.col("upper")).alias("x_out"))


def outlier_iqr(spark: SparkSession, root: str, variable: str = "salinity", k: float = 1.5) -> DataFrame:
    """Values outside their group's interquartile fences become NULL (exact quartiles)."""
    return _bounded(spark, root, variable, lambda r: Q.iqr_bounds(r, "x", k))


def approx_outlier_iqr(spark: SparkSession, root: str, variable: str = "salinity", k: float = 1.5) -> DataFrame:
    """As ``outlier_iqr`` with sketched quartiles, for very large deployments."""
    return _bounded(spark, root, variable, lambda r: Q.iqr_bounds(r, "x", k, approx=True))


def outlier_std(spark: SparkSession, root: str, variable: str = "salinity", k: float = 1.5) -> DataFrame:
    """Values further than k population deviations from their group's mean become NULL."""
    return _bounded(spark, root, variable, lambda r: Q.std_bounds(r, "x", k))


OUTLIER_IQR_SQL = f"""
WITH r AS (SELECT deployment, mode, time, salinity AS x FROM ({CLEANED_SERIES_SQL}) WHERE salinity IS NOT NULL),
b AS (SELECT deployment, mode, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM r GROUP BY ALL)
SELECT deployment, mode, time, x, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CASE WHEN x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1) THEN x END AS x_out
FROM r JOIN b USING (deployment, mode)
"""

OUTLIER_STD_SQL = f"""
WITH r AS (SELECT deployment, mode, time, salinity AS x FROM ({CLEANED_SERIES_SQL}) WHERE salinity IS NOT NULL),
b AS (SELECT deployment, mode, avg(x) - 1.5 * stddev_pop(x) AS lower, avg(x) + 1.5 * stddev_pop(x) AS upper
      FROM r GROUP BY ALL)
SELECT deployment, mode, time, x, lower, upper, CASE WHEN x >= lower AND x <= upper THEN x END AS x_out
FROM r JOIN b USING (deployment, mode)
"""


def _long_sensors(df: DataFrame) -> DataFrame:
    """One row per (row, sensor) with the sensor's value (NULL kept)."""
    return df.unpivot(list(KEYS), list(SENSORS), "sensor", "value")


def describe_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every sensor per group.

    Reads the deduplicated rows: the statistics do not use the interpolated
    columns, so the ordered pass is skipped.  They are stored, as exact quantiles
    need two passes.
    """
    checkpoint_root(spark)
    rows = deduplicated(spark, root).select(*KEYS, *SENSORS).checkpoint()
    long = _long_sensors(rows)
    stats = exact_quantiles(
        long,
        [*KEYS, "sensor"],
        "value",
        [0.25, 0.5, 0.75],
        extra_aggs=[
            F.count("_v").alias("n"),
            F.avg("_v").alias("mean"),
            F.stddev_samp("_v").alias("std"),
            F.min("_v").alias("min"),
            F.max("_v").alias("max"),
        ],
    )
    # every (deployment, mode) of the cleaned series gets all sensors, also those without values
    groups = rows.select(*KEYS).distinct().select(*KEYS, F.explode(F.array(*[F.lit(s) for s in SENSORS])).alias("sensor"))
    g = groups.join(stats, [*KEYS, "sensor"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    return g.select(
        *KEYS,
        "sensor",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        "max",
    )


_UNPIVOT = " UNION ALL ".join(
    f"SELECT deployment, mode, time, '{s}' AS sensor, {s} AS value FROM c" for s in SENSORS
)

DESCRIBE_SENSORS_SQL = f"""
WITH c AS ({CLEANED_SERIES_SQL}), l AS ({_UNPIVOT})
SELECT deployment, mode, sensor, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY deployment, mode, sensor
"""


def approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched 5th, 50th and 95th percentiles of every sensor per group (exact counts)."""
    long = _long_sensors(deduplicated(spark, root))
    g = long.groupBy(*KEYS, "sensor").agg(
        F.count("value").alias("n"), F.percentile_approx("value", [0.05, 0.5, 0.95], 10000).alias("_q")
    )
    return g.select(
        *KEYS,
        "sensor",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def daily_sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows on which each sensor reported, per UTC day."""
    d = deduplicated(spark, root).withColumn("day", F.to_date("time"))
    keys = [*KEYS, "day"]
    wide = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(s).alias(s) for s in SENSORS])
    g = wide.unpivot([*keys, "n_rows"], list(SENSORS), "sensor", "n_values")
    return g.select(*keys, "sensor", "n_rows", "n_values", (F.col("n_values") / F.col("n_rows")).alias("completeness"))


_UNPIVOT_DAY = " UNION ALL ".join(
    f"SELECT deployment, mode, CAST(time AS DATE) AS day, '{s}' AS sensor, {s} AS value FROM c" for s in SENSORS
)

DAILY_SENSOR_COVERAGE_SQL = f"""
WITH c AS ({CLEANED_SERIES_SQL}), l AS ({_UNPIVOT_DAY})
SELECT deployment, mode, day, sensor, count(*) AS n_rows, count(value) AS n_values,
       count(value) / count(*) AS completeness
FROM l GROUP BY deployment, mode, day, sensor
"""

DARK_BANDS = {"sci_flbbcd_bb_units": (200.0, 400.0), "sci_flbbcd_chlor_units": (300.0, 400.0)}


def dark_count_correction(spark: SparkSession, root: str, variable: str = "sci_flbbcd_bb_units") -> DataFrame:
    """Optical values minus the 95th percentile of their deep band, floored at zero."""
    rows = cleaned(spark, root, columns=[variable, "depth"], interpolate={})
    return Q.dark_count(rows, variable, DARK_BANDS[variable])


DARK_COUNT_CORRECTION_SQL = f"""
WITH r AS (SELECT deployment, mode, time, sci_flbbcd_bb_units AS x, depth FROM ({CLEANED_SERIES_SQL})
           WHERE sci_flbbcd_bb_units IS NOT NULL),
d AS (SELECT deployment, mode, quantile_cont(x, 0.95) FILTER (WHERE depth BETWEEN 200 AND 400) AS dark
      FROM r GROUP BY ALL)
SELECT deployment, mode, time, x, depth, dark,
       CASE WHEN dark IS NULL THEN x ELSE greatest(x - dark, 0.0) END AS x_corr
FROM r JOIN d USING (deployment, mode)
"""


def rolling_stats(spark: SparkSession, root: str, variable: str = "sci_water_temp", w: int = 5) -> DataFrame:
    """Centred rolling statistics of a sensor over ``w`` non-null samples."""
    return Q.rolling_stats(cleaned(spark, root, columns=[variable], interpolate={}), variable, w)


ROLLING_STATS_SQL = f"""
WITH r AS (SELECT deployment, mode, time, sci_water_temp AS x FROM ({CLEANED_SERIES_SQL})
           WHERE sci_water_temp IS NOT NULL)
SELECT deployment, mode, time, x, avg(x) OVER w AS roll_mean, quantile_cont(x, 0.5) OVER w AS roll_median,
       stddev_pop(x) OVER w AS roll_std, min(x) OVER w AS roll_min, max(x) OVER w AS roll_max
FROM r WINDOW w AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""


def despike(
    spark: SparkSession, root: str, variable: str = "sci_flbbcd_bb_units", method: str = "minmax", w: int = 7
) -> DataFrame:
    """Baseline and spike parts of a sensor series."""
    return Q.despike(cleaned(spark, root, columns=[variable], interpolate={}), variable, method, w)


DESPIKE_SQL = f"""
WITH r AS (SELECT deployment, mode, time, sci_flbbcd_bb_units AS x FROM ({CLEANED_SERIES_SQL})
           WHERE sci_flbbcd_bb_units IS NOT NULL),
m AS (SELECT *, min(x) OVER w AS mn FROM r
      WINDOW w AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
b AS (SELECT *, max(mn) OVER w AS baseline FROM m
      WINDOW w AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
SELECT deployment, mode, time, x, baseline, x - baseline AS spike FROM b
"""


def savitzky_golay(spark: SparkSession, root: str, variable: str = "salinity", w: int = 11, order: int = 2) -> DataFrame:
    """Savitzky-Golay smoothed sensor series."""
    return Q.savitzky_golay(cleaned(spark, root, columns=[variable], interpolate={}), variable, w, order)


def _savgol_sql(col: str, w: int, order: int, source: str) -> str:
    h = w // 2
    weights = Q.savgol_weights(w, order)
    terms = []
    for i, wt in enumerate(weights):
        off = i - h
        v = "x" if off == 0 else (f"lead(x, {off}) OVER w" if off > 0 else f"lag(x, {-off}) OVER w")
        terms.append(f"({wt!r}) * {v}")
    return f"""
WITH r AS (SELECT deployment, mode, time, {col} AS x FROM ({source}) WHERE {col} IS NOT NULL),
p AS (SELECT *, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY deployment, mode) AS cnt,
             {' + '.join(terms)} AS sg
      FROM r WINDOW w AS (PARTITION BY deployment, mode ORDER BY time))
SELECT deployment, mode, time, x, CASE WHEN pos >= {h} AND pos <= cnt - 1 - {h} THEN sg ELSE x END AS smooth FROM p
"""


SAVITZKY_GOLAY_SQL = _savgol_sql("salinity", 11, 2, CLEANED_SERIES_SQL)


def rolling_quantile(
    spark: SparkSession, root: str, variable: str = "salinity", w: int = 5, q: float = 0.75
) -> DataFrame:
    """Centred rolling q-quantile of a sensor (the reducer used for windowed percentiles)."""
    return Q.rolling_quantile(cleaned(spark, root, columns=[variable], interpolate={}), variable, w, q)


ROLLING_QUANTILE_SQL = f"""
WITH r AS (SELECT deployment, mode, time, salinity AS x FROM ({CLEANED_SERIES_SQL}) WHERE salinity IS NOT NULL)
SELECT deployment, mode, time, x, quantile_cont(x, 0.75) OVER w AS roll_q
FROM r WINDOW w AS (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""


def horizontal_outliers(
    spark: SparkSession,
    root: str,
    variable: str = "salinity",
    multiplier: float = 3.0,
    depth_threshold: float = 400.0,
    mask_frac: float = 0.1,
) -> DataFrame:
    """Dives whose gridded values stray too often from neighbouring dives at the same depth."""
    rows = series_with_dive(spark, root, columns=[variable, "depth"], interpolate={})
    return Q.horizontal_outliers(rows, variable, multiplier, depth_threshold, mask_frac)


def _horizontal_sql(
    col: str, multiplier: float, depth_threshold: float, mask_frac: float, source: str = f"({SERIES_WITH_DIVE_SQL})"
) -> str:
    return f"""
WITH c AS (SELECT deployment, mode, dive, floor(depth) AS bin, avg({col}) AS cell
           FROM {source} WHERE depth IS NOT NULL AND {col} IS NOT NULL GROUP BY ALL),
r AS (SELECT *, cell - avg(cell) OVER (PARTITION BY deployment, mode, bin ORDER BY dive
                                      ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS residual FROM c),
s AS (SELECT deployment, mode, stddev_pop(residual) AS sd FROM r GROUP BY ALL),
f AS (SELECT r.*, abs(residual) > {multiplier} * sd AS flag FROM r JOIN s USING (deployment, mode)),
d AS (SELECT deployment, mode, dive, count(*) FILTER (WHERE bin >= {depth_threshold}) AS n_cells,
             count(*) FILTER (WHERE bin >= {depth_threshold} AND flag) AS n_flagged FROM f GROUP BY ALL)
SELECT deployment, mode, dive, n_cells, n_flagged,
       CASE WHEN n_cells > 0 THEN n_flagged / n_cells ELSE 0.0 END AS frac,
       CASE WHEN n_cells > 0 THEN n_flagged / n_cells ELSE 0.0 END > {mask_frac} AS bad
FROM d
"""


HORIZONTAL_OUTLIERS_SQL = _horizontal_sql("salinity", 3.0, 400.0, 0.1)


def find_bad_profiles(
    spark: SparkSession,
    root: str,
    variable: str = "sci_flbbcd_bb_units",
    ref_depth: float = 300.0,
    stdev_multiplier: float = 1.0,
    method: str = "median",
) -> DataFrame:
    """Dives whose deep values are anomalously high against the deployment's other dives."""
    rows = series_with_dive(spark, root, columns=[variable, "depth"], interpolate={})
    return Q.find_bad_profiles(rows, variable, ref_depth, stdev_multiplier, method)


FIND_BAD_PROFILES_SQL = f"""
WITH d AS (SELECT deployment, mode, dive, avg(CASE WHEN depth > 300 THEN sci_flbbcd_bb_units END) AS deep_mean
           FROM ({SERIES_WITH_DIVE_SQL}) WHERE depth IS NOT NULL AND sci_flbbcd_bb_units IS NOT NULL GROUP BY ALL),
s AS (SELECT deployment, mode, quantile_cont(deep_mean, 0.5) AS centre, stddev_pop(deep_mean) AS s FROM d GROUP BY ALL)
SELECT deployment, mode, dive, deep_mean, centre, s,
       coalesce(deep_mean > centre + 1.0 * s + 1e-9 * (abs(centre) + 1.0 * s), false) AS bad
FROM d JOIN s USING (deployment, mode)
"""


def qc_dive_flags(spark: SparkSession, root: str) -> DataFrame:
    """Suspect dives from the horizontal-outlier test (salinity) and the deep-value test (backscatter)."""
    rows = series_with_dive(spark, root, columns=["salinity", "sci_flbbcd_bb_units", "depth"], interpolate={})
    h = Q.horizontal_outliers(rows, "salinity").select(*KEYS, "dive", F.col("bad").alias("horizontal_bad"))
    d = Q.find_bad_profiles(rows, "sci_flbbcd_bb_units").select(*KEYS, "dive", F.col("bad").alias("deep_bad"))
    j = h.join(d, [*KEYS, "dive"], "full")
    hb = F.coalesce(F.col("horizontal_bad"), F.lit(False))
    db = F.coalesce(F.col("deep_bad"), F.lit(False))
    return j.select(*KEYS, "dive", hb.alias("horizontal_bad"), db.alias("deep_bad"), (hb | db).alias("suspect"))


QC_DIVE_FLAGS_SQL = f"""
WITH h AS ({HORIZONTAL_OUTLIERS_SQL}), d AS ({FIND_BAD_PROFILES_SQL})
SELECT deployment, mode, dive, coalesce(h.bad, false) AS horizontal_bad, coalesce(d.bad, false) AS deep_bad,
       coalesce(h.bad, false) OR coalesce(d.bad, false) AS suspect
FROM h FULL JOIN d USING (deployment, mode, dive)
"""


def mld_table(spark: SparkSession, root: str, variable: str = "density") -> DataFrame:
    rows = series_with_dive(spark, root, columns=[variable, "depth"], interpolate={})
    return Q.mixed_layer_depth(rows, variable)


def mixed_layer_depth(spark: SparkSession, root: str, variable: str = "density") -> DataFrame:
    """One mixed-layer depth per dive from a 0.03 kg/m3 threshold against the value nearest 10 m."""
    return mld_table(spark, root, variable)


MIXED_LAYER_DEPTH_SQL = f"""
WITH r AS (SELECT * FROM ({SERIES_WITH_DIVE_SQL}) WHERE depth IS NOT NULL AND density IS NOT NULL),
f AS (SELECT deployment, mode, dive, arg_min(depth, (abs(depth - 10), depth, time)) AS ref_depth,
             arg_min(density, (abs(depth - 10), depth, time)) AS ref_value FROM r GROUP BY ALL)
SELECT f.deployment, f.mode, f.dive, ref_depth, ref_value,
       min(CASE WHEN r.depth > 10 AND abs(r.density - ref_value) > 0.03 THEN r.depth END) AS mld
FROM f JOIN r USING (deployment, mode, dive) GROUP BY ALL
"""


def mask_below_mld(spark: SparkSession, root: str) -> DataFrame:
    """Each observation with a dive marked inside or below that dive's mixed layer."""
    rows = series_with_dive(spark, root, columns=["density", "depth"], interpolate={})
    m = Q.mixed_layer_depth(rows).select(*KEYS, "dive", "mld")
    j = join_small(rows, m, [*KEYS, "dive"], "left")
    return j.select(*KEYS, "time", "dive", "depth", "mld", (F.col("depth") <= F.col("mld")).alias("in_mixed_layer"))


MASK_BELOW_MLD_SQL = f"""
SELECT r.deployment, r.mode, r.time, r.dive, r.depth, m.mld, r.depth <= m.mld AS in_mixed_layer
FROM ({SERIES_WITH_DIVE_SQL}) r LEFT JOIN ({MIXED_LAYER_DEPTH_SQL}) m USING (deployment, mode, dive)
"""


def mld_trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-layer depth smoothed over the last ten dives (at least three values)."""
    m = mld_table(spark, root).select(*KEYS, "dive", "mld")
    return Q.trailing_mean(m, "mld")


MLD_TRAILING_MEAN_SQL = f"""
SELECT deployment, mode, dive, mld,
       CASE WHEN count(mld) OVER w >= 3 THEN avg(mld) OVER w END AS mld_mean
FROM ({MIXED_LAYER_DEPTH_SQL})
WINDOW w AS (PARTITION BY deployment, mode ORDER BY dive ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def sampling_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Samples counted by depth and vertical spacing (the table behind a bin-size plot)."""
    return G.sampling_histogram(series_with_dive(spark, root, columns=["depth"], interpolate={}))


SAMPLING_HISTOGRAM_SQL = f"""
WITH r AS (SELECT deployment, mode, depth,
                  abs(depth - lag(depth) OVER (PARTITION BY deployment, mode, dive ORDER BY time)) AS spacing
           FROM ({SERIES_WITH_DIVE_SQL}) WHERE depth IS NOT NULL)
SELECT deployment, mode, floor(depth / 10) * 10.0 AS depth_bin, floor(spacing / 0.25) * 0.25 AS spacing_bin,
       count(*) AS n
FROM r WHERE spacing IS NOT NULL GROUP BY ALL
"""


def section_grid(spark: SparkSession, root: str, variable: str = "sci_water_temp") -> DataFrame:
    """Dive-by-depth section of a variable on 0.5/1/2 m bins."""
    return G.grid_section(series_with_dive(spark, root, columns=[variable, "depth"], interpolate={}), variable)


SECTION_GRID_SQL = f"""
WITH r AS (SELECT deployment, mode, dive, depth, sci_water_temp AS x FROM ({SERIES_WITH_DIVE_SQL})
           WHERE depth IS NOT NULL AND sci_water_temp IS NOT NULL),
b AS (SELECT *, CASE WHEN depth >= 0 AND depth < 100 THEN floor(depth / 0.5) * 0.5
                     WHEN depth >= 100 AND depth < 400 THEN 100 + floor(depth - 100)
                     WHEN depth >= 400 AND depth < 1000 THEN 400 + floor((depth - 400) / 2) * 2 END AS lo,
                CASE WHEN depth < 100 THEN 0.5 WHEN depth < 400 THEN 1.0 ELSE 2.0 END AS step FROM r)
SELECT deployment, mode, dive, lo + step / 2 AS depth_bin, avg(x) AS value, count(*) AS n
FROM b WHERE lo IS NOT NULL GROUP BY ALL
"""


def section_grid_auto(spark: SparkSession, root: str, variable: str = "sci_water_temp") -> DataFrame:
    """Dive-by-depth section with bin sizes chosen from the sampling density of each 50 m band."""
    return G.grid_section_auto(series_with_dive(spark, root, columns=[variable, "depth"], interpolate={}), variable)


SECTION_GRID_AUTO_SQL = f"""
WITH r AS (SELECT deployment, mode, dive, time, depth, sci_water_temp AS x,
                  abs(depth - lag(depth) OVER (PARTITION BY deployment, mode, dive ORDER BY time)) AS spacing,
                  floor(depth / 50) AS band
           FROM ({SERIES_WITH_DIVE_SQL}) WHERE depth IS NOT NULL AND sci_water_temp IS NOT NULL),
s AS (SELECT deployment, mode, band, coalesce(greatest(0.5, ceil(avg(spacing) / 0.5) * 0.5), 0.5) AS band_size
      FROM r GROUP BY ALL),
b AS (SELECT r.*, s.band_size, band * 50 + floor((depth - band * 50) / band_size) * band_size AS lo
      FROM r JOIN s USING (deployment, mode, band))
SELECT deployment, mode, dive, (lo + least(lo + band_size, band * 50 + 50)) / 2 AS depth_bin, band_size,
       avg(x) AS value, count(*) AS n
FROM b GROUP BY deployment, mode, dive, (lo + least(lo + band_size, band * 50 + 50)) / 2, band_size
"""


# Quality-control parameters of the physical variables.
PHYSICS_PARAMS = {
    "sci_water_temp": {"iqr": 1.5, "depth_threshold": 0.0, "mask_frac": 0.2},
    "salinity": {"iqr": 2.5, "depth_threshold": 400.0, "mask_frac": 0.2},
}


def _per_variable(name: str):
    """A column giving each row the parameter ``name`` of its variable."""
    expr = None
    for var, p in PHYSICS_PARAMS.items():
        cond = F.col("variable") == var
        expr = F.when(cond, F.lit(p[name])) if expr is None else expr.when(cond, F.lit(p[name]))
    return expr


def qc_physics(spark: SparkSession, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Temperature and salinity through outlier removal, bad-dive removal, despiking and smoothing.

    Stages per variable: interquartile fences, dives marked bad by the
    horizontal test nulled, a centred rolling median over 5 samples, then a
    Savitzky-Golay filter (window 11, order 2).  Both variables run as one
    stacked table keyed by ``variable`` with per-variable parameters, from a
    narrow input checkpointed once in the shared folder.
    """
    checkpoint_root(spark)
    keys = [*KEYS, "variable"]
    cols = ["depth", *PHYSICS_PARAMS]
    rows = series_with_dive(spark, root, columns=cols, interpolate={}).filter(F.col("depth").isNotNull())
    rows = rows.select(*KEYS, "time", "dive", "depth", *PHYSICS_PARAMS)
    base = rows.unpivot([*KEYS, "time", "dive", "depth"], list(PHYSICS_PARAMS), "variable", "x_raw").checkpoint()
    q = exact_quantiles(base, keys, "x_raw", [0.25, 0.75])
    q1, q3 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    k = _per_variable("iqr")
    bounds = q.select(*keys, (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))
    x1 = join_small(base, bounds, keys, "left").withColumn("x1", Q.within(F.col("x_raw"), F.col("lower"), F.col("upper")))
    x1 = x1.drop("lower", "upper")
    bad = Q.horizontal_outliers(x1, "x1", 3.0, _per_variable("depth_threshold"), _per_variable("mask_frac"), keys)
    bad = bad.filter("bad").select(*keys, "dive", F.lit(True).alias("_bad"))
    x2 = join_small(x1, bad, [*keys, "dive"], "left").withColumn("x2", F.when(F.col("_bad").isNull(), F.col("x1")))
    smooth = Q.median_then_savgol(x2, "x2", 5, 11, 2, keys, chunk_rows, carry=["dive", "depth", "x_raw"])
    removed = x2.filter(F.col("x2").isNull()).withColumn("smooth", F.lit(None).cast("double"))
    cols = [*KEYS, "time", "variable", "dive", "depth", "x_raw", F.col("smooth").alias("x_qc")]
    return smooth.select(*cols).unionByName(removed.select(*cols))


def _physics_sql(variable: str, iqr: float, depth_threshold: float, mask_frac: float) -> str:
    return f"""
WITH s AS (SELECT deployment, mode, time, dive, depth, {variable} AS x_raw FROM ({SERIES_WITH_DIVE_SQL}) WHERE depth IS NOT NULL),
q AS (SELECT deployment, mode, quantile_cont(x_raw, 0.25) AS q1, quantile_cont(x_raw, 0.75) AS q3 FROM s GROUP BY ALL),
s1 AS (SELECT s.*, CASE WHEN x_raw BETWEEN q1 - {iqr} * (q3 - q1) AND q3 + {iqr} * (q3 - q1) THEN x_raw END AS x1
       FROM s JOIN q USING (deployment, mode)),
h AS ({_horizontal_sql("x1", 3.0, depth_threshold, mask_frac, "s1")}),
s2 AS (SELECT s1.* FROM s1 ANTI JOIN (SELECT * FROM h WHERE bad) USING (deployment, mode, dive) WHERE x1 IS NOT NULL),
m AS (SELECT deployment, mode, time, quantile_cont(x1, 0.5) OVER
             (PARTITION BY deployment, mode ORDER BY time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS med FROM s2),
g AS ({_savgol_sql("med", 11, 2, "SELECT * FROM m")})
SELECT s.deployment, s.mode, s.time, '{variable}' AS variable, s.dive, s.depth, s.x_raw, g.smooth AS x_qc
FROM s LEFT JOIN g USING (deployment, mode, time)
"""


QC_PHYSICS_SQL = " UNION ALL ".join(f"SELECT * FROM ({_physics_sql(v, **p)})" for v, p in PHYSICS_PARAMS.items())


def qc_par(
    spark: SparkSession,
    root: str,
    night_hours: tuple[int, int] = (2, 5),
    max_curve_depth: float = 80.0,
) -> DataFrame:
    """Light (PAR) corrected per dive: night dark value removed, top 5 m refilled from an exponential fit, clamped at 0."""
    rows = series_with_dive(spark, root, columns=["sci_satpar_par", "depth"], interpolate={})
    rows = rows.filter(F.col("sci_satpar_par").isNotNull() & F.col("depth").isNotNull())
    rows = rows.select(*KEYS, "time", "dive", "depth", F.col("sci_satpar_par").alias("par_raw"))
    hour = F.hour("time")
    night = rows.filter((hour >= night_hours[0]) & (hour <= night_hours[1]))
    p90 = exact_quantiles(night, KEYS, "par_raw", [0.9]).select(*KEYS, F.col("_q")[0].alias("_p90"))
    low = join_small(night, p90, list(KEYS)).filter(F.col("par_raw") <= F.col("_p90"))
    dark = exact_quantiles(low, KEYS, "par_raw", [0.5]).select(*KEYS, F.col("_q")[0].alias("_dark"))
    x = join_small(rows, dark, list(KEYS), "left").withColumn(
        "par_dark", F.when(F.col("_dark").isNull(), F.col("par_raw")).otherwise(F.col("par_raw") - F.col("_dark"))
    )
    fit_rows = (F.col("par_dark") > 0) & (F.col("depth") >= 5) & (F.col("depth") <= max_curve_depth)
    y = F.when(fit_rows, F.log(F.col("par_dark")))
    xd = F.when(fit_rows, F.col("depth"))
    fits = x.groupBy(*KEYS, "dive").agg(
        F.regr_intercept(y, xd).alias("_a"), F.regr_slope(y, xd).alias("_b"), F.regr_count(y, xd).alias("_n")
    )
    x = join_small(x, fits, [*KEYS, "dive"], "left")
    filled = F.when(
        (F.col("depth") < 5) & (F.col("_n") >= 2) & F.col("_b").isNotNull(), F.exp(F.col("_a") + F.col("_b") * F.col("depth"))
    ).otherwise(F.col("par_dark"))
    qc = F.when(filled.isNull(), filled).otherwise(F.greatest(filled, F.lit(0.0)))
    return x.select(*KEYS, "time", "dive", "depth", "par_raw", "par_dark", qc.alias("par_qc"))


QC_PAR_SQL = f"""
WITH r AS (SELECT deployment, mode, time, dive, depth, sci_satpar_par AS par_raw FROM ({SERIES_WITH_DIVE_SQL})
           WHERE sci_satpar_par IS NOT NULL AND depth IS NOT NULL),
n AS (SELECT * FROM r WHERE hour(time) BETWEEN 2 AND 5),
p AS (SELECT deployment, mode, quantile_cont(par_raw, 0.9) AS p90 FROM n GROUP BY ALL),
k AS (SELECT deployment, mode, quantile_cont(par_raw, 0.5) AS dark FROM n JOIN p USING (deployment, mode)
      WHERE par_raw <= p90 GROUP BY ALL),
d AS (SELECT r.*, par_raw - coalesce(dark, 0) AS par_dark FROM r LEFT JOIN k USING (deployment, mode)),
f AS (SELECT deployment, mode, dive, count(*) AS n, CASE WHEN var_pop(depth) > 0 THEN regr_intercept(ln(par_dark), depth) END AS a,
             CASE WHEN var_pop(depth) > 0 THEN regr_slope(ln(par_dark), depth) END AS b
      FROM d WHERE par_dark > 0 AND depth BETWEEN 5 AND 80 GROUP BY ALL)
SELECT d.*, greatest(CASE WHEN depth < 5 AND n >= 2 AND b IS NOT NULL THEN exp(a + b * depth) ELSE par_dark END, 0.0) AS par_qc
FROM d LEFT JOIN f USING (deployment, mode, dive)
"""

PHOTIC_DEPTH_SQL = f"""
WITH q AS ({QC_PAR_SQL}),
f AS (SELECT deployment, mode, dive, count(*) FILTER (par_qc > 0) AS n,
             CASE WHEN var_pop(depth) FILTER (par_qc > 0) > 0
                  THEN -regr_slope(CASE WHEN par_qc > 0 THEN ln(par_qc) END, depth) END AS kd
      FROM q GROUP BY ALL)
SELECT deployment, mode, dive, n, CASE WHEN kd > 0 THEN kd END AS kd, CASE WHEN kd > 0 THEN ln(100) / kd END AS euphotic_depth
FROM f
"""


def photic_depth(spark: SparkSession, root: str, ref_percentage: float = 1.0) -> DataFrame:
    """Light attenuation and euphotic depth per dive from corrected PAR."""
    p = qc_par(spark, root)
    use = F.col("par_qc") > 0
    y = F.when(use, F.log("par_qc"))
    xd = F.when(use, F.col("depth"))
    g = p.groupBy(*KEYS, "dive").agg(F.regr_slope(y, xd).alias("_b"), F.regr_count(y, xd).alias("n"))
    kd = -F.col("_b")
    ok = (F.col("n") >= 2) & (kd > 0)
    return g.select(
        *KEYS,
        "dive",
        F.col("n").cast("long"),
        F.when(ok, kd).alias("kd"),
        F.when(ok, F.log(F.lit(100.0 / ref_percentage)) / kd).alias("euphotic_depth"),
    )
