"""Optical quality control: particulate backscatter and quenching-corrected fluorescence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.optics import b_seawater, beta_seawater, par_from_signal, scale_and_offset, total_backscatter
from glissade.operators import qc as Q
from glissade.operators.clean import dedup_keep_last, drop_epoch_zero, nan_as_null
from glissade.operators.joins import join_small
from glissade.operators.optics import correct_quenching
from glissade.operators.profiles import assign_dive, number_dives
from glissade.operators.series import BUCKET
from glissade.plans.timeseries import navigation_series
from glissade.session import checkpoint_root, use_utc
from glissade.sources.tables import read_table

KEYS = ("deployment", "mode")


def optical_rows(spark: SparkSession, root: str, fleets: tuple[str, ...] = ("glider",)) -> DataFrame:
    """Cleaned rows with a dive, a depth and an interpolated position.

    ``fleets`` names the pairs of tables to read: ``{fleet}_obs`` and ``{fleet}_profiles``.

    The chains below read these rows several times, so they are checkpointed in the shared checkpoint folder.
    """
    checkpoint_root(spark)
    sensors = ["depth", "salinity", "sci_flbbcd_bb_units", "sci_flbbcd_chlor_units"]
    obs, profiles = (
        reduce(DataFrame.unionByName, [read_table(spark, root, f"{fleet}_{kind}") for fleet in fleets]) for kind in ("obs", "profiles")
    )
    nav = navigation_series(spark, root, keep_bucket=True, obs=obs, columns=sensors, interpolate={})
    rows = assign_dive(nav, number_dives(profiles)).drop(BUCKET)
    cols = [*KEYS, "time", "dive", "depth", "salinity", "sci_flbbcd_bb_units", "sci_flbbcd_chlor_units", "ilatitude", "ilongitude"]
    rows = rows.filter(F.col("depth").isNotNull()).select(*cols)
    rows = rows.withColumnRenamed("ilatitude", "lat").withColumnRenamed("ilongitude", "lon")
    return rows.checkpoint()


def backscatter_chain(
    rows: DataFrame,
    x: str = "sci_flbbcd_bb_units",
    wavelength: float = 700.0,
    theta: float = 124.0,
    xfactor: float = 1.076,
    dark: float | None = None,
    scale: float | None = None,
    iqr: float | None = 2.0,
    profiles_ref_depth: float = 300.0,
    deep_multiplier: float = 1.0,
    deep_method: str = "median",
    spike_window: int = 11,
    spike_method: str = "minmax",
    beta_sw: Column | None = None,
    b_sw: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Raw backscatter to particulate backscatter baseline and spikes.

    Stages: interquartile fences (none if ``iqr`` is None), bad dives (deep values) removed, optional
    factory scale and dark count (for raw counts), total backscatter, in-situ
    dark count (95th percentile at 200-400 m), which also takes away the constant
    seawater part, and despiking.  ``baseline + spikes`` equals ``bbp`` after the
    dark count.  ``beta_sw`` and ``b_sw`` replace the built-in seawater scattering by
    expressions over the columns of ``rows``.  The built-in one needs
    salinity; where none was recorded it takes 35 and marks the row in ``salinity_assumed``.
    Every row is returned, with the columns named in ``carry``.
    """
    keys = list(KEYS)
    assumed = F.col("salinity").isNull() if beta_sw is None else F.lit(False)
    built_in = beta_seawater(theta, wavelength, F.coalesce(F.col("salinity"), F.lit(35.0)))
    base = rows.select(
        *keys, "time", "dive", "depth", F.col(x).alias("bb_raw"), assumed.alias("salinity_assumed"),
        (built_in if beta_sw is None else beta_sw).alias("_beta_sw"),
        (F.lit(b_seawater(wavelength)) if b_sw is None else b_sw).alias("_b_sw"), *carry,
    )
    if iqr is None:
        s1 = base.withColumn("_x1", F.col("bb_raw"))
    else:
        b = Q.iqr_bounds(base, "bb_raw", iqr, keys)
        s1 = join_small(base, b, keys, "left").withColumn("_x1", Q.within(F.col("bb_raw"), F.col("lower"), F.col("upper")))
    bad = Q.find_bad_profiles(s1, "_x1", profiles_ref_depth, deep_multiplier, deep_method, keys)
    bad = bad.filter("bad").select(*keys, "dive", F.lit(True).alias("_bad"))
    s2 = join_small(s1, bad, [*keys, "dive"], "left").withColumn("_x2", F.when(F.col("_bad").isNull(), F.col("_x1")))
    beta = F.col("_x2") if dark is None or scale is None else scale_and_offset(F.col("_x2"), dark, scale)
    s3 = s2.withColumn("_bbp", total_backscatter(beta, F.col("_beta_sw"), F.col("_b_sw"), xfactor))
    s4 = Q.subtract_dark(s3, "_bbp", (200.0, 400.0), "bbp", keys)
    ds = Q.despike(s4, "bbp", spike_method, spike_window, keys, carry=["dive", "depth", "bb_raw", "salinity_assumed", *carry], keep_nulls=True)
    return ds.withColumnsRenamed({"x": "bbp", "baseline": "bbp_baseline", "spike": "bbp_spikes"})


def qc_backscatter(spark: SparkSession, root: str) -> DataFrame:
    """Particulate backscatter (700 nm) baseline and spikes per deployment.

    The recorded backscatter is already in physical units, so the factory
    scaling stage is skipped.
    """
    return backscatter_chain(optical_rows(spark, root)).select(
        *KEYS, "time", "dive", "depth", "bb_raw", "bbp", "bbp_baseline", "bbp_spikes", "salinity_assumed"
    )


def fluorescence_baseline(
    rows: DataFrame,
    x: str = "sci_flbbcd_chlor_units",
    dark: float | None = None,
    scale: float | None = None,
    profiles_ref_depth: float = 300.0,
    deep_method: str = "mean",
    deep_multiplier: float = 1.0,
    spike_window: int = 11,
    spike_method: str = "median",
) -> DataFrame:
    """Chlorophyll fluorescence with bad dives removed, dark count subtracted and spikes removed.

    ``rows`` hold the backscatter baseline of their time as ``bbp_baseline``. Returns every row with ``flr_raw``, the despiked
    ``flr`` and that baseline as ``bbp``, ready for the quenching correction.
    """
    keys = list(KEYS)
    base = rows.select(*keys, "time", "dive", "depth", "lat", "lon", F.col(x).alias("flr_raw"), F.col("bbp_baseline").alias("bbp"))
    bad = Q.find_bad_profiles(base, "flr_raw", profiles_ref_depth, deep_multiplier, deep_method, keys)
    bad = bad.filter("bad").select(*keys, "dive", F.lit(True).alias("_bad"))
    s1 = join_small(base, bad, [*keys, "dive"], "left").withColumn("_x1", F.when(F.col("_bad").isNull(), F.col("flr_raw")))
    if dark is not None and scale is not None:
        s1 = s1.withColumn("_x1", scale_and_offset(F.col("_x1"), dark, scale))
    s2 = Q.subtract_dark(s1, "_x1", (300.0, 400.0), "_x2", keys)
    carried = ["dive", "depth", "lat", "lon", "flr_raw", "bbp"]
    ds = Q.despike(s2, "_x2", spike_method, spike_window, keys, carry=carried, keep_nulls=True)
    return ds.select(*keys, "time", "dive", "depth", "lat", "lon", "flr_raw", F.col("baseline").alias("flr"), "bbp")


def qc_fluorescence(spark: SparkSession, root: str, night_day_group: bool = False) -> DataFrame:
    """Fluorescence corrected for dark count, spikes and daytime quenching, with the quenched layer depth.

    Polar deployments often have no dark nights to compare with; coastal ones, which have
    their own tables, do.  Backscatter is computed first and stays with its row, so no two series are joined on time.
    """
    rows = optical_rows(spark, root, ("glider", "coast"))
    # fences over all depths would take a productive surface layer, where quenching happens, for outliers
    bb = backscatter_chain(rows, iqr=None, carry=["lat", "lon", "sci_flbbcd_chlor_units"])
    q = correct_quenching(fluorescence_baseline(bb.checkpoint()), KEYS, night_day_group, carry=["flr_raw"])
    return q.select(*KEYS, "time", "dive", "depth", "flr_raw", "flr", "flr_qnch", "quench_depth", "is_day", "no_night")


def factory_light(signal: DataFrame, volts: str = "par_volts", responsivity: float = 6.202e-4, dark_millivolts: float = 10.8) -> DataFrame:
    """Add ``par``, the light that a sensor's output stands for by its factory sheet (see ``par_from_signal``)."""
    return signal.withColumn("par", par_from_signal(F.col(volts), responsivity, dark_millivolts))


def par_factory_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Light of every reading of sensors that log volts, by their factory calibration.

    Lines without a time or reading give no row; of lines at one time the last in source order counts.
    """
    use_utc(spark)
    signal = dedup_keep_last(drop_epoch_zero(nan_as_null(read_table(spark, root, "light_signal"))))
    return factory_light(signal.filter(F.col("sci_satpar_volts").isNotNull()), volts="sci_satpar_volts")
