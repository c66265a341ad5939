"""Optical chains: planted quenching is corrected; baseline plus spikes equals the input."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from glissade.functions.optics import par_from_signal, solar_elevation, total_backscatter
from glissade.operators.optics import correct_quenching


def _planted(spark):
    rows = []
    # made-up profiles at the equator on the meridian: midnight is night, noon is day;
    # fluorescence/backscatter is constant, and day values above 20 m are quenched
    for day in range(3):
        base = dt.datetime(2024, 3, 20 + day)
        for hour, dive in ((0, 2 * day + 1.0), (12, 2 * day + 1.5)):
            for z in range(60):
                t = base + dt.timedelta(hours=hour, seconds=z * 10)
                flr = 1.0 if (hour == 0 or z >= 20) else 0.4 + 0.6 * z / 20
                rows.append(("g", "rt", t, dive, float(z), flr, 0.002, 0.0, 0.0))
    schema = "deployment string, mode string, time timestamp, dive double, depth double, flr double, bbp double, lat double, lon double"
    return spark.createDataFrame(rows, schema)


def test_planted_quenching_is_corrected(spark):
    out = correct_quenching(_planted(spark), night_day_group=True).toPandas()
    day = out[out.is_day.eq(True)]
    assert set(day.quench_depth.dropna()) == {20.0}
    assert (day.flr_qnch - 1.0).abs().max() < 1e-12
    night = out[out.is_day.eq(False)]
    assert (night.flr_qnch == night.flr).all()


def test_the_suns_height_is_stored_once(spark, capsys):
    """The passes over the rows read it and do not work it out again in their filters."""
    correct_quenching(_planted(spark)).explain(mode="extended")
    assert "ASIN" not in capsys.readouterr().out.upper()


def test_no_night_returns_input(spark):
    df = _planted(spark).filter(F.hour("time") == 12)
    out = correct_quenching(df).toPandas()
    assert out.no_night.all()
    assert (out.flr_qnch == out.flr).all()


def test_solar_elevation_noon_and_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 20, 12, 7), 0.0, 0.0), (dt.datetime(2024, 3, 20, 0, 7), 0.0, 0.0)],
        "time timestamp, lat double, lon double",
    )
    noon, midnight = [r[0] for r in df.select(solar_elevation(F.col("time"), F.col("lat"), F.col("lon"))).collect()]
    assert noon > 85 and midnight < -85


def test_total_backscatter_and_factory_light(spark):
    beta = total_backscatter(F.lit(0.002), F.lit(0.0001), F.lit(0.0007), 1.1)
    light = par_from_signal(F.lit(1.2512), 6.202e-4, 10.8)
    b, par = spark.range(1).select(beta, light).first()
    assert abs(b - (2 * 3.141592653589793 * 1.1 * 0.0019 + 0.00035)) < 1e-15
    assert abs(par - 2000.0) < 1e-9


def test_every_light_reading_is_scaled_once(spark, odd):
    from glissade.plans.optics import par_factory_scaling

    raw = spark.read.parquet(f"{odd}/light_signal.parquet").toPandas()
    raw = raw[raw.time.notna() & (raw.time != raw.time.dt.floor("D").where(raw.time.dt.year == 1970))]
    last = raw.sort_values(["source_file", "line_no"]).drop_duplicates(["deployment", "mode", "time"], keep="last")
    want = last.dropna(subset=["sci_satpar_volts"])
    got = par_factory_scaling(spark, odd).toPandas()
    assert len(got) == len(want) > 0
    assert abs(got.par.sum() - ((want.sci_satpar_volts - 0.0108) / 6.202e-4).sum()) < 1e-6 * len(want)


def test_backscatter_baseline_plus_spikes(spark, sf001):
    from glissade.plans.optics import qc_backscatter

    pdf = qc_backscatter(spark, sf001).toPandas().dropna(subset=["bbp"])
    assert len(pdf) > 0
    assert ((pdf.bbp_baseline + pdf.bbp_spikes - pdf.bbp).abs() < 1e-12).all()
    assert (pdf.bbp_spikes >= -1e-15).all()


def test_coastal_days_are_corrected_with_their_nights(spark, sf001):
    from glissade.plans.optics import qc_fluorescence

    pdf = qc_fluorescence(spark, sf001).toPandas()
    assert not pdf.duplicated(["deployment", "mode", "time"]).any()
    assert pdf.quench_depth.notna().any()
    corrected = pdf.dropna(subset=["flr"])
    assert (corrected.flr_qnch >= corrected.flr).all()
    shallow = corrected.is_day.eq(True) & (corrected.depth <= corrected.quench_depth)
    assert (corrected.flr_qnch > corrected.flr)[shallow].any()
    assert (corrected.flr_qnch == corrected.flr)[~shallow].all()


def _good_dives(group, x, centre):
    """Rows of dives whose mean below 300 m is not above the centre of all by over one deviation."""
    deep = group[group[x].notna() & (group.depth > 300)].groupby("dive")[x].mean()
    limit = (deep.median() if centre == "median" else deep.mean()) + deep.std(ddof=0)
    return ~group.dive.isin(deep.index[deep > limit * (1 + 1e-9)])


def _without_dark(x, depth, top):
    band = x[depth.between(top, 400)].dropna()
    return (x - band.quantile(0.95)).clip(lower=0) if len(band) else x


@pytest.fixture(scope="module")
def optical(spark, sf001):
    from glissade.plans.optics import optical_rows

    return optical_rows(spark, sf001, ("glider", "coast"))


def test_backscatter_equals_pandas(optical):
    from glissade.plans.optics import backscatter_chain

    want = []
    for _, g in optical.toPandas().sort_values("time").groupby(["deployment", "mode"]):
        x = g.sci_flbbcd_bb_units
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        g["x"] = x.where(x.between(q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)))
        g["x"] = g.x.where(_good_dives(g, "x", "median"))
        angle = 1 + np.cos(np.radians(124)) ** 2 * 0.91 / 1.09
        water = 1.38e-4 * 1.4**-4.32 * angle * (1 + 0.3 * g.salinity.fillna(35) / 37)
        total = 2 * np.pi * 1.076 * (g.x - water) + 0.0029308 * 1.4**-4.24 / 2
        g["bbp"] = _without_dark(total, g.depth, 200)
        some = g.bbp.dropna()
        rolled = some.rolling(11, center=True, min_periods=1)
        g["bbp_baseline"] = rolled.min().rolling(11, center=True, min_periods=1).max()
        want.append(g)
    _assert_same(backscatter_chain(optical), pd.concat(want), ["bbp", "bbp_baseline"])


def test_fluorescence_equals_pandas(optical):
    from glissade.plans.optics import fluorescence_baseline

    want = []
    for _, g in optical.toPandas().sort_values("time").groupby(["deployment", "mode"]):
        x = g.sci_flbbcd_chlor_units
        x = _without_dark(x.where(_good_dives(g, "sci_flbbcd_chlor_units", "mean")), g.depth, 300)
        g["flr"] = x.dropna().rolling(11, center=True, min_periods=1).median()
        want.append(g.assign(bbp=g.salinity))
    found = fluorescence_baseline(optical.withColumn("bbp_baseline", F.col("salinity")))
    _assert_same(found, pd.concat(want), ["flr", "bbp"])


def _assert_same(found, want, columns):
    order = ["deployment", "mode", "time"]
    got, want = found.toPandas().sort_values(order), want.sort_values(order)
    assert len(got) == len(want) > 0 and (got.time.to_numpy() == want.time.to_numpy()).all()
    for c in columns:
        assert got[c].notna().sum() > 1000
        np.testing.assert_allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-7, atol=1e-10)


def test_optical_series_are_not_joined_on_time(optical):
    from glissade.plans.optics import backscatter_chain, fluorescence_baseline

    chain = backscatter_chain(optical, carry=["lat", "lon", "sci_flbbcd_chlor_units"])
    for df in (chain, fluorescence_baseline(chain)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Join" in line and "time#" in line]
