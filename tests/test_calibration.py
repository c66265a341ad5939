"""Huber calibration: optimality of the fit and the bottle matching rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from glissade.operators.calibration import huber_fit, huber_objective
from glissade.plans.calibration import calibrate, match_bottles


def test_huber_fit_is_the_minimum():
    rng = np.random.default_rng(7)
    x = rng.uniform(33.5, 34.8, 40)
    y = 0.1 + 0.997 * x + rng.normal(0, 0.005, 40)
    y[:4] += np.array([0.3, -0.25, 0.4, 0.2])  # planted outliers
    a, b, s = huber_fit(x, y)
    best = huber_objective(a, b, s, x, y, 1.5, 1e-4)
    for da, db, ds in itertools.product((-1e-4, 0, 1e-4), (-1e-5, 0, 1e-5), (-1e-5, 0, 1e-5)):
        assert huber_objective(a + da, b + db, s + ds, x, y, 1.5, 1e-4) >= best - 1e-12
    assert abs(b - 0.997) < 0.01


def test_huber_recovers_planted_line():
    x = np.linspace(30, 35, 25)
    y = 2.0 + 0.94 * x
    y[3] += 5.0  # one gross outlier
    a, b, _ = huber_fit(x, y)
    assert abs(a - 2.0) < 1e-3 and abs(b - 0.94) < 1e-4


def _brute_match(bottles, rows, by, max_diff, minutes):
    """(cast, level) to (status, glider time), by looking at every row of every bottle."""
    out = {}
    for b in bottles:
        dep, cast, stamp, sal = b[0], b[1], b[2], b[5]
        level = b[3] if by == "depth" else b[4]
        mine = [r for r in rows if r[0] == dep and r[6] is not None]
        mine = [r for r in mine if r[1] == ("delayed" if any(m[1] == "delayed" for m in mine) else "rt")]
        try:
            t = dt.datetime.strptime(stamp, "%d/%m/%Y %H:%M")
        except ValueError:
            out[cast, level] = ("unreadable", None)
            continue
        near = min(mine, key=lambda r: (abs(r[3] - t), r[3]), default=None)
        if sal is None or math.isnan(sal):
            out[cast, level] = ("no_value", None)
        elif near is None or abs(near[3] - t) > dt.timedelta(minutes=minutes):
            out[cast, level] = ("no_dive", None)
        else:
            at = 4 if by == "depth" else 5
            best = min((r for r in mine if r[2] == near[2]), key=lambda r: (abs(r[at] - level), r[3]))
            out[cast, level] = ("matched", best[3]) if abs(best[at] - level) <= max_diff else ("too_far", None)
    return out


@pytest.mark.parametrize("by,max_diff", [("depth", 5.0), ("density", 0.25)])
def test_bottles_match_like_brute_force(spark, by, max_diff):
    rng, t0 = random.Random(3), dt.datetime(2024, 1, 1)
    rows, bottles = [], []
    for dep, modes in (("a", ("rt", "delayed")), ("b", ("rt",)), ("c", ("rt",))):
        for mode, dive, i in itertools.product(modes, range(6), range(20)):
            t = t0 + dt.timedelta(minutes=200 * dive + 2 * i)
            # whole numbers give plenty of ties
            rows.append((dep, mode, dive + 1.0, t, float(rng.randrange(60)), 1027 + rng.randrange(8) / 8, rng.choice([None, 34.0, 34.5])))
        for cast in range(40):
            t = t0 + dt.timedelta(minutes=rng.randrange(-200, 1500))
            stamp = t.strftime(rng.choice(["%d/%m/%Y %H:%M"] * 6 + ["%Y-%m-%d %H:%M"]))
            sal = rng.choice([34.2] * 6 + [None, math.nan])
            bottles.append((dep, cast, stamp, float(rng.randrange(70)), 1027 + rng.randrange(12) / 8, sal))
    bottles.append(("none", 1, "01/01/2024 00:00", 1.0, 1027.0, 34.0))
    schema = "deployment string, mode string, dive double, time timestamp, depth double, density double, x_qc double"
    table = spark.createDataFrame(bottles + bottles[:5], "deployment string, cast_id long, datetime string, depth double, density double, sal double")
    found = match_bottles(table, spark.createDataFrame(rows, schema), by, max_diff).collect()
    assert len(found) == len(bottles)
    for dep in ("a", "b", "c", "none"):
        want = _brute_match([b for b in bottles if b[0] == dep], rows, by, max_diff, 120)
        got = {(r.cast_id, r[f"bottle_{by}"]): (r.status, r.glider_time) for r in found if r.deployment == dep}
        assert got == want
    assert {r.status for r in found} == {"unreadable", "no_value", "no_dive", "too_far", "matched"}


def test_a_failed_fit_spares_other_deployments(spark):
    # an infinite reading has no least-squares line
    pairs = [("good", 34.0 + i, 34.5 + i, "matched") for i in range(5)] + [("bad", x, 34.0, "matched") for x in (34.0, 35.0, math.inf)]
    pairs = spark.createDataFrame(pairs, "deployment string, glider_salinity double, sal double, status string")
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(d, "rt", t, 35.0) for d in ("good", "bad")], "deployment string, mode string, time timestamp, x_qc double")
    found = {r.deployment: r for r in calibrate(rows, pairs).collect()}
    assert abs(found["good"].salinity_cal - 35.5) < 1e-3
    assert found["bad"].n_pairs == 3 and found["bad"].salinity_cal is None


def test_deployments_with_too_few_pairs_are_left_out(spark):
    pairs = [("good", 34.0 + i, 34.5 + i, "matched") for i in range(5)] + [("few", 34.0 + i, 34.0, "matched") for i in range(2)]
    pairs = spark.createDataFrame(pairs, "deployment string, glider_salinity double, sal double, status string")
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(d, "rt", t, 35.0) for d in ("good", "few")], "deployment string, mode string, time timestamp, x_qc double")
    assert [(r.deployment, r.n_pairs) for r in calibrate(rows, pairs).collect()] == [("good", 5)]


def test_bottle_calibration_runs_on_tables(spark, sf001):
    from glissade.plans.calibration import bottle_calibration

    df = bottle_calibration(spark, sf001)
    assert df.columns == ["deployment", "mode", "time", "salinity_qc", "intercept", "slope", "n_pairs", "salinity_cal"]
    assert all(r.n_pairs >= 3 for r in df.select("n_pairs").distinct().collect())
