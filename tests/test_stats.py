"""Exact quantiles by sketch-and-refine equal the linear-interpolation definition."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from glissade.operators.stats import exact_quantiles


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_exact_quantiles_match_numpy(spark, data):
    # groups both below and above the sketch accuracy (50), so both paths run
    groups = data.draw(st.lists(st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=400), min_size=1, max_size=3))
    groups.append(data.draw(st.lists(st.integers(-20, 20).map(float), min_size=60, max_size=400)))
    # many ties in one group: a hot constant value
    groups.append([5.0] * 200 + [1.0, 9.0])
    rows = [(f"g{i}", v) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.k: r._q for r in exact_quantiles(df, ["k"], "v", probs, accuracy=50).collect()}
    for i, g in enumerate(groups):
        want = np.percentile(np.array(g), [p * 100 for p in probs])
        assert np.allclose(got[f"g{i}"], want, rtol=0, atol=1e-9), (g, got[f"g{i}"], want)


def test_nulls_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "k string, v double")
    got = {r.k: r._q for r in exact_quantiles(df, ["k"], "v", [0.5]).collect()}
    assert got == {"a": [2.0]}
