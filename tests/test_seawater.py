"""Seawater formulas at the check values published with them (UNESCO 1983)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glissade.functions import seawater as W


@pytest.mark.parametrize(
    "formula,arguments,value,tolerance",
    [
        (W.depth_from_pressure, (10000.0, 30.0), 9712.653, 1e-3),
        (W.salinity_from_ratio, (1.888091, 40.0, 10000.0), 40.0, 1e-4),
        (W.density, (35.0, 25.0, 10000.0), 1062.53817, 1e-4),
        (W.sound_speed, (40.0, 40.0, 10000.0), 1731.995, 1e-3),
    ],
)
def test_formula_gives_its_check_value(spark, formula, arguments, value, tolerance):
    assert abs(spark.range(1).select(formula(*map(F.lit, arguments))).first()[0] - value) < tolerance


def test_potential_temperature_gives_its_check_value(spark):
    row = spark.createDataFrame([(40.0, 40.0, 10000.0)], "s double, t double, p double")
    assert abs(W.with_potential_temperature(row, "s", "t", "p", "theta").first().theta - 36.89073) < 1e-5
