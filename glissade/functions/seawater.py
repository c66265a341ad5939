"""Seawater properties as Spark column expressions (UNESCO 1983, Fofonoff and Millard).

The formulas use IPTS-68 temperature; ``t68`` converts ITS-90 readings.  Long
polynomials are written in Horner form.  Check values (UNESCO 1983):

* depth 9712.653 m at 10000 dbar, latitude 30
* practical salinity 40.0000 for conductivity ratio 1.888091 at 40 degC, 10000 dbar
* density 1062.53817 kg/m3 at S 35, 25 degC, 10000 dbar
* sound speed 1731.995 m/s at S 40, 40 degC, 10000 dbar
* potential temperature 36.89073 degC at S 40, 40 degC, 10000 dbar (reference 0)
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conductivity of standard seawater (S 35, 15 degC, 0 dbar) in S/m.
C3515 = 4.2914


def horner(x: Column, coeffs) -> Column:
    """c0 + c1 x + c2 x^2 + ... evaluated in Horner form."""
    acc = F.lit(float(coeffs[-1]))
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(float(c))
    return acc


def t68(t90: Column) -> Column:
    return t90 * F.lit(1.00024)


def depth_from_pressure(p: Column, lat: Column) -> Column:
    """Depth in metres from pressure (dbar) and latitude (degrees)."""
    x = F.pow(F.sin(F.radians(lat)), 2)
    g = F.lit(9.780318) * (1 + (F.lit(5.2788e-3) + F.lit(2.36e-5) * x) * x) + F.lit(1.092e-6) * p
    num = ((((F.lit(-1.82e-15) * p + F.lit(2.279e-10)) * p - F.lit(2.2512e-5)) * p + F.lit(9.72659)) * p)
    return num / g


# PSS-78 coefficients (UNESCO 1983).
_A = (0.0080, -0.1692, 25.3851, 14.0941, -7.0261, 2.7081)
_B = (0.0005, -0.0056, -0.0066, -0.0375, 0.0636, -0.0144)
_C = (0.6766097, 2.00564e-2, 1.104259e-4, -6.9698e-7, 1.0031e-9)
_D = (3.426e-2, 4.464e-4, 4.215e-1, -3.107e-3)
_E = (2.070e-5, -6.370e-10, 3.989e-15)
_K = 0.0162


def salinity_from_ratio(r: Column, t: Column, p: Column) -> Column:
    """Practical salinity from conductivity ratio R, IPTS-68 temperature and pressure (dbar)."""
    rt_ = horner(t, _C)
    rp = 1 + p * (F.lit(_E[0]) + F.lit(_E[1]) * p + F.lit(_E[2]) * p * p) / (
        1 + F.lit(_D[0]) * t + F.lit(_D[1]) * t * t + (F.lit(_D[2]) + F.lit(_D[3]) * t) * r
    )
    big_rt = r / (rp * rt_)
    sq = F.sqrt(big_rt)
    poly_a = horner(sq, _A)
    poly_b = horner(sq, _B)
    return poly_a + (t - 15) / (1 + F.lit(_K) * (t - 15)) * poly_b


def practical_salinity(cond: Column, t: Column, p: Column) -> Column:
    """Practical salinity from conductivity (S/m), temperature (ITS-90 degC) and pressure (dbar)."""
    return salinity_from_ratio(cond / F.lit(C3515), t68(t), p)


def density_surface(s: Column, t: Column) -> Column:
    """EOS-80 density at zero pressure (IPTS-68 temperature)."""
    rho_w = horner(t, (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9))
    a = horner(t, (0.824493, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9))
    b = horner(t, (-5.72466e-3, 1.0227e-4, -1.6546e-6))
    return rho_w + a * s + b * F.pow(s, 1.5) + F.lit(4.8314e-4) * s * s


def secant_bulk_modulus(s: Column, t: Column, p_bar: Column) -> Column:
    kw = horner(t, (19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5))
    k0 = kw + horner(t, (54.6746, -0.603459, 1.09987e-2, -6.1670e-5)) * s + horner(
        t, (7.944e-2, 1.6483e-2, -5.3009e-4)
    ) * F.pow(s, 1.5)
    aw = horner(t, (3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7))
    a = aw + horner(t, (2.2838e-3, -1.0981e-5, -1.6078e-6)) * s + F.lit(1.91075e-4) * F.pow(s, 1.5)
    bw = horner(t, (8.50935e-5, -6.12293e-6, 5.2787e-8))
    b = bw + horner(t, (-9.9348e-7, 2.0816e-8, 9.1697e-10)) * s
    return k0 + a * p_bar + b * p_bar * p_bar


def density(s: Column, t: Column, p: Column) -> Column:
    """EOS-80 in-situ density (kg/m3); IPTS-68 temperature, pressure in dbar."""
    p_bar = p / 10.0
    return density_surface(s, t) / (1 - p_bar / secant_bulk_modulus(s, t, p_bar))


def sound_speed(s: Column, t: Column, p: Column) -> Column:
    """Chen and Millero (1977) sound speed (m/s); IPTS-68 temperature, pressure in dbar."""
    pb = p / 10.0
    cw = (
        horner(t, (1402.388, 5.03711, -5.80852e-2, 3.3420e-4, -1.47800e-6, 3.1464e-9))
        + horner(t, (0.153563, 6.8982e-4, -8.1788e-6, 1.3621e-7, -6.1185e-10)) * pb
        + horner(t, (3.1260e-5, -1.7107e-6, 2.5974e-8, -2.5335e-10, 1.0405e-12)) * pb * pb
        + horner(t, (-9.7729e-9, 3.8504e-10, -2.3643e-12)) * pb * pb * pb
    )
    a = (
        horner(t, (1.389, -1.262e-2, 7.164e-5, 2.006e-6, -3.21e-8))
        + horner(t, (9.4742e-5, -1.2580e-5, -6.4885e-8, 1.0507e-8, -2.0122e-10)) * pb
        + horner(t, (-3.9064e-7, 9.1041e-9, -1.6002e-10, 7.988e-12)) * pb * pb
        + horner(t, (1.100e-10, 6.649e-12, -3.389e-13)) * pb * pb * pb
    )
    b = F.lit(-1.922e-2) - F.lit(4.42e-5) * t + (F.lit(7.3637e-5) + F.lit(1.7945e-7) * t) * pb
    d = F.lit(1.727e-3) - F.lit(7.9836e-6) * pb
    return cw + a * s + b * F.pow(s, 1.5) + d * s * s


def adiabatic_lapse_rate(s: Column, t: Column, p: Column) -> Column:
    """Adiabatic temperature gradient (degC/dbar), Bryden (1973)."""
    ds = s - 35.0
    return (
        (
            ((F.lit(-2.1687e-16) * t + F.lit(1.8676e-14)) * t - F.lit(4.6206e-13)) * p
            + ((F.lit(2.7759e-12) * t - F.lit(1.1351e-10)) * ds + ((F.lit(-5.4481e-14) * t + F.lit(8.733e-12)) * t - F.lit(6.7795e-10)) * t + F.lit(1.8741e-8))
        )
        * p
        + (F.lit(-4.2393e-8) * t + F.lit(1.8932e-6)) * ds
        + ((F.lit(6.6228e-10) * t - F.lit(6.836e-8)) * t + F.lit(8.5258e-6)) * t
        + F.lit(3.5803e-5)
    )


def potential_temperature_steps(s: str, t: str, p: str, pr: float = 0.0, prefix: str = "_th") -> list[tuple[str, Column]]:
    """Fourth-order Runge-Kutta integration of the lapse rate from p to pr, as staged columns.

    Returns (name, expression) pairs to add in order; the last one is the
    potential temperature.  Staging keeps each expression tree small.
    """
    S, T, P = F.col(s), F.col(t), F.col(p)
    h = F.lit(pr) - P
    q = math.sqrt(2.0)
    steps = []
    steps.append((f"{prefix}_xk1", h * adiabatic_lapse_rate(S, T, P)))
    steps.append((f"{prefix}_t1", T + 0.5 * F.col(f"{prefix}_xk1")))
    steps.append((f"{prefix}_xk2", h * adiabatic_lapse_rate(S, F.col(f"{prefix}_t1"), P + 0.5 * h)))
    steps.append((f"{prefix}_t2", F.col(f"{prefix}_t1") + (1 - 1 / q) * (F.col(f"{prefix}_xk2") - F.col(f"{prefix}_xk1"))))
    steps.append((f"{prefix}_q2", (2 - q) * F.col(f"{prefix}_xk2") + (-2 + 3 / q) * F.col(f"{prefix}_xk1")))
    steps.append((f"{prefix}_xk3", h * adiabatic_lapse_rate(S, F.col(f"{prefix}_t2"), P + 0.5 * h)))
    steps.append((f"{prefix}_t3", F.col(f"{prefix}_t2") + (1 + 1 / q) * (F.col(f"{prefix}_xk3") - F.col(f"{prefix}_q2"))))
    steps.append((f"{prefix}_q3", (2 + q) * F.col(f"{prefix}_xk3") + (-2 - 3 / q) * F.col(f"{prefix}_q2")))
    steps.append((f"{prefix}_xk4", h * adiabatic_lapse_rate(S, F.col(f"{prefix}_t3"), P + h)))
    steps.append((f"{prefix}", F.col(f"{prefix}_t3") + (F.col(f"{prefix}_xk4") - 2 * F.col(f"{prefix}_q3")) / 6))
    return steps


def with_potential_temperature(df, s: str, t: str, p: str, out: str, pr: float = 0.0):
    """Add potential temperature ``out`` (IPTS-68 in, IPTS-68 out) referred to pressure ``pr``."""
    steps = potential_temperature_steps(s, t, p, pr, prefix="_th")
    for name, expr in steps:
        df = df.withColumn(name, expr)
    df = df.withColumn(out, F.col("_th"))
    return df.drop(*[n for n, _ in steps])


# Garcia and Gordon (1992) oxygen solubility, Benson and Krause fit, mL/L.
_GG_A = (2.00907, 3.22014, 4.0501, 4.94457, -0.256847, 3.88767)
_GG_B = (-0.00624523, -0.00737614, -0.010341, -0.00817083)
_GG_C0 = -4.88682e-7

# One mL/L of oxygen in micromoles per litre.
UMOL_PER_ML = 44.66


def oxygen_solubility(t: Column, s: Column) -> Column:
    """Oxygen solubility (mL/L) at temperature ``t`` (degC) and salinity ``s``."""
    ts = F.log((F.lit(298.15) - t) / (F.lit(273.15) + t))
    return F.exp(horner(ts, _GG_A) + s * horner(ts, _GG_B) + F.lit(_GG_C0) * s * s)
