"""Optical and solar column expressions.

Seawater scattering follows the approximation used with ECO backscatter
meters: the volume scattering of seawater at angle theta and wavelength
lambda is 1.38e-4 (lambda/500)^-4.32 (1 + 0.3 S/37)
(1 + cos^2(theta) (1 - d)/(1 + d)) with depolarisation d = 0.09, and total
scattering of seawater 0.0029308 (lambda/500)^-4.24.  It ignores the small
temperature dependence of the fuller molecular-scattering models; pass
``beta_sw`` and ``b_sw`` columns to use another model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depolarisation ratio of seawater scattering.
DEPOLARISATION = 0.09


def beta_seawater(theta_deg: float, wavelength_nm: float, salinity: Column) -> Column:
    """Volume scattering function of seawater (m^-1 sr^-1) at one angle and wavelength."""
    d = DEPOLARISATION
    shape = 1 + math.cos(math.radians(theta_deg)) ** 2 * (1 - d) / (1 + d)
    return F.lit(1.38e-4 * (wavelength_nm / 500.0) ** -4.32 * shape) * (1 + 0.3 * salinity / 37.0)


def b_seawater(wavelength_nm: float) -> float:
    """Total scattering coefficient of seawater (m^-1)."""
    return 0.0029308 * (wavelength_nm / 500.0) ** -4.24


def total_backscatter(beta: Column, beta_sw: Column, b_sw: Column, xfactor: float = 1.076) -> Column:
    """Total backscatter: particles, 2 pi chi (beta - beta_sw), and seawater, half of its scattering b_sw."""
    return F.lit(2 * math.pi * xfactor) * (beta - beta_sw) + b_sw / 2


def scale_and_offset(counts: Column, dark: float, scale: float) -> Column:
    """Factory calibration: scale x (counts - dark)."""
    return F.lit(scale) * (counts - F.lit(dark))


def par_from_signal(volts: Column, responsivity: float = 6.202e-4, dark_millivolts: float = 10.8) -> Column:
    """Light (umol m-2 s-1) from a light sensor's output, by its factory sheet.

    ``responsivity`` is the output in volts per light unit under water and
    ``dark_millivolts`` the output without light.
    """
    return scale_and_offset(volts, dark_millivolts / 1000.0, 1.0 / responsivity)


def solar_elevation(time: Column, lat: Column, lon: Column) -> Column:
    """Solar elevation angle (degrees) from UTC time and position (NOAA approximation)."""
    doy = F.dayofyear(time)
    hours = F.hour(time) + F.minute(time) / 60.0 + F.second(time) / 3600.0
    g = F.lit(2 * math.pi / 365.0) * (doy - 1 + (hours - 12) / 24.0)
    decl = (
        0.006918
        - 0.399912 * F.cos(g)
        + 0.070257 * F.sin(g)
        - 0.006758 * F.cos(2 * g)
        + 0.000907 * F.sin(2 * g)
        - 0.002697 * F.cos(3 * g)
        + 0.00148 * F.sin(3 * g)
    )
    eqtime = 229.18 * (
        0.000075 + 0.001868 * F.cos(g) - 0.032077 * F.sin(g) - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g)
    )
    solar_minutes = hours * 60 + eqtime + 4 * lon
    ha = F.radians(solar_minutes / 4 - 180)
    phi = F.radians(lat)
    cos_zen = F.sin(phi) * F.sin(decl) + F.cos(phi) * F.cos(decl) * F.cos(ha)
    return F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_zen))))
