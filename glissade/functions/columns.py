"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor columns of the loaded observation table, in table order.
SENSORS = (
    "latitude",
    "longitude",
    "m_gps_lat",
    "m_gps_lon",
    "c_wpt_lat",
    "c_wpt_lon",
    "depth",
    "m_depth",
    "m_heading",
    "m_pitch",
    "m_roll",
    "sci_water_cond",
    "sci_water_temp",
    "sci_water_pressure",
    "salinity",
    "density",
    "sci_flbbcd_bb_units",
    "sci_flbbcd_chlor_units",
    "sci_flbbcd_cdom_units",
    "sci_flbbcd_therm",
    "sci_oxy4_oxygen",
    "sci_oxy4_saturation",
    "sci_oxy4_temp",
    "sci_satpar_par",
    "m_final_water_vx",
    "m_final_water_vy",
)

# Identity columns of an observation row.
OBS_KEYS = ("deployment", "mode", "time", "segment", "source_file", "line_no")

# Projects whose deployments are archived.
PROJECTS = ("FREEBYRD", "REFOCUS", "SANDIEGO")

# Observation modes.
MODES = ("delayed", "rt")


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value: turn it into NULL so it cannot win comparisons."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def epoch_micros(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c)


def decimal_degrees(packed: Column | str, limit: float) -> Column:
    """Packed ``±DDMM.mmmm`` degrees-minutes to decimal degrees; NULL beyond ``limit``."""
    v = F.col(packed) if isinstance(packed, str) else packed
    a = F.abs(v)
    dec = F.signum(v) * (F.floor(a / 100.0) + (a % 100.0) / 60.0)
    return F.when(F.abs(dec) <= limit, dec)


def season_label(project: Column, year: Column, month: Column, split_project: str = "FREEBYRD") -> Column:
    """Storage season: austral seasons ``YYYY-YY`` for ``split_project``, calendar year otherwise.

    Months 1-7 belong to the season that began the year before.  A year or month
    that is no number gives NULL.
    """
    y, m = year.try_cast("int"), month.try_cast("int")
    first = F.when(m <= 7, y - 1).when(m > 7, y)
    austral = F.when(first.isNotNull(), F.format_string("%d-%02d", first, (first + 1) % 100))
    return F.when(project == F.lit(split_project), austral).otherwise(y.cast("string"))


def basename(path: Column | str) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def dirname(path: Column | str) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def micros_to_timestamp(us: Column) -> Column:
    return F.timestamp_micros(us.cast("long"))
