"""Derived physical variables and per-deployment reports over the cleaned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions import seawater as SW
from glissade.functions.columns import SENSORS
from glissade.operators.series import Anchor, nearest_anchors, with_time_bucket
from glissade.plans.timeseries import CLEANED_SERIES_SQL, INTERPOLATE_POSITION_SQL, cleaned, navigation_series
from glissade.session import use_utc
from glissade.sources.tables import read_table

KEYS = ("deployment", "mode")


def oxygen_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Oxygen in mL/L, percent saturation and apparent oxygen utilisation from the optode."""
    x = cleaned(spark, root, columns=["sci_oxy4_oxygen", "sci_water_temp", "salinity"], interpolate={}).filter(
        F.col("sci_oxy4_oxygen").isNotNull() & F.col("sci_water_temp").isNotNull() & F.col("salinity").isNotNull()
    )
    o2 = F.col("sci_oxy4_oxygen") / F.lit(SW.UMOL_PER_ML)
    x = x.select(*KEYS, "time", o2.alias("o2_mll"), SW.oxygen_solubility(F.col("sci_water_temp"), F.col("salinity")).alias("sol_mll"))
    return x.select(
        *KEYS,
        "time",
        "o2_mll",
        "sol_mll",
        (100.0 * F.col("o2_mll") / F.col("sol_mll")).alias("o2_pct"),
        ((F.col("sol_mll") - F.col("o2_mll")) * F.lit(SW.UMOL_PER_ML)).alias("aou_umol"),
    )


OXYGEN_METRICS_SQL = f"""
WITH r AS (SELECT deployment, mode, time, sci_oxy4_oxygen / 44.66 AS o2_mll,
                  ln((298.15 - sci_water_temp) / (273.15 + sci_water_temp)) AS ts, salinity AS s
           FROM ({CLEANED_SERIES_SQL})
           WHERE sci_oxy4_oxygen IS NOT NULL AND sci_water_temp IS NOT NULL AND salinity IS NOT NULL),
v AS (SELECT *, exp(2.00907 + 3.22014 * ts + 4.0501 * ts ^ 2 + 4.94457 * ts ^ 3 - 0.256847 * ts ^ 4
                    + 3.88767 * ts ^ 5 + s * (-0.00624523 - 0.00737614 * ts - 0.010341 * ts ^ 2
                    - 0.00817083 * ts ^ 3) - 4.88682e-7 * s ^ 2) AS sol_mll FROM r)
SELECT deployment, mode, time, o2_mll, sol_mll, 100 * o2_mll / sol_mll AS o2_pct,
       (sol_mll - o2_mll) * 44.66 AS aou_umol FROM v
"""


def depth_from_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Depth (m) from CTD pressure and interpolated latitude (0 where unknown)."""
    x = navigation_series(spark, root, columns=["sci_water_pressure"], interpolate={})
    x = x.filter(F.col("sci_water_pressure").isNotNull())
    lat = F.coalesce(F.col("ilatitude"), F.lit(0.0))
    return x.select(
        *KEYS,
        "time",
        F.col("sci_water_pressure").alias("pressure"),
        lat.alias("lat_used"),
        SW.depth_from_pressure(F.col("sci_water_pressure"), lat).alias("depth_m"),
    )


def _ctd_rows(spark: SparkSession, root: str) -> DataFrame:
    cols = ["sci_water_cond", "sci_water_temp", "sci_water_pressure"]
    return cleaned(spark, root, columns=cols, interpolate={}).filter(
        F.col("sci_water_cond").isNotNull() & F.col("sci_water_temp").isNotNull() & F.col("sci_water_pressure").isNotNull()
    )


def practical_salinity(spark: SparkSession, root: str) -> DataFrame:
    """PSS-78 practical salinity from conductivity (S/m), temperature and pressure of every CTD row."""
    x = _ctd_rows(spark, root)
    sp = SW.practical_salinity(F.col("sci_water_cond"), F.col("sci_water_temp"), F.col("sci_water_pressure"))
    return x.select(
        *KEYS,
        "time",
        F.col("sci_water_cond").alias("conductivity"),
        F.col("sci_water_temp").alias("temperature"),
        F.col("sci_water_pressure").alias("pressure"),
        F.when(F.col("sci_water_cond") > 0, sp).alias("practical_salinity"),
    )


def seawater_properties(spark: SparkSession, root: str) -> DataFrame:
    """In-situ density (EOS-80) and sound speed of every CTD row, from its practical salinity."""
    x = practical_salinity(spark, root)
    t = SW.t68(F.col("temperature"))
    x = x.withColumn("_t68", t)
    return x.select(
        *KEYS,
        "time",
        "practical_salinity",
        "temperature",
        "pressure",
        SW.density(F.col("practical_salinity"), F.col("_t68"), F.col("pressure")).alias("density"),
        SW.sound_speed(F.col("practical_salinity"), F.col("_t68"), F.col("pressure")).alias("sound_speed"),
    )


def potential_density(spark: SparkSession, root: str) -> DataFrame:
    """Potential temperature and density referred to the surface, from salinity, temperature and pressure.

    Uses the recorded salinity; position is carried for reference (the
    UNESCO formulas do not depend on it).
    """
    cols = ["salinity", "sci_water_temp", "sci_water_pressure"]
    x = navigation_series(spark, root, columns=cols, interpolate={}).filter(
        F.col("salinity").isNotNull() & F.col("sci_water_temp").isNotNull() & F.col("sci_water_pressure").isNotNull()
    )
    x = x.select(
        *KEYS,
        "time",
        F.col("ilatitude").alias("lat"),
        F.col("ilongitude").alias("lon"),
        "salinity",
        F.col("sci_water_temp").alias("temperature"),
        F.col("sci_water_pressure").alias("pressure"),
        SW.t68(F.col("sci_water_temp")).alias("_t68"),
    )
    x = SW.with_potential_temperature(x, "salinity", "_t68", "pressure", "_theta68")
    return x.select(
        *KEYS,
        "time",
        "lat",
        "lon",
        "salinity",
        "temperature",
        "pressure",
        (F.col("_theta68") / 1.00024).alias("potential_temperature"),
        SW.density_surface(F.col("salinity"), F.col("_theta68")).alias("potential_density"),
    )


# Catalogue storage types and the value range each can hold.
INT_RANGES = {"i1": (-128, 127), "i4": (-2147483648, 2147483647)}
F4_MAX = 3.4028234663852886e38


def catalog_cast_report(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment and sensor column: values the catalogue storage type would damage on export.

    The catalogue has one row per sensor, so it is joined to the unpivoted
    values on the lower-cased name after the values are aggregated per
    (deployment, mode, column): the join is on the small side only.
    """
    use_utc(spark)
    from glissade.plans.timeseries import deduplicated

    long = deduplicated(spark, root).unpivot(list(KEYS), list(SENSORS), "column_name", "value")
    cat = read_table(spark, root, "sensor_defs").select(
        F.lower("sensor").alias("_key"), F.coalesce(F.col("dtype"), F.col("type")).alias("store_type")
    )
    cat = cat.dropDuplicates(["_key"])
    frac = F.col("value") % 1 != 0
    lo1, hi1 = INT_RANGES["i1"]
    lo4, hi4 = INT_RANGES["i4"]
    agg = long.groupBy(*KEYS, "column_name").agg(
        F.count("value").alias("n_values"),
        F.count(F.when(frac, 1)).alias("_frac"),
        F.count(F.when((F.col("value") < lo1) | (F.col("value") > hi1), 1)).alias("_out_i1"),
        F.count(F.when((F.col("value") < lo4) | (F.col("value") > hi4), 1)).alias("_out_i4"),
        F.count(F.when(~F.isnan("value") & (F.abs("value") > F4_MAX) & (F.abs("value") != F.lit(float("inf"))), 1)).alias("_out_f4"),
    )
    j = agg.join(cat, agg["column_name"] == cat["_key"], "left")
    st = F.col("store_type")
    is_int = st.isin("i1", "i4")
    return j.select(
        *KEYS,
        "column_name",
        "store_type",
        "n_values",
        F.when(is_int, F.col("_frac")).otherwise(0).cast("long").alias("n_not_integral"),
        F.when(st == "i1", F.col("_out_i1"))
        .when(st == "i4", F.col("_out_i4"))
        .when(st == "f4", F.col("_out_f4"))
        .otherwise(0)
        .cast("long")
        .alias("n_out_of_range"),
    )


_UNPIVOT = " UNION ALL ".join(f"SELECT deployment, mode, '{s}' AS column_name, {s} AS value FROM c" for s in SENSORS)

CATALOG_CAST_REPORT_SQL = f"""
WITH c AS ({CLEANED_SERIES_SQL}), l AS ({_UNPIVOT}),
k AS (SELECT lower(sensor) AS key, coalesce(dtype, type) AS store_type FROM sensor_defs),
a AS (SELECT deployment, mode, column_name, count(value) AS n_values,
             count(*) FILTER (WHERE value <> floor(value)) AS nf,
             count(*) FILTER (WHERE value < -128 OR value > 127) AS o1,
             count(*) FILTER (WHERE value < -2147483648 OR value > 2147483647) AS o4,
             count(*) FILTER (WHERE NOT isinf(value) AND abs(value) > 3.4028234663852886e38) AS of4
      FROM l GROUP BY ALL)
SELECT deployment, mode, column_name, store_type, n_values,
       CASE WHEN store_type IN ('i1', 'i4') THEN nf ELSE 0 END AS n_not_integral,
       CASE store_type WHEN 'i1' THEN o1 WHEN 'i4' THEN o4 WHEN 'f4' THEN of4 ELSE 0 END AS n_out_of_range
FROM a LEFT JOIN k ON a.column_name = k.key
"""


def haversine_km(lat1, lon1, lat2, lon2, radius: float = 6371.0):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.lit(radius) * F.asin(F.sqrt(a))


def surface_track_distance(spark: SparkSession, root: str) -> DataFrame:
    """GPS fix count, first and last fix and great-circle track length per deployment and mode.

    The previous fix of each fix comes from a carry pass over time buckets, so
    a long deployment is never one task.
    """
    fixes = cleaned(spark, root, columns=["latitude", "longitude"], interpolate={})
    fixes = fixes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    fixes = with_time_bucket(fixes.select(*KEYS, "time", "latitude", "longitude"))
    prev = Anchor(F.lit(True), {"lat": F.col("latitude"), "lon": F.col("longitude")})
    x = nearest_anchors(fixes, KEYS, {"fix": prev}, strict=True)
    p = F.col("fix_prev")
    step = F.when(p.isNotNull(), haversine_km(p["lat"], p["lon"], F.col("latitude"), F.col("longitude")))
    return x.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.min("time").alias("first_fix"),
        F.max("time").alias("last_fix"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
    )


SURFACE_TRACK_DISTANCE_SQL = f"""
WITH f AS (SELECT deployment, mode, time, latitude, longitude,
                  lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
           FROM ({CLEANED_SERIES_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
           WINDOW w AS (PARTITION BY deployment, mode ORDER BY time))
SELECT deployment, mode, count(*) AS n_fixes, min(time) AS first_fix, max(time) AS last_fix,
       coalesce(sum(2 * 6371.0 * asin(sqrt(sin(radians(latitude - plat) / 2) ^ 2
           + cos(radians(plat)) * cos(radians(latitude)) * sin(radians(longitude - plon) / 2) ^ 2))), 0.0)
         AS distance_km
FROM f GROUP BY deployment, mode
"""


def deployment_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per deployment: cleaned observations, time span, profiles, images and casts."""
    obs = cleaned(spark, root, columns=[], interpolate={}).groupBy("deployment").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    deps = read_table(spark, root, "glider_obs").select("deployment").distinct()
    prof = read_table(spark, root, "glider_profiles").dropDuplicates().groupBy("deployment").agg(
        F.count(F.lit(1)).alias("n_profiles")
    )
    img = (
        read_table(spark, root, "camera_images")
        .filter(F.col("path").endswith(".jpg"))
        .groupBy("deployment")
        .agg(F.count(F.lit(1)).alias("n_images"))
    )
    casts = read_table(spark, root, "bottle_samples").groupBy("deployment").agg(
        F.count_distinct("cast_id").alias("n_casts")
    )
    j = deps.join(obs, "deployment", "left").join(prof, "deployment", "left").join(img, "deployment", "left")
    j = j.join(casts, "deployment", "left")
    return j.select(
        "deployment",
        F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"),
        "first_time",
        "last_time",
        F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles"),
        F.coalesce("n_images", F.lit(0)).cast("long").alias("n_images"),
        F.coalesce("n_casts", F.lit(0)).cast("long").alias("n_casts"),
    )


DEPLOYMENT_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT deployment FROM glider_obs),
o AS (SELECT deployment, count(*) AS n_obs, min(time) AS first_time, max(time) AS last_time
      FROM ({CLEANED_SERIES_SQL}) GROUP BY deployment),
p AS (SELECT deployment, count(*) AS n_profiles FROM (SELECT DISTINCT * FROM glider_profiles) GROUP BY deployment),
i AS (SELECT deployment, count(*) AS n_images FROM camera_images WHERE suffix(path, '.jpg') GROUP BY deployment),
c AS (SELECT deployment, count(DISTINCT cast_id) AS n_casts FROM bottle_samples GROUP BY deployment)
SELECT d.deployment, coalesce(n_obs, 0) AS n_obs, first_time, last_time, coalesce(n_profiles, 0) AS n_profiles,
       coalesce(n_images, 0) AS n_images, coalesce(n_casts, 0) AS n_casts
FROM d LEFT JOIN o USING (deployment) LEFT JOIN p USING (deployment) LEFT JOIN i USING (deployment)
LEFT JOIN c USING (deployment)
"""


# Depth from CTD pressure (UNESCO 1983) at the interpolated latitude, 0 where unknown.
DEPTH_FROM_PRESSURE_SQL = f"""
WITH c AS ({CLEANED_SERIES_SQL}), p AS ({INTERPOLATE_POSITION_SQL}),
j AS (SELECT c.deployment, c.mode, c.time, c.sci_water_pressure AS pr, coalesce(p.ilatitude, 0.0) AS lat
      FROM c JOIN p USING (deployment, mode, time) WHERE c.sci_water_pressure IS NOT NULL)
SELECT deployment, mode, time, pr AS pressure, lat AS lat_used,
       ((((-1.82e-15 * pr + 2.279e-10) * pr - 2.2512e-5) * pr + 9.72659) * pr)
       / (9.780318 * (1 + (5.2788e-3 + 2.36e-5 * sin(radians(lat)) ^ 2) * sin(radians(lat)) ^ 2) + 1.092e-6 * pr)
         AS depth_m
FROM j
"""
