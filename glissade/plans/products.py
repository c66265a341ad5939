"""Published products: trajectories, per-profile products and echosounder exports.

Each query returns the product rows as a DataFrame; the ``write_*`` jobs
write them under an output folder, one product per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.columns import SENSORS
from glissade.operators.joins import interval_join, join_small
from glissade.operators.profiles import distinct_profiles
from glissade.operators.series import BUCKET
from glissade.plans.timeseries import cleaned, coverage_extent, missing_navigation, navigation_series
from glissade.session import scratch_folder, use_utc
from glissade.sinks.writers import write_ordered_csv, write_ordered_text, write_parquet_products
from glissade.sources.files import agreed_attributes
from glissade.sources.tables import read_table

KEYS = ("deployment", "mode")

# Core trajectory variables by published name, in product order.
CORE_VARIABLES = (
    "time",
    "latitude",
    "longitude",
    "depth",
    "m_depth",
    "m_heading",
    "m_pitch",
    "m_roll",
    "lat",
    "lon",
    "idepth",
    "impitch",
    "imroll",
    "conductivity",
    "density",
    "pressure",
    "salinity",
    "temperature",
    "beta700",
    "chlorophyll_a",
    "cdom",
    "sci_flbbcd_therm",
    "oxy4_oxygen",
    "oxy4_saturation",
    "oxy4_temp",
    "m_final_water_vx",
    "m_final_water_vy",
    "c_wpt_lat",
    "c_wpt_lon",
)

# Sensors of the per-profile products (raw names).
PROFILE_VARIABLES = (
    "depth",
    "m_depth",
    "m_heading",
    "m_pitch",
    "m_roll",
    "idepth",
    "impitch",
    "imroll",
    "sci_water_cond",
    "sci_water_temp",
    "sci_water_pressure",
    "salinity",
    "density",
    "sci_flbbcd_bb_units",
    "sci_flbbcd_chlor_units",
    "sci_flbbcd_cdom_units",
    "sci_oxy4_oxygen",
)

# First line of an Echoview line file.
EVL_HEADER = "EVBD 3 8.0.73.30735"


def catalogue_entries(catalog: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Catalogue rows of the given columns, matched case-insensitively.

    The catalogue is a fixed-size dimension table; only the rows of the
    present columns (a few dozen) are brought to the driver, because column
    names and attributes are part of the schema being built.
    """
    wanted = [c.lower() for c in columns]
    rows = (
        catalog.filter(F.lower("sensor").isin(*wanted))
        .select(
            F.lower("sensor").alias("key"),
            "nc_var_name",
            F.coalesce("dtype", "type").alias("dtype"),
            "units",
            "long_name",
        )
        .collect()
    )
    return {r.key: r.asDict() for r in rows}


def rename_to_catalogue(df: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = KEYS) -> DataFrame:
    """Columns renamed to their catalogue names, with units, long name and type as field metadata.

    Columns without an entry, or whose entry has no published name, keep their
    name.  Two columns mapping to one name is an error naming both.
    """
    cols = [c for c in df.columns if c not in keep]
    entries = catalogue_entries(catalog, cols)
    target, exprs = {}, [F.col(k) for k in keep]
    for c in cols:
        e = entries.get(c.lower())
        name = e["nc_var_name"] if e and e["nc_var_name"] else c
        if name in target:
            raise ValueError(f"columns {target[name]!r} and {c!r} both map to {name!r}")
        target[name] = c
        meta = {k: e[k] for k in ("units", "long_name", "dtype") if e and e[k] is not None} if e else {}
        meta["source_name"] = c
        exprs.append(F.col(c).alias(name, metadata=meta))
    return df.select(*exprs)


def trajectory_full(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return rename_to_catalogue(cleaned(spark, root), read_table(spark, root, "sensor_defs"))


def write_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Core trajectory product: the cleaned series under catalogue names, core variables only."""
    full = trajectory_full(spark, root)
    return full.select(*KEYS, *[c for c in CORE_VARIABLES if c in full.columns])


def write_trajectory_products(spark: SparkSession, root: str, out: str) -> None:
    """Write ``{deployment}-{mode}-trajectory`` and ``-trajectory-full`` products and their extents."""
    full = trajectory_full(spark, root)
    core = full.select(*KEYS, *[c for c in CORE_VARIABLES if c in full.columns])
    name = F.concat_ws("-", "deployment", "mode", F.lit("trajectory"))
    write_parquet_products(core, f"{out}/trajectory", name)
    write_parquet_products(full, f"{out}/trajectory-full", F.concat(name, F.lit("-full")))
    ext = coverage_extent(cleaned(spark, root)).withColumn("product", name)
    ext.write.mode("overwrite").parquet(f"{out}/trajectory-attributes")


def profile_name(deployment, profile_time, mode):
    return F.concat(deployment, F.lit("_"), F.date_format(profile_time, "yyyyMMdd'T'HHmmss"), F.lit("_"), mode)


def profile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows joined to every profile containing them (a boundary row belongs to both)."""
    use_utc(spark)
    prof = distinct_profiles(read_table(spark, root, "glider_profiles")).select(
        *KEYS, "profile_time", "start_time", "end_time", F.col("direction").alias("profile_direction")
    )
    sensors = [c for c in PROFILE_VARIABLES if not c.startswith("i")]
    obs = cleaned(spark, root, keep_bucket=True, columns=sensors, interpolate={"idepth": "depth", "impitch": "m_pitch", "imroll": "m_roll"})
    j = interval_join(obs, prof, KEYS).drop(BUCKET)
    return j.select(
        *KEYS,
        "profile_time",
        profile_name(F.col("deployment"), F.col("profile_time"), F.col("mode")).alias("profile_name"),
        "profile_direction",
        "time",
        *PROFILE_VARIABLES,
    )


def write_profile_products(spark: SparkSession, root: str) -> DataFrame:
    """One product per profile: rows in the profile, tagged with profile time, direction and name."""
    return profile_rows(spark, root)


def write_profile_product_files(spark: SparkSession, root: str, out: str) -> None:
    """Write one Parquet product per profile under ``profile_name``, replaced on rerun.

    A profile is one descent or ascent, so each is sent to one task and becomes one file.
    """
    rows = profile_rows(spark, root).repartition("profile_name")
    write_parquet_products(rows, out, F.col("profile_name"))


def concat_profile_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Reopen written per-profile products and concatenate them along time.

    Profile scalars (name, time, direction) repeat on every row.  A column
    attribute on which products differ is dropped.  Without ``folder``
    the products are first written to a new folder under the checkpoint root.
    """
    if folder is None:
        folder = scratch_folder(spark, "profile-products")
        write_profile_product_files(spark, root, folder)
    x = spark.read.option("mergeSchema", True).parquet(folder)
    x = x.drop("product")
    lead = ["deployment", "mode", "profile_name", "profile_time", "profile_direction", "time"]
    agreed = agreed_attributes(spark, folder)
    return x.select(*[F.col(c).alias(c, metadata=agreed.get(c, {})) for c in [*lead, *[c for c in x.columns if c not in lead]]])


def profile_layer_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature, salinity and chlorophyll in 50 m layers of every profile."""
    x = profile_rows(spark, root).filter(F.col("depth").isNotNull())
    return x.groupBy(*KEYS, "profile_name", (F.floor(F.col("depth") / 50.0) * 50.0).cast("double").alias("layer_top")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sci_water_temp").alias("mean_temp"),
        F.avg("salinity").alias("mean_salinity"),
        F.avg("sci_flbbcd_chlor_units").alias("mean_chl"),
    )


ACOUSTIC_REQUIRED = ("impitch", "imroll", "idepth", "ilatitude", "ilongitude")


def acoustics_rows(series: DataFrame) -> DataFrame:
    """Pitch, roll, GPS and depth export fields of every cleaned row (times truncated to the second)."""
    missing = [c for c in ACOUSTIC_REQUIRED if c not in series.columns]
    if missing:
        raise ValueError(f"series lacks {missing}")
    s = F.date_trunc("second", F.col("time"))
    return series.select(
        *KEYS,
        "time",
        F.date_format(s, "MM/dd/yyyy").alias("pitch_date"),
        F.date_format(s, "HH:mm:ss").alias("hms"),
        F.degrees("impitch").alias("pitch_angle"),
        F.degrees("imroll").alias("roll_angle"),
        F.date_format(s, "yyyy-MM-dd").alias("gps_date"),
        F.col("ilatitude").alias("latitude"),
        F.col("ilongitude").alias("longitude"),
        F.date_format(s, "yyyyMMdd").alias("evl_date"),
        F.concat(F.date_format(s, "HHmmss"), F.lit("0000")).alias("evl_time"),
        F.col("idepth").alias("depth"),
    )


NAVIGATION_INTERPOLATED = {"idepth": "depth", "impitch": "m_pitch", "imroll": "m_roll"}


def acoustics_exports(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the pitch, roll, GPS and depth files used by echosounder processing."""
    return acoustics_rows(navigation_series(spark, root, columns=[], interpolate=NAVIGATION_INTERPOLATED))


def write_acoustics_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``-pitch.csv``, ``-roll.csv``, ``-gps.csv`` and ``-depth.evl`` per deployment and mode.

    A deployment and mode that lacks a navigation variable is refused: nothing is written
    for it, and it is returned with the names of what is missing.
    """
    state = missing_navigation(spark, root)
    series = navigation_series(spark, root, columns=[], interpolate=NAVIGATION_INTERPOLATED)
    rows = acoustics_rows(join_small(series, state.filter("ready").select(*KEYS), list(KEYS), "left_semi")).persist()
    base = F.concat_ws("-", "deployment", "mode")
    write_ordered_csv(
        rows.select("deployment", "mode", "time", F.col("pitch_date").alias("Pitch_date"), F.col("hms").alias("Pitch_time"), F.col("pitch_angle").alias("Pitch_angle")),
        f"{out}/pitch", F.concat(base, F.lit("-pitch.csv")), ["Pitch_date", "Pitch_time", "Pitch_angle"],
    )
    write_ordered_csv(
        rows.select("deployment", "mode", "time", F.col("pitch_date").alias("Roll_date"), F.col("hms").alias("Roll_time"), F.col("roll_angle").alias("Roll_angle")),
        f"{out}/roll", F.concat(base, F.lit("-roll.csv")), ["Roll_date", "Roll_time", "Roll_angle"],
    )
    write_ordered_csv(
        rows.select("deployment", "mode", "time", F.col("gps_date").alias("GPS_date"), F.col("hms").alias("GPS_time"), F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude")),
        f"{out}/gps", F.concat(base, F.lit("-gps.csv")), ["GPS_date", "GPS_time", "Latitude", "Longitude"],
    )
    product = F.concat(base, F.lit("-depth.evl"))
    body = rows.select(
        product.alias("product"),
        F.lit(2).alias("section"),
        "time",
        F.concat_ws("\t", "evl_date", "evl_time", F.coalesce(F.col("depth").cast("string"), F.lit("")), F.lit("3")).alias("line"),
    )
    counts = rows.groupBy(product.alias("product")).agg(F.count(F.lit(1)).alias("n"))
    header = counts.select(
        "product",
        F.explode(F.array(
            F.struct(F.lit(0).alias("section"), F.lit(EVL_HEADER).alias("line")),
            F.struct(F.lit(1).alias("section"), F.col("n").cast("string").alias("line")),
        )).alias("h"),
    ).select("product", "h.section", F.lit(None).cast("timestamp").alias("time"), "h.line")
    write_ordered_text(header.unionByName(body), f"{out}/depth")
    rows.unpersist()
    return state.filter(~F.col("ready")).select(*KEYS, "missing")


def _trajectory_sql() -> str:
    from glissade.plans.timeseries import CLEANED_SERIES_SQL

    renamed = {
        "sci_water_cond": "conductivity",
        "sci_water_temp": "temperature",
        "sci_water_pressure": "pressure",
        "sci_flbbcd_bb_units": "beta700",
        "sci_flbbcd_chlor_units": "chlorophyll_a",
        "sci_flbbcd_cdom_units": "cdom",
        "sci_oxy4_oxygen": "oxy4_oxygen",
        "sci_oxy4_saturation": "oxy4_saturation",
        "sci_oxy4_temp": "oxy4_temp",
    }
    present = ["time", *SENSORS, "idepth", "imdepth", "impitch", "imroll"]
    by_name = {renamed.get(c, c): c for c in present}
    cols = ", ".join(f"{by_name[n]} AS {n}" for n in CORE_VARIABLES if n in by_name)
    return f"SELECT deployment, mode, {cols} FROM ({CLEANED_SERIES_SQL})"


# Core trajectory: cleaned series under the catalogue's published names.
WRITE_TRAJECTORY_SQL = _trajectory_sql()


def _profile_rows_sql() -> str:
    from glissade.plans.timeseries import CLEANED_SERIES_SQL

    return f"""
SELECT c.deployment, c.mode, p.profile_time,
       c.deployment || '_' || strftime(p.profile_time, '%Y%m%dT%H%M%S') || '_' || c.mode AS profile_name,
       p.direction AS profile_direction, c.time, {", ".join("c." + v for v in PROFILE_VARIABLES)}
FROM ({CLEANED_SERIES_SQL}) c
JOIN (SELECT DISTINCT * FROM glider_profiles WHERE direction IS NOT NULL) p
  ON c.deployment = p.deployment AND c.mode = p.mode AND c.time BETWEEN p.start_time AND p.end_time
"""


WRITE_PROFILE_PRODUCTS_SQL = _profile_rows_sql()

PROFILE_LAYER_MEANS_SQL = f"""
SELECT deployment, mode, profile_name, floor(depth / 50) * 50.0 AS layer_top, count(*) AS n,
       avg(sci_water_temp) AS mean_temp, avg(salinity) AS mean_salinity, avg(sci_flbbcd_chlor_units) AS mean_chl
FROM ({WRITE_PROFILE_PRODUCTS_SQL}) WHERE depth IS NOT NULL GROUP BY ALL
"""


def _acoustics_sql() -> str:
    from glissade.plans.timeseries import CLEANED_SERIES_SQL, INTERPOLATE_POSITION_SQL

    return f"""
WITH n AS (SELECT c.deployment, c.mode, c.time, date_trunc('second', c.time) AS s, c.impitch, c.imroll, c.idepth,
                  p.ilatitude, p.ilongitude
           FROM ({CLEANED_SERIES_SQL}) c JOIN ({INTERPOLATE_POSITION_SQL}) p USING (deployment, mode, time))
SELECT deployment, mode, time, strftime(s, '%m/%d/%Y') AS pitch_date, strftime(s, '%H:%M:%S') AS hms,
       degrees(impitch) AS pitch_angle, degrees(imroll) AS roll_angle, strftime(s, '%Y-%m-%d') AS gps_date,
       ilatitude AS latitude, ilongitude AS longitude, strftime(s, '%Y%m%d') AS evl_date,
       strftime(s, '%H%M%S') || '0000' AS evl_time, idepth AS depth
FROM n
"""


ACOUSTICS_EXPORTS_SQL = _acoustics_sql()
