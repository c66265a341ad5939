"""Camera imagery: image times, nearest glider state, listings, audits and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glissade.functions.columns import PROJECTS, basename
from glissade.operators.joins import asof_nearest, join_small
from glissade.plans.configs import CAMERA_SETTINGS_TIMELINE_SQL, settings_timeline
from glissade.plans.timeseries import CLEANED_SERIES_SQL, INTERPOLATE_POSITION_SQL, NAVIGATION, missing_navigation, navigation_series
from glissade.session import checkpoint_root, use_utc
from glissade.sources.tables import read_table

CAM_TYPES = ("glidercam", "shadowgraph")

IMAGE_COLUMNS = (
    "img_file",
    "img_dt",
    "glider_dt",
    "diff_dt_seconds",
    "latitude",
    "longitude",
    "depth",
    "pitch",
    "roll",
)


def image_timestamp(img_file: Column) -> Column:
    """The 15 characters after the first space read as yyyyMMdd-HHmmss (UTC); NULL otherwise."""
    pos = F.instr(img_file, " ")
    stamp = F.substring(img_file, pos + 1, 15)
    parsed = F.try_to_timestamp(stamp, F.lit("yyyyMMdd-HHmmss"))
    return F.when((pos > 0) & (F.length(stamp) == 15), parsed)


def jpg_images(camera_images: DataFrame) -> DataFrame:
    """Image files (lower-case '.jpg') with their name and the time parsed from it."""
    x = camera_images.filter(F.col("path").endswith(".jpg"))
    x = x.withColumn("img_file", basename("path"))
    return x.withColumn("img_dt", image_timestamp(F.col("img_file")))


def preferred_mode_series(series: DataFrame) -> DataFrame:
    """Rows of each deployment's 'delayed' series when it has one, else its 'rt' series."""
    has_delayed = series.groupBy("deployment").agg(
        F.max(F.when(F.col("mode") == "delayed", 1).otherwise(0)).alias("_has_delayed")
    )
    chosen = has_delayed.select(
        "deployment", F.when(F.col("_has_delayed") == 1, "delayed").otherwise("rt").alias("mode")
    )
    return join_small(series, chosen, ["deployment", "mode"], "left_semi")


def tag_images(images: DataFrame, series: DataFrame, sensors: dict[str, str] | None = None) -> DataFrame:
    """Attach to each image the series row nearest its time (ties to the later row).

    ``sensors`` maps further output columns to series columns; each comes from the
    nearest row on which that sensor reported.
    """
    sensors = sensors or {}
    nav = series.select(
        "deployment",
        "time",
        F.col("ilatitude").alias("latitude"),
        F.col("ilongitude").alias("longitude"),
        F.col("idepth").alias("depth"),
        F.col("impitch").alias("pitch"),
        F.col("imroll").alias("roll"),
        *[F.col(c).alias(name) for name, c in sensors.items()],
    )
    m = asof_nearest(
        images,
        nav,
        ["deployment"],
        "img_dt",
        "time",
        ["latitude", "longitude", "depth", "pitch", "roll"],
        ties="later",
        prefix="_g_",
        each=list(sensors),
    )
    diff = F.floor(
        (F.unix_micros("img_dt") - F.unix_micros("_g_time")).cast("double") / F.lit(1e6)
    ).cast("long")
    return m.select(
        "deployment",
        "path",
        "img_file",
        "img_dt",
        F.col("_g_time").alias("glider_dt"),
        diff.alias("diff_dt_seconds"),
        *[F.col(f"_g_{c}").alias(c) for c in ("latitude", "longitude", "depth", "pitch", "roll", *sensors)],
    )


def preferred_modes(obs: DataFrame) -> DataFrame:
    """Per deployment, 'delayed' when it has a delayed row with a valid time, else 'rt'.

    Read from the loaded observations (three columns), so the series is then
    cleaned for the chosen mode only.
    """
    valid = obs.filter(F.col("time").isNotNull() & (F.unix_micros("time") != 0))
    g = valid.groupBy("deployment").agg(F.max(F.when(F.col("mode") == "delayed", 1).otherwise(0)).alias("_d"))
    return g.select("deployment", F.when(F.col("_d") == 1, "delayed").otherwise("rt").alias("mode"))


def preferred_observations(obs: DataFrame) -> DataFrame:
    """The observations of each deployment's preferred mode (see ``preferred_modes``).

    The modes go to the rows: a join that moved the rows to their deployment would leave
    each deployment in one task for all ordered passes that follow.
    """
    return join_small(obs, preferred_modes(obs), ["deployment", "mode"], "left_semi")


def tagged_images(spark: SparkSession, root: str, sensors: dict[str, str] | None = None) -> DataFrame:
    """The '.jpg' images tagged from the series of each deployment's preferred mode (see ``tag_images``)."""
    use_utc(spark)
    images = jpg_images(read_table(spark, root, "camera_images")).select("deployment", "path", "img_file", "img_dt")
    obs = preferred_observations(read_table(spark, root, "glider_obs"))
    interp = {"idepth": "depth", "impitch": "m_pitch", "imroll": "m_roll"}
    columns = list((sensors or {}).values())
    return tag_images(images, navigation_series(spark, root, obs=obs, columns=columns, interpolate=interp), sensors)


def image_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every '.jpg' image tagged with the nearest glider state (position, depth, pitch, roll in radians)."""
    return tagged_images(spark, root)


# Navigation series (cleaned, interpolated depth, attitude and position) of each
# deployment's preferred mode, and each image matched to its nearest row.
NAV_SERIES_SQL = f"""
SELECT c.deployment, c.mode, c.time, p.ilatitude, p.ilongitude, c.idepth, c.impitch, c.imroll
FROM ({CLEANED_SERIES_SQL}) c
JOIN ({INTERPOLATE_POSITION_SQL}) p USING (deployment, mode, time)
WHERE c.mode = (SELECT CASE WHEN bool_or(x.mode = 'delayed') THEN 'delayed' ELSE 'rt' END
                FROM ({CLEANED_SERIES_SQL}) x WHERE x.deployment = c.deployment)
"""

IMAGE_METADATA_SQL = f"""
WITH img AS (
  SELECT deployment, path, regexp_extract(path, '[^/]*$') AS img_file FROM camera_images
  WHERE suffix(path, '.jpg')
), img2 AS (
  SELECT *, CASE WHEN strpos(img_file, ' ') > 0 AND length(substr(img_file, strpos(img_file, ' ') + 1, 15)) = 15
              THEN try_strptime(substr(img_file, strpos(img_file, ' ') + 1, 15), '%Y%m%d-%H%M%S') END AS img_dt
  FROM img
), nav AS ({NAV_SERIES_SQL}),
img3 AS (SELECT *, img_dt::TIMESTAMPTZ AS img_at FROM img2),
prev AS (
  SELECT i.deployment, i.path, i.img_file, i.img_dt, i.img_at, n.time AS pt, n.ilatitude AS plat, n.ilongitude AS plon,
         n.idepth AS pdep, n.impitch AS ppit, n.imroll AS prol
  FROM img3 i ASOF LEFT JOIN nav n ON i.deployment = n.deployment AND i.img_at >= n.time
), both_ AS (
  SELECT p.*, n.time AS nt, n.ilatitude AS nlat, n.ilongitude AS nlon, n.idepth AS ndep, n.impitch AS npit,
         n.imroll AS nrol
  FROM prev p ASOF LEFT JOIN nav n ON p.deployment = n.deployment AND p.img_at <= n.time
), pick AS (
  SELECT *, CASE WHEN img_at IS NULL THEN NULL
                 WHEN nt IS NULL THEN 1 WHEN pt IS NULL THEN 0
                 WHEN epoch_us(img_at) - epoch_us(pt) < epoch_us(nt) - epoch_us(img_at) THEN 1 ELSE 0 END AS use_prev
  FROM both_
)
SELECT deployment, path, img_file, img_at AS img_dt,
  CASE use_prev WHEN 1 THEN pt WHEN 0 THEN nt END AS glider_dt,
  CAST(floor((epoch_us(img_at) - epoch_us(CASE use_prev WHEN 1 THEN pt WHEN 0 THEN nt END)) / 1e6) AS BIGINT)
    AS diff_dt_seconds,
  CASE use_prev WHEN 1 THEN plat WHEN 0 THEN nlat END AS latitude,
  CASE use_prev WHEN 1 THEN plon WHEN 0 THEN nlon END AS longitude,
  CASE use_prev WHEN 1 THEN pdep WHEN 0 THEN ndep END AS depth,
  CASE use_prev WHEN 1 THEN ppit WHEN 0 THEN npit END AS pitch,
  CASE use_prev WHEN 1 THEN prol WHEN 0 THEN nrol END AS roll
FROM pick
"""


# Water conditions shown beside an image, and the camera settings that annotators need.
CONDITIONS = {"temperature": "sci_water_temp", "salinity": "salinity", "chlorophyll": "sci_flbbcd_chlor_units"}
ANNOTATED_SETTINGS = ("resolution", "iso", "frame_rate", "shutter_duration", "lamp_pwm")


def annotation_table(spark: SparkSession, root: str) -> DataFrame:
    """Every image with glider state, water conditions and the camera settings in force when it was taken.

    Each condition comes from the nearest row on which its sensor reported; the settings are
    those of the deployment's latest upload at or before the image.
    """
    images = tagged_images(spark, root, CONDITIONS)
    settings = settings_timeline(read_table(spark, root, "camera_config_lines"))
    uploaded = F.try_to_timestamp(F.concat("cfg_date", "cfg_time"), F.lit("yyyyMMddHHmmss"))
    kept = F.struct(F.col("file_name").alias("cfg_file"), *ANNOTATED_SETTINGS)
    settings = settings.withColumn("uploaded", uploaded).filter(F.col("uploaded").isNotNull())
    settings = settings.groupBy("deployment", "uploaded").agg(F.max_by(kept, F.col("file_name")).alias("_cfg"))
    images = asof_nearest(images, settings, ["deployment"], "img_dt", "uploaded", [], ties="before")
    images = join_small(images, settings, ["deployment", "uploaded"], "left")
    return images.select(
        "deployment", "path", "img_file", "img_dt", "latitude", "longitude", "depth", *CONDITIONS,
        *[F.col(f"_cfg.{c}").alias(c) for c in ("cfg_file", *ANNOTATED_SETTINGS)],
    )


def _annotation_sql() -> str:
    nearest = ", ".join(
        f"arg_min(c.{c}, (abs(epoch_us(c.time) - epoch_us(i.img_dt)), -epoch_us(c.time))) FILTER (c.{c} IS NOT NULL) AS {name}"
        for name, c in CONDITIONS.items()
    )
    settings = ", ".join(f"s.{c}" for c in ANNOTATED_SETTINGS)
    return f"""
WITH i AS ({IMAGE_METADATA_SQL}),
c AS (SELECT * FROM ({CLEANED_SERIES_SQL}) x
      WHERE mode = (SELECT CASE WHEN bool_or(y.mode = 'delayed') THEN 'delayed' ELSE 'rt' END
                    FROM ({CLEANED_SERIES_SQL}) y WHERE y.deployment = x.deployment)),
w AS (SELECT i.path, {nearest} FROM i JOIN c USING (deployment) WHERE i.img_dt IS NOT NULL GROUP BY i.path),
s AS (SELECT *, try_strptime(cfg_date || cfg_time, '%Y%m%d%H%M%S')::TIMESTAMPTZ AS uploaded
      FROM ({CAMERA_SETTINGS_TIMELINE_SQL})),
u AS (SELECT i.path, arg_max(s.file_name, (s.uploaded, s.file_name)) AS cfg_file
      FROM i JOIN s ON s.deployment = i.deployment AND s.uploaded <= i.img_dt GROUP BY i.path)
SELECT i.deployment, i.path, i.img_file, i.img_dt, i.latitude, i.longitude, i.depth,
       w.temperature, w.salinity, w.chlorophyll, u.cfg_file, {settings}
FROM i LEFT JOIN w USING (path) LEFT JOIN u USING (path)
LEFT JOIN s ON s.deployment = i.deployment AND s.file_name = u.cfg_file
"""


ANNOTATION_TABLE_SQL = _annotation_sql()


def image_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Images counted by 10 m depth bin per deployment, with the median time offset."""
    from glissade.operators.stats import exact_quantiles

    m = image_metadata(spark, root)
    # images without depth form their own bin; a flag keeps the join keys non-null
    m = m.select(
        "deployment",
        F.col("depth").isNull().alias("_no_depth"),
        F.coalesce(F.floor(F.col("depth") / 10.0) * 10.0, F.lit(0.0)).cast("double").alias("_bin"),
        F.col("diff_dt_seconds").cast("double").alias("_off"),
    )
    # read three times below (counts, sketch, refinement): tag the images once
    checkpoint_root(spark)
    m = m.checkpoint()
    keys = ["deployment", "_no_depth", "_bin"]
    counts = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_images"))
    med = exact_quantiles(m, keys, "_off", [0.5])
    j = counts.join(med, keys, "left")
    return j.select(
        "deployment",
        F.when(~F.col("_no_depth"), F.col("_bin")).alias("depth_bin"),
        "n_images",
        F.col("_q")[0].alias("median_offset_s"),
    )


IMAGE_DEPTH_HISTOGRAM_SQL = f"""
SELECT deployment, floor(depth / 10) * 10.0 AS depth_bin, count(*) AS n_images,
       quantile_cont(diff_dt_seconds::DOUBLE, 0.5) AS median_offset_s
FROM ({IMAGE_METADATA_SQL}) GROUP BY deployment, floor(depth / 10) * 10.0
"""


def audit_image_names(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment: image count, distinct name lengths, modal length and repeated names."""
    use_utc(spark)
    x = jpg_images(read_table(spark, root, "camera_images")).select(
        "deployment", "img_file", F.length("img_file").alias("len")
    )
    by_len = x.groupBy("deployment", "len").agg(F.count(F.lit(1)).alias("n"))
    lengths = by_len.groupBy("deployment").agg(
        F.sum("n").alias("n_images"),
        F.count(F.lit(1)).alias("n_lengths"),
        F.min_by("len", F.struct((-F.col("n")).alias("negn"), F.col("len"))).alias("modal_length"),
    )
    by_name = x.groupBy("deployment", "img_file").agg(F.count(F.lit(1)).alias("n"))
    repeats = by_name.groupBy("deployment").agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_names"))
    out = lengths.join(repeats, "deployment", "left")
    return out.select(
        "deployment",
        F.col("n_images").cast("long"),
        F.col("n_lengths").cast("long"),
        (F.col("n_lengths") > 1).alias("unequal_lengths"),
        F.col("modal_length").cast("int"),
        F.coalesce(F.col("repeated_names"), F.lit(0)).cast("long").alias("repeated_names"),
    )


AUDIT_IMAGE_NAMES_SQL = """
WITH x AS (SELECT deployment, regexp_extract(path, '[^/]*$') AS img_file FROM camera_images
           WHERE suffix(path, '.jpg')),
l AS (SELECT deployment, length(img_file) AS len, count(*) AS n FROM x GROUP BY ALL),
la AS (SELECT deployment, sum(n) AS n_images, count(*) AS n_lengths,
              arg_min(len, (-n, len)) AS modal_length FROM l GROUP BY deployment),
r AS (SELECT deployment, count(*) FILTER (WHERE n > 1) AS repeated_names
      FROM (SELECT deployment, img_file, count(*) AS n FROM x GROUP BY ALL) GROUP BY deployment)
SELECT la.deployment, CAST(n_images AS BIGINT) AS n_images, n_lengths, n_lengths > 1 AS unequal_lengths,
       CAST(modal_length AS INTEGER) AS modal_length, coalesce(repeated_names, 0) AS repeated_names
FROM la LEFT JOIN r USING (deployment)
"""


def sample_image_batches(
    images: DataFrame, n_images: int = 200, n_folders: int = 3, image_type: str = "train", seed: str = "1"
) -> DataFrame:
    """Seeded sample without replacement of n_images x n_folders images per deployment, in batches.

    Candidates are ranked by md5(seed/path).  The rank filter becomes a
    per-partition group limit before the shuffle, so a large deployment never
    sends more than n rows per task.
    """
    n = n_images * n_folders
    cand = images.filter(F.col("path").contains(".jpg")).select("deployment", "path").distinct()
    cand = cand.withColumn("_h", F.md5(F.concat(F.lit(seed), F.lit("/"), F.col("path"))))
    w = Window.partitionBy("deployment").orderBy("_h", "path")
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    batch = (F.floor((F.col("rank") - 1) / n_images) + 1).cast("int")
    return ranked.select(
        "deployment",
        "path",
        F.col("rank").cast("int"),
        batch.alias("batch"),
        F.concat_ws("-", F.lit(image_type), F.lpad(batch.cast("string"), 2, "0"), F.col("deployment")).alias("folder"),
    )


def image_batch_sample(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible image sample in equal batches for annotation folders (plan only)."""
    return sample_image_batches(read_table(spark, root, "camera_images"))


IMAGE_BATCH_SAMPLE_SQL = """
SELECT deployment, path, CAST(rank AS INTEGER) AS rank, CAST(floor((rank - 1) / 200) + 1 AS INTEGER) AS batch,
       'train-' || lpad(CAST(CAST(floor((rank - 1) / 200) + 1 AS INTEGER) AS VARCHAR), 2, '0') || '-' || deployment
         AS folder
FROM (SELECT deployment, path,
             row_number() OVER (PARTITION BY deployment ORDER BY md5('1' || '/' || path), path) AS rank
      FROM (SELECT DISTINCT deployment, path FROM camera_images WHERE contains(path, '.jpg')))
WHERE rank <= 600
"""


def image_listing(
    camera_images: DataFrame, deployments: DataFrame, cam_type: str = "glidercam"
) -> DataFrame:
    """Every file under each deployment's imagery folders with its image-list path and repeat flag."""
    if cam_type not in CAM_TYPES:
        raise ValueError(f"cam_type must be one of {CAM_TYPES}, got {cam_type!r}")
    proj = (
        deployments.filter(F.col("project").isin(*PROJECTS))
        .groupBy("deployment")
        .agg(F.count_distinct("project").alias("_np"), F.max("project").alias("_p"))
        .select("deployment", F.when(F.col("_np") == 1, F.col("_p")).alias("project"))
    )
    x = camera_images.select("deployment", "path", basename("path").alias("img_file"))
    x = x.join(proj, "deployment", "left")
    year = F.when(F.instr(F.col("deployment"), "-") > 0, F.substring(F.split_part(F.col("deployment"), F.lit("-"), F.lit(2)), 1, 4))
    out_path = F.concat_ws(
        "/", F.col("project"), year, F.col("deployment"), F.lit("sensors"), F.lit(cam_type), F.lit("images.csv")
    )
    out_path = F.when(F.col("project").isNotNull() & year.isNotNull(), out_path)
    w = Window.partitionBy("deployment", "img_file")
    return x.select(
        "deployment",
        "path",
        "img_file",
        F.lit(cam_type).alias("cam_type"),
        out_path.alias("out_path"),
        (F.count(F.lit(1)).over(w) > 1).alias("duplicate_name"),
    )


def image_listing_export(spark: SparkSession, root: str, cam_type: str = "glidercam") -> DataFrame:
    """Image list rows per deployment and camera type, flagging repeated names."""
    return image_listing(read_table(spark, root, "camera_images"), read_table(spark, root, "deployments"), cam_type)


IMAGE_LISTING_EXPORT_SQL = """
WITH p AS (
  SELECT deployment, CASE WHEN count(DISTINCT project) = 1 THEN max(project) END AS project
  FROM deployments WHERE project IN ('FREEBYRD', 'REFOCUS', 'SANDIEGO') GROUP BY deployment
)
SELECT c.deployment, c.path, regexp_extract(c.path, '[^/]*$') AS img_file, 'glidercam' AS cam_type,
       CASE WHEN strpos(c.deployment, '-') > 0 THEN
         p.project || '/' || substr(split_part(c.deployment, '-', 2), 1, 4) || '/' || c.deployment
         || '/sensors/glidercam/images.csv' END AS out_path,
       count(*) OVER (PARTITION BY c.deployment, regexp_extract(c.path, '[^/]*$')) > 1 AS duplicate_name
FROM camera_images c LEFT JOIN p USING (deployment)
"""


def write_image_metadata_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``{deployment}-imagery-metadata.csv`` per deployment, ordered by image time.

    Deployments that lack a navigation variable are refused: nothing is written for them,
    and they are returned with the names of what is missing.
    """
    from glissade.sinks.writers import write_ordered_csv

    modes = preferred_modes(read_table(spark, root, "glider_obs"))
    state = missing_navigation(spark, root).join(modes, ["deployment", "mode"], "left_semi").select("deployment", "missing", "ready")
    m = join_small(image_metadata(spark, root), state.filter("ready"), "deployment", "left_semi")
    product = F.concat(F.col("deployment"), F.lit("-imagery-metadata.csv"))
    write_ordered_csv(m, out, product, list(IMAGE_COLUMNS), order=["img_dt", "path"])
    pictured = read_table(spark, root, "camera_images").select("deployment").distinct().join(state, "deployment", "left")
    everything = F.array(*[F.lit(c) for c in NAVIGATION])
    refused = pictured.filter(~F.coalesce("ready", F.lit(False)))
    return refused.select("deployment", F.coalesce("missing", everything).alias("missing"))


def write_image_lists(spark: SparkSession, root: str, out: str, cam_type: str = "glidercam") -> DataFrame:
    """Write an image list (column img_file) per deployment and camera type; returns repeated names.

    Lists lie in folders by project, year, deployment and camera type.  Files whose
    deployment has no archived project have no image-list path and are not written.
    """
    from glissade.sinks.writers import write_ordered_csv

    rows = image_listing_export(spark, root, cam_type).filter(F.col("out_path").isNotNull())
    rows = rows.withColumn("_path", F.split("out_path", "/"))
    levels = {"project": F.col("_path")[0], "year": F.col("_path")[1], "deployment": F.col("deployment"), "cam_type": F.col("cam_type")}
    write_ordered_csv(rows, out, levels, ["img_file"], order=["img_file", "path"])
    return rows.filter("duplicate_name").select("deployment", "img_file").distinct()


def images_without_time(spark: SparkSession, root: str) -> DataFrame:
    """'.jpg' images whose names give no time (reported, and left unmatched)."""
    use_utc(spark)
    x = jpg_images(read_table(spark, root, "camera_images"))
    return x.filter(F.col("img_dt").isNull()).select("deployment", "path", "img_file")
