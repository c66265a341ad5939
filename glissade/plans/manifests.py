"""File-listing jobs: conversion plans, archive sync, cache names, audits and renames.

All of these work on a listing table of (path, length, modification_time,
head) rows, so storage is never walked by the driver; every plan is a
DataFrame that a separate step may execute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.columns import PROJECTS, basename, season_label
from glissade.operators.joins import join_small
from glissade.operators.stats import exact_quantiles
from glissade.session import use_utc
from glissade.sources.tables import read_table

# Flight suffix -> science suffix of a raw segment pair.
SEGMENT_PAIRS = {"sbd": "tbd", "dbd": "ebd", "mbd": "nbd"}

# Suffixes the shore-server download folder is expected to hold.
EXPECTED_SUFFIXES = (".cac", ".CAC", ".sbd", ".tbd", ".ad2")


def header_tag(head: Column, key: str) -> Column:
    """Value of a 'key: value' line of a segment header (trimmed; NULL when absent or empty)."""
    v = F.trim(F.regexp_extract(head, rf"(?m)^{key}: ([^\r\n]*)", 1))
    return F.when(head.isNotNull() & (v != ""), v)


def listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed files (repeated listing rows are copies)."""
    use_utc(spark)
    return read_table(spark, root, "file_listing").dropDuplicates(["path"])


def cache_of(crc: Column) -> Column:
    """Path of the sensor-list cache file named by a header CRC."""
    return F.concat(F.lit("cache/"), F.lower(crc), F.lit(".cac"))


def conversion_files(files: DataFrame) -> DataFrame:
    """What segment conversion needs of a listing: flight, science and cache files, by ``kind``, with their header tags.

    ``flight_path`` is the path that the flight file of a science file has: same folder and stem, and the flight suffix in the
    same case. Flight and cache files have their own path there.
    """
    partners = {science: flight for flight, science in SEGMENT_PAIRS.items()} | {flight: flight for flight in SEGMENT_PAIRS}
    partners |= {s.upper(): f.upper() for s, f in partners.items()}
    suffix = F.substring_index("path", ".", -1)
    flight_suffix = F.element_at(F.create_map(*[F.lit(x) for pair in partners.items() for x in pair]), suffix)
    segment = F.col("path").rlike(r"^(sfmc|cards)/(.*/)?[^/]*\.[^./]*$") & suffix.isin(*partners)
    kind = F.when(F.col("path").startswith("cache/"), "cache").when(segment, F.when(suffix == flight_suffix, "flight").otherwise("science"))
    stem = F.expr("left(path, length(path) - length(substring_index(path, '.', -1)))")
    return files.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        F.when(F.col("kind") == "cache", F.col("path")).otherwise(F.concat(stem, flight_suffix)).alias("flight_path"),
        "kind",
        "path",
        *[c for c in files.columns if c == "modification_time"],  # only arrivals need it
        header_tag(F.col("head"), "full_filename").alias("full_filename"),
        header_tag(F.col("head"), "sensor_list_crc").alias("sensor_list_crc"),
    )


def conversion_status(segments: DataFrame, caches: DataFrame) -> DataFrame:
    """Status and output name of segments (flight_path, science_path, full_filename, sensor_list_crc, science_crc), given the
    paths of the cache files that exist."""
    # many segments share one cache file, so the few cache files go to the segments
    j = segments.withColumns({"_cache": cache_of(F.col("sensor_list_crc")), "_scache": cache_of(F.col("science_crc"))})
    j = join_small(j, caches.select(F.col("path").alias("_cache"), F.lit(True).alias("_fc")), "_cache", "left")
    j = join_small(j, caches.select(F.col("path").alias("_scache"), F.lit(True).alias("_sc")), "_scache", "left")
    cache_found = F.col("_fc").isNotNull()
    failed = F.col("full_filename").isNull() | F.col("sensor_list_crc").isNull() | ~cache_found
    status = F.when(failed, "failed").when(F.col("science_path").isNotNull() & F.col("_sc").isNotNull(), "merged").otherwise(
        "flight_only"
    )
    suffix = F.substring_index(F.col("flight_path"), ".", -1)
    out_name = F.concat(F.translate(F.lower(F.col("full_filename")), "-", "_"), F.lit("_"), F.lower(suffix), F.lit(".dat"))
    return j.select(
        "flight_path",
        "science_path",
        "full_filename",
        "sensor_list_crc",
        cache_found.alias("cache_found"),
        status.alias("status"),
        F.when(~failed, out_name).alias("output_name"),
    )


def plan_segment_conversion(files: DataFrame) -> DataFrame:
    """Pair flight with science files, resolve header cache files and give each segment's status."""
    found = conversion_files(files)
    science = found.filter("kind = 'science'").select(
        "flight_path", F.col("path").alias("science_path"), F.col("sensor_list_crc").alias("science_crc")
    )
    segments = found.filter("kind = 'flight'").select("flight_path", "full_filename", "sensor_list_crc").join(science, "flight_path", "left")
    return conversion_status(segments, found.filter("kind = 'cache'").select("path").distinct())


def segment_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Decoding plan of raw segment files: partner, header tags, cache lookup, output name and status."""
    return plan_segment_conversion(listing(spark, root))


SEGMENT_CONVERSION_SQL = """
WITH f AS (
  SELECT DISTINCT ON (path) path, head,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\\.([^.]*)$', 1) AS stem,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\\.([^.]*)$', 2) AS suffix
  FROM file_listing
), t AS (
  SELECT *, nullif(trim(regexp_extract(head, '(?m)^full_filename: ([^\\r\\n]*)', 1)), '') AS full_filename,
         nullif(trim(regexp_extract(head, '(?m)^sensor_list_crc: ([^\\r\\n]*)', 1)), '') AS crc
  FROM f
), fl AS (
  SELECT *, CASE suffix WHEN 'sbd' THEN 'tbd' WHEN 'dbd' THEN 'ebd' WHEN 'mbd' THEN 'nbd'
                        WHEN 'SBD' THEN 'TBD' WHEN 'DBD' THEN 'EBD' WHEN 'MBD' THEN 'NBD' END AS sci_suffix
  FROM t WHERE (starts_with(path, 'sfmc/') OR starts_with(path, 'cards/'))
           AND suffix IN ('sbd', 'dbd', 'mbd', 'SBD', 'DBD', 'MBD')
), j AS (
  SELECT fl.*, s.path AS science_path,
         EXISTS (SELECT 1 FROM f x WHERE x.path = 'cache/' || lower(fl.crc) || '.cac') AS cache_found,
         EXISTS (SELECT 1 FROM f x WHERE x.path = 'cache/' || lower(s.crc) || '.cac') AS sci_cache
  FROM fl LEFT JOIN t s ON s.folder = fl.folder AND s.stem = fl.stem AND s.suffix = fl.sci_suffix
)
SELECT path AS flight_path, science_path, full_filename, crc AS sensor_list_crc, coalesce(cache_found, false) AS cache_found,
  CASE WHEN head IS NULL OR full_filename IS NULL OR crc IS NULL OR NOT coalesce(cache_found, false) THEN 'failed'
       WHEN science_path IS NOT NULL AND sci_cache THEN 'merged' ELSE 'flight_only' END AS status,
  CASE WHEN head IS NULL OR full_filename IS NULL OR crc IS NULL OR NOT coalesce(cache_found, false) THEN NULL
       ELSE replace(lower(full_filename), '-', '_') || '_' || lower(suffix) || '.dat' END AS output_name
FROM j
"""


def conversion_counts(plan: DataFrame) -> DataFrame:
    """Attempted, converted, merged, flight-only and failed segments per (source, folder)."""
    parts = F.split(F.col("flight_path"), "/")
    return plan.groupBy(parts[0].alias("source"), parts[1].alias("folder")).agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count(F.when(F.col("status") != "failed", 1)).alias("converted"),
        F.count(F.when(F.col("status") == "merged", 1)).alias("merged"),
        F.count(F.when(F.col("status") == "flight_only", 1)).alias("flight_only"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    )


def conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Converted against attempted raw flight segments per deployment folder."""
    return conversion_counts(segment_conversion(spark, root))


CONVERSION_REPORT_SQL = f"""
SELECT split_part(flight_path, '/', 1) AS source, split_part(flight_path, '/', 2) AS folder,
       count(*) AS attempted, count(*) FILTER (WHERE status <> 'failed') AS converted,
       count(*) FILTER (WHERE status = 'merged') AS merged, count(*) FILTER (WHERE status = 'flight_only') AS flight_only,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM ({SEGMENT_CONVERSION_SQL}) GROUP BY ALL
"""


def incoming_files(files: DataFrame) -> DataFrame:
    """Files directly inside sfmc/{deployment}/from-glider/, with deployment and name."""
    m = F.regexp_extract(F.col("path"), r"^sfmc/([^/]+)/from-glider/([^/]+)$", 0) != ""
    return files.filter(m).select(
        "path",
        "length",
        F.regexp_extract(F.col("path"), r"^sfmc/([^/]+)/from-glider/([^/]+)$", 1).alias("deployment"),
        F.regexp_extract(F.col("path"), r"^sfmc/([^/]+)/from-glider/([^/]+)$", 2).alias("name"),
    )


def file_suffix(name: Column) -> Column:
    """'.' plus the text after the last '.', when that dot is neither first nor last; else ''."""
    ext = F.regexp_extract(name, r"^.+\.([^.]+)$", 1)
    return F.when(ext != "", F.concat(F.lit("."), ext)).otherwise(F.lit(""))


def extension_audit(spark: SparkSession, root: str) -> DataFrame:
    """Suffixes found in each shore-server download folder, flagging unexpected ones."""
    inc = incoming_files(listing(spark, root)).withColumn("suffix", file_suffix(F.col("name")))
    g = inc.groupBy("deployment", "suffix").agg(F.count(F.lit(1)).alias("n_files"))
    return g.withColumn("expected", F.col("suffix").isin(*EXPECTED_SUFFIXES))


_INCOMING_SQL = """
SELECT DISTINCT ON (path) path, length,
       regexp_extract(path, '^sfmc/([^/]+)/from-glider/([^/]+)$', 1) AS deployment,
       regexp_extract(path, '^sfmc/([^/]+)/from-glider/([^/]+)$', 2) AS name
FROM file_listing WHERE regexp_matches(path, '^sfmc/([^/]+)/from-glider/([^/]+)$')
"""

EXTENSION_AUDIT_SQL = f"""
SELECT deployment, suffix, count(*) AS n_files, suffix IN ('.cac', '.CAC', '.sbd', '.tbd', '.ad2') AS expected
FROM (SELECT *, CASE WHEN regexp_extract(name, '^.+\\.([^.]+)$', 1) <> ''
                     THEN '.' || regexp_extract(name, '^.+\\.([^.]+)$', 1) ELSE '' END AS suffix
      FROM ({_INCOMING_SQL})) GROUP BY ALL
"""


def archive_project(deployments: DataFrame) -> DataFrame:
    """The one archived project of each deployment's real-time rows (NULL when none or several)."""
    d = deployments.filter((F.col("mode") == "rt") & F.col("project").isin(*PROJECTS))
    g = d.groupBy("deployment").agg(F.count_distinct("project").alias("_n"), F.max("project").alias("_p"))
    return g.filter(F.col("_n") == 1).select("deployment", F.col("_p").alias("project"))


def plan_archive_sync(files: DataFrame, deployments: DataFrame) -> DataFrame:
    """Route incoming files to their archive targets and mark each as copy, update or skip."""
    inc = incoming_files(files)
    name = F.col("name")
    kind = (
        F.when(F.lower(name).endswith(".cac"), "cache")
        .when(name.endswith(".sbd") | name.endswith(".tbd"), "segment")
        .when(name.endswith(".ad2"), "ad2")
    )
    inc = inc.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    proj = archive_project(deployments)
    inc = inc.join(proj, "deployment", "left")
    date = F.split_part(F.col("deployment"), F.lit("-"), F.lit(2))
    season = season_label(F.col("project"), F.substring(date, 1, 4), F.substring(date, 5, 2))
    # files of deployments without a valid date have no archive folder
    dated = F.when(date.rlike(r"^\d{8}$") & F.try_to_timestamp(date, F.lit("yyyyMMdd")).isNotNull(), season)
    base = F.concat(F.lit("archive/"), F.col("project"), F.lit("/"), dated, F.lit("/"), F.col("deployment"))
    target = (
        F.when(F.col("kind") == "cache", F.concat(F.lit("cache/"), name))
        .when(F.col("kind") == "segment", F.concat(base, F.lit("/data/binary/rt/"), name))
        .when(F.col("kind") == "ad2", F.concat(base, F.lit("/sensors/nortek/data/in/rt/"), name))
    )
    routed = inc.withColumn(
        "target_path", F.when((F.col("kind") == "cache") | F.col("project").isNotNull(), target)
    ).filter(F.col("target_path").isNotNull())
    tgt = files.select(F.col("path").alias("_tp"), F.col("length").alias("_tl"))
    j = routed.join(tgt, routed["target_path"] == tgt["_tp"], "left")
    action = F.when(F.col("_tp").isNull(), "copy").when(F.col("_tl") != F.col("length"), "update").otherwise("skip")
    return j.select(F.col("path").alias("source_path"), "kind", "target_path", action.alias("action"))


def shore_archive_sync(spark: SparkSession, root: str) -> DataFrame:
    """Archive routing of files fetched from the shore server, with new or changed files marked."""
    return plan_archive_sync(listing(spark, root), read_table(spark, root, "deployments"))


SHORE_ARCHIVE_SYNC_SQL = f"""
WITH i AS ({_INCOMING_SQL}),
k AS (SELECT *, CASE WHEN lower(name) LIKE '%.cac' THEN 'cache'
                     WHEN name LIKE '%.sbd' OR name LIKE '%.tbd' THEN 'segment'
                     WHEN name LIKE '%.ad2' THEN 'ad2' END AS kind FROM i),
p AS (SELECT deployment, max(project) AS project FROM deployments
      WHERE mode = 'rt' AND project IN ('FREEBYRD', 'REFOCUS', 'SANDIEGO')
      GROUP BY deployment HAVING count(DISTINCT project) = 1),
r AS (SELECT k.*, p.project, split_part(k.deployment, '-', 2) AS d8 FROM k LEFT JOIN p USING (deployment)
      WHERE kind IS NOT NULL),
s AS (SELECT *, CASE WHEN project = 'FREEBYRD' THEN
                  CASE WHEN CAST(substr(d8, 5, 2) AS INTEGER) <= 7
                       THEN printf('%d-%02d', CAST(substr(d8, 1, 4) AS INTEGER) - 1, CAST(substr(d8, 1, 4) AS INTEGER) % 100)
                       ELSE printf('%d-%02d', CAST(substr(d8, 1, 4) AS INTEGER), (CAST(substr(d8, 1, 4) AS INTEGER) + 1) % 100) END
                ELSE CAST(CAST(substr(d8, 1, 4) AS INTEGER) AS VARCHAR) END AS season FROM r),
t AS (SELECT path, length, kind,
             CASE kind WHEN 'cache' THEN 'cache/' || name
                       WHEN 'segment' THEN 'archive/' || project || '/' || season || '/' || deployment || '/data/binary/rt/' || name
                       WHEN 'ad2' THEN 'archive/' || project || '/' || season || '/' || deployment
                                       || '/sensors/nortek/data/in/rt/' || name END AS target_path
      FROM s WHERE kind = 'cache' OR project IS NOT NULL),
l AS (SELECT DISTINCT ON (path) path, length FROM file_listing)
SELECT t.path AS source_path, kind, target_path,
       CASE WHEN l.path IS NULL THEN 'copy' WHEN l.length <> t.length THEN 'update' ELSE 'skip' END AS action
FROM t LEFT JOIN l ON l.path = t.target_path
"""


def plan_cache_normalize(files: DataFrame) -> DataFrame:
    """Lower-case copies of cache files unless an equal-size lower-case twin exists.

    ``all_twinned`` is one value for the run: a one-row global aggregate,
    broadcast to every plan row.  Originals may be removed only when true.
    """
    name = basename("path")
    c = files.filter(
        (F.regexp_extract(F.col("path"), r"^cache/([^/]+)$", 1) != "") & F.lower(name).endswith(".cac") & (name != F.lower(name))
    )
    c = c.select(F.col("path").alias("source_path"), "length", F.concat(F.lit("cache/"), F.lower(name)).alias("target_path"))
    tgt = files.select(F.col("path").alias("_tp"), F.col("length").alias("_tl"))
    j = c.join(tgt, (c["target_path"] == tgt["_tp"]) & (c["length"] == tgt["_tl"]), "left")
    j = j.withColumn("action", F.when(F.col("_tp").isNotNull(), "skip").otherwise("copy"))
    flag = j.agg(F.coalesce(F.bool_and(F.col("action") == "skip"), F.lit(True)).alias("all_twinned"))
    flag = flag.withColumn("_run", F.lit(1))
    plan = j.select("source_path", "target_path", "action").withColumn("_run", F.lit(1))
    return plan.join(F.broadcast(flag), "_run").drop("_run")


def cache_normalize_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan of lower-case cache-file copies and whether the originals may be removed."""
    return plan_cache_normalize(listing(spark, root))


CACHE_NORMALIZE_PLAN_SQL = """
WITH l AS (SELECT DISTINCT ON (path) path, length FROM file_listing),
c AS (SELECT path AS source_path, length, 'cache/' || lower(regexp_extract(path, '[^/]*$')) AS target_path FROM l
      WHERE regexp_matches(path, '^cache/[^/]+$') AND lower(path) LIKE '%.cac'
        AND regexp_extract(path, '[^/]*$') <> lower(regexp_extract(path, '[^/]*$'))),
a AS (SELECT c.source_path, c.target_path,
             CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.path = c.target_path AND l.length = c.length)
                  THEN 'skip' ELSE 'copy' END AS action FROM c)
SELECT source_path, target_path, action, (SELECT coalesce(bool_and(action = 'skip'), true) FROM a) AS all_twinned
FROM a
"""


def filter_listing(files: DataFrame, prefix: str = "sfmc/", direct_only: bool = False, substring: str = ".sbd") -> DataFrame:
    """Listed files under ``prefix`` (optionally direct children only) whose name contains ``substring``."""
    p = F.col("path")
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    cond = p.startswith(prefix) & basename(p).contains(substring)
    if direct_only:
        cond = cond & ~rest.contains("/")
    return files.filter(cond).select("path", "length", "modification_time").distinct()


def filter_manifest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Listed files under a prefix whose names contain a substring (case-sensitive, literal)."""
    return filter_listing(read_table(spark, root, "file_listing"))


FILTER_MANIFEST_PATHS_SQL = """
SELECT DISTINCT path, length, modification_time FROM file_listing
WHERE starts_with(path, 'sfmc/') AND contains(regexp_extract(path, '[^/]*$'), '.sbd')
"""


def plan_renames(files: DataFrame, old: str = "from-glider", new: str = "from_glider") -> DataFrame:
    """New path of each file containing ``old`` (every occurrence replaced); refuses existing targets."""
    src = files.select("path").distinct().filter(F.col("path").contains(old))
    src = src.withColumn("new_path", F.replace(F.col("path"), F.lit(old), F.lit(new)))
    tgt = files.select(F.col("path").alias("_tp")).distinct()
    j = src.join(tgt, src["new_path"] == tgt["_tp"], "left")
    exists = F.col("_tp").isNotNull()
    return j.select("path", "new_path", exists.alias("target_exists"), F.when(exists, "refuse").otherwise("move").alias("action"))


def rename_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan of literal path renames (default 'from-glider' to 'from_glider')."""
    return plan_renames(read_table(spark, root, "file_listing"))


RENAME_PLAN_SQL = """
WITH s AS (SELECT DISTINCT path, replace(path, 'from-glider', 'from_glider') AS new_path FROM file_listing
           WHERE contains(path, 'from-glider'))
SELECT path, new_path, new_path IN (SELECT path FROM file_listing) AS target_exists,
       CASE WHEN new_path IN (SELECT path FROM file_listing) THEN 'refuse' ELSE 'move' END AS action
FROM s
"""


def fileopen_time(head: Column) -> Column:
    """The header's fileopen_time (Www_Mmm_dd_HH:mm:ss_yyyy, UTC) as a timestamp; NULL if unparsable."""
    v = header_tag(head, "fileopen_time")
    no_weekday = F.regexp_replace(v, r"^[A-Za-z]{3}_", "")
    ok = v.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)_[A-Za-z]{3}_\d{2}_\d{2}:\d{2}:\d{2}_\d{4}$")
    return F.when(ok, F.try_to_timestamp(no_weekday, F.lit("MMM_dd_HH:mm:ss_yyyy")))


def file_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Time from the glider opening a segment file to its arrival on the shore server, per deployment."""
    inc = incoming_files(listing(spark, root))
    files = listing(spark, root).select("path", "head", "modification_time")
    x = inc.join(files, "path").withColumn("_open", fileopen_time(F.col("head"))).filter(F.col("_open").isNotNull())
    x = x.withColumn("_lat", (F.unix_micros("modification_time") - F.unix_micros("_open")).cast("double") / 1e6)
    counts = [F.count("_v").alias("n_files"), F.min("_v").alias("min_latency_s"), F.max("_v").alias("max_latency_s")]
    g = exact_quantiles(x, ["deployment"], "_lat", [0.5], extra_aggs=counts)
    return g.select("deployment", "n_files", "min_latency_s", F.col("_q")[0].alias("median_latency_s"), "max_latency_s")


def validate_deployments(deployments: DataFrame) -> DataFrame:
    """Register entries checked for mode, project and name, with paths derived for valid ones."""
    d = deployments.distinct()
    parts = F.split(F.col("deployment"), "-")
    date = parts.getItem(1)
    reason = (
        F.when(~F.col("mode").isin("delayed", "rt"), "mode")
        .when(~F.col("project").isin(*PROJECTS), "project")
        .when((F.size(parts) < 2) | ~F.coalesce(date.rlike(r"^[0-9]{8}$"), F.lit(False)), "name")
    )
    d = d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    season = season_label(F.col("project"), F.substring(date, 1, 4), F.substring(date, 5, 2))
    v = F.col("valid")
    return d.select(
        "deployment",
        "project",
        "mode",
        "valid",
        "reason",
        F.when(v, parts.getItem(0)).alias("glider"),
        F.when(v, season).alias("season"),
        F.when(v, F.concat_ws("/", F.col("project"), season, F.col("deployment"))).alias("deployment_path"),
        F.when(v, F.concat(F.col("deployment"), F.lit("-"), F.col("mode"))).alias("product_prefix"),
    )


def deployment_validation(spark: SparkSession, root: str) -> DataFrame:
    """Deployment register entries validated, with glider, season and storage paths for valid ones."""
    return validate_deployments(read_table(spark, root, "deployments"))


DEPLOYMENT_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM deployments),
r AS (SELECT *, CASE WHEN mode NOT IN ('delayed', 'rt') THEN 'mode'
                     WHEN project NOT IN ('FREEBYRD', 'REFOCUS', 'SANDIEGO') THEN 'project'
                     WHEN len(string_split(deployment, '-')) < 2
                       OR NOT regexp_matches(split_part(deployment, '-', 2), '^[0-9]{8}$') THEN 'name' END AS reason,
             split_part(deployment, '-', 2) AS d8 FROM d),
s AS (SELECT *, CASE WHEN project = 'FREEBYRD' THEN
                  CASE WHEN CAST(substr(d8, 5, 2) AS INTEGER) <= 7
                       THEN printf('%d-%02d', CAST(substr(d8, 1, 4) AS INTEGER) - 1, CAST(substr(d8, 1, 4) AS INTEGER) % 100)
                       ELSE printf('%d-%02d', CAST(substr(d8, 1, 4) AS INTEGER), (CAST(substr(d8, 1, 4) AS INTEGER) + 1) % 100) END
                ELSE CAST(CAST(substr(d8, 1, 4) AS INTEGER) AS VARCHAR) END AS season0 FROM r WHERE reason IS NULL)
SELECT r.deployment, r.project, r.mode, r.reason IS NULL AS valid, r.reason,
       CASE WHEN r.reason IS NULL THEN split_part(r.deployment, '-', 1) END AS glider,
       s.season0 AS season,
       CASE WHEN r.reason IS NULL THEN r.project || '/' || s.season0 || '/' || r.deployment END AS deployment_path,
       CASE WHEN r.reason IS NULL THEN r.deployment || '-' || r.mode END AS product_prefix
FROM r LEFT JOIN s USING (deployment, project, mode)
"""


def missing_cache_files(files: DataFrame) -> DataFrame:
    """Sensor-list cache files named by segment headers but not listed: one row per missing cache path."""
    heads = files.filter(F.col("head").isNotNull()).select(
        "path", cache_of(header_tag(F.col("head"), "sensor_list_crc")).alias("cache_path")
    ).filter(F.col("cache_path").isNotNull())
    listed = files.select(F.col("path").alias("cache_path"))
    missing = heads.join(listed, "cache_path", "left_anti")
    return missing.groupBy("cache_path").agg(F.count(F.lit(1)).alias("n_segments"), F.min("path").alias("first_segment"))


def missing_caches(spark: SparkSession, root: str) -> DataFrame:
    """Cache files that segment headers need and the listing lacks."""
    return missing_cache_files(listing(spark, root))


FILE_LATENCY_REPORT_SQL = f"""
WITH i AS ({_INCOMING_SQL}),
f AS (SELECT DISTINCT ON (path) path, modification_time,
             nullif(trim(regexp_extract(head, '(?m)^fileopen_time: ([^\\r\\n]*)', 1)), '') AS v
      FROM file_listing),
t AS (SELECT i.deployment, f.modification_time, try_strptime(f.v, '%a_%b_%d_%H:%M:%S_%Y') AS opened
      FROM i JOIN f USING (path)
      WHERE regexp_matches(f.v, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)_[A-Za-z]{{3}}_[0-9]{{2}}_[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}_[0-9]{{4}}$')),
l AS (SELECT deployment, (epoch_us(modification_time) - epoch_us(opened::TIMESTAMPTZ)) / 1e6 AS latency_s
      FROM t WHERE opened IS NOT NULL)
SELECT deployment, count(*) AS n_files, min(latency_s) AS min_latency_s,
       quantile_cont(latency_s, 0.5) AS median_latency_s, max(latency_s) AS max_latency_s
FROM l GROUP BY deployment
"""
