"""Decoded segment files: observation rows, per-file report and flight/science merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glissade.functions.columns import SENSORS
from glissade.operators.clean import drop_epoch_zero, nan_as_null
from glissade.operators.joins import join_small
from glissade.session import checkpoint_root, use_utc
from glissade.sources import segments as S
from glissade.sources.tables import read_table


def decode_segments(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows of the latest version of every decoded real-time segment file."""
    use_utc(spark)
    return S.decode_segments(read_table(spark, root, "ascii_segments"))


def segment_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per decoded file: data rows, truncated rows and header-only flag."""
    use_utc(spark)
    return S.segment_file_report(read_table(spark, root, "ascii_segments"))


def merge_flight_science(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered table per segment from its separately decoded flight and science files.

    A flight file and its science partner share folder and base name, whatever their case.
    Science files without a flight file are left out; a segment whose science file is missing
    or undecodable keeps its flight rows only.
    """
    use_utc(spark)
    return S.merge_decoded_files(read_table(spark, root, "decoded_files"))


def segment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of segment numbers absent between a mission's first and last decoded flight segment."""
    files = read_table(spark, root, "decoded_files")
    name = F.regexp_extract("content", S.FULL_FILENAME, 1)
    parts = r"^[^-]+-[^-]+-[^-]+-(\d+)-(\d+)$"
    found = files.filter(F.lower(F.substring_index("path", ".", -1)).isin(*S.FLIGHT_SUFFIXES) & name.rlike(parts))
    found = found.select(
        F.split_part("path", F.lit("/"), F.lit(2)).alias("deployment"),
        F.regexp_extract(name, parts, 1).cast("long").alias("mission"),
        F.regexp_extract(name, parts, 2).cast("long").alias("number"),
    ).distinct()
    before = F.lag("number").over(Window.partitionBy("deployment", "mission").orderBy("number"))
    gaps = found.withColumn("_before", before).filter(F.col("number") - F.col("_before") > 1)
    return gaps.select(
        "deployment", "mission", (F.col("_before") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("_before") - 1).alias("n_missing"),
    )


SEGMENT_GAPS_SQL = """
WITH n AS (SELECT path, regexp_extract(content, '(?m)^full_filename:[ \\t]*([^\\r\\n]*?)[ \\t\\r]*$', 1) AS name FROM decoded_files
           WHERE lower(regexp_extract(path, '[^.]*$')) IN ('sbd', 'dbd', 'mbd')),
f AS (SELECT DISTINCT split_part(path, '/', 2) AS deployment, split_part(name, '-', 4)::BIGINT AS mission,
             split_part(name, '-', 5)::BIGINT AS number
      FROM n WHERE regexp_full_match(name, '[^-]+-[^-]+-[^-]+-[0-9]+-[0-9]+')),
s AS (SELECT deployment, mission, range(min(number), max(number)) AS numbers FROM f GROUP BY ALL),
r AS (SELECT deployment, mission, unnest(numbers) AS number FROM s),
a AS (SELECT * FROM r ANTI JOIN f USING (deployment, mission, number)),
g AS (SELECT *, number - row_number() OVER (PARTITION BY deployment, mission ORDER BY number) AS run FROM a)
SELECT deployment, mission, min(number) AS first_missing, max(number) AS last_missing, count(*) AS n_missing
FROM g GROUP BY deployment, mission, run
"""


def compare_copies(obs: DataFrame) -> DataFrame:
    """Each shorter copy of a segment's file against its fullest file: what had arrived, and whether values agree.

    Only keys are read to find the segments with several files; sensors are read for those alone.
    """
    keys = ["deployment", "mode", "segment"]
    sensors = [name for name, kind in obs.dtypes if kind == "double"]
    obs = drop_epoch_zero(nan_as_null(obs))
    sizes = obs.select(*keys, "source_file", "time").distinct().groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("n"))
    largest = F.min_by(F.struct("source_file", "n"), F.struct(-F.col("n"), F.col("source_file")))
    full = sizes.groupBy(*keys).agg(largest.alias("_full"), F.count(F.lit(1)).alias("_files")).filter("_files > 1")
    roles = sizes.join(full, keys).select(
        *keys, "source_file", F.col("n").alias("n_copy"), F.col("_full.source_file").alias("full_file"), F.col("_full.n").alias("n_full")
    ).checkpoint()
    rows = join_small(obs, roles.select(*keys, "source_file", "full_file"), [*keys, "source_file"])
    last = F.max_by(F.struct(*sensors), F.col("line_no")).alias("_v")
    rows = rows.groupBy(*keys, "full_file", "source_file", "time").agg(last)
    is_full = F.col("source_file") == F.col("full_file")
    whole = rows.filter(is_full).select(*keys, "time", F.col("_v").alias("_w"))
    shared = rows.filter(~is_full).join(whole, [*keys, "time"])
    differs = F.lit(False)
    for c in sensors:
        differs = differs | F.coalesce(F.col(f"_v.{c}") != F.col(f"_w.{c}"), F.lit(False))
    counts = shared.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("n_shared"), F.count_if(differs).alias("n_differing"))
    copies = roles.filter(~is_full).join(counts, [*keys, "source_file"], "left").na.fill(0, ["n_shared", "n_differing"])
    return copies.select(
        *keys, F.col("source_file").alias("copy_file"), "full_file", "n_full", "n_copy", "n_shared",
        (F.col("n_shared") / F.col("n_full")).alias("arrived"), "n_differing",
    )


def realtime_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Real-time copies of segments compared with the full files recovered later."""
    use_utc(spark)
    checkpoint_root(spark)
    return compare_copies(read_table(spark, root, "glider_obs").unionByName(read_table(spark, root, "coast_obs")))


def _agreement_sql() -> str:
    differs = " OR ".join(f"coalesce(nullif(c.{s}, 'nan'::DOUBLE) <> nullif(f.{s}, 'nan'::DOUBLE), false)" for s in SENSORS)
    return f"""
WITH o AS (SELECT * FROM glider_obs UNION ALL BY NAME SELECT * FROM coast_obs),
r AS (SELECT * FROM o WHERE time IS NOT NULL AND epoch_us(time) <> 0
      QUALIFY row_number() OVER (PARTITION BY source_file, time ORDER BY line_no DESC) = 1),
n AS (SELECT deployment, mode, segment, source_file, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT *, first_value(source_file) OVER w AS full_file, first_value(n) OVER w AS n_full FROM n
      WINDOW w AS (PARTITION BY deployment, mode, segment ORDER BY n DESC, source_file)),
s AS (SELECT k.deployment, k.mode, k.segment, k.source_file, count(*) AS n_shared, count(*) FILTER ({differs}) AS n_differing
      FROM k JOIN r c USING (deployment, mode, segment, source_file)
      JOIN r f ON f.deployment = k.deployment AND f.mode = k.mode AND f.segment = k.segment AND f.source_file = k.full_file
              AND f.time = c.time
      WHERE k.source_file <> k.full_file GROUP BY ALL)
SELECT k.deployment, k.mode, k.segment, k.source_file AS copy_file, k.full_file, k.n_full, k.n AS n_copy,
       coalesce(n_shared, 0) AS n_shared, coalesce(n_shared, 0) / n_full AS arrived, coalesce(n_differing, 0) AS n_differing
FROM k LEFT JOIN s USING (deployment, mode, segment, source_file) WHERE k.source_file <> k.full_file
"""


REALTIME_AGREEMENT_SQL = _agreement_sql()


def write_segment_files(spark: SparkSession, root: str, out: str) -> None:
    """Write the rows of each segment, one folder per segment; a rewritten file replaces its segment's rows.

    A segment whose latest file has no rows gets one without sensor values or time, so
    that rows of an earlier version do not stay; ``read_segment_files`` leaves it out.
    """
    from glissade.sinks.writers import write_parquet_products

    rows = decode_segments(spark, root)
    files = S.parse_layout(S.latest_versions(read_table(spark, root, "ascii_segments")))
    known = files.filter(F.col("segment").isNotNull()).select("segment").distinct()
    empty = known.join(rows.select("segment").distinct(), "segment", "left_anti")
    write_parquet_products(rows.unionByName(empty, allowMissingColumns=True), out, F.col("segment"), order="line_no")


def read_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``write_segment_files`` stored."""
    return spark.read.parquet(folder).drop("product").filter(F.col("time").isNotNull())
