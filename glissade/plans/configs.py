"""Camera configuration files: meaningful-line timelines and positional settings.

Configuration files arrive as (deployment, file_name, line_no, line) rows.  A
file name is ``{yyyyMMdd}[T{HHmmss}]_{kind}`` with kind ``sample87.ma``,
``solocam.cfg``, ``solocam.ini`` or ``proglets.dat``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glissade.sources.tables import read_table

# Order in which the kinds appear in a deployment's timeline file.
KIND_ORDER = ("sample87.ma", "solocam.cfg", "solocam.ini", "proglets.dat")

# The 30 positional settings of a camera '.cfg' file, in file order.
SETTING_NAMES = (
    "settings",
    "resolution",
    "awb_redgain",
    "awb_bluegain",
    "monochrome",
    "exposure",
    "auto_exp",
    "iso",
    "frame_rate",
    "shutter_duration",
    "file_manager",
    "file_type",
    "file_name_setting",
    "timestamp_setting",
    "storage_shutdown",
    "uv_lamp_manager",
    "uv_lamp_on",
    "uv_lamp_pwm",
    "uv_lamp_duration",
    "uv_lamp_schedule",
    "sys_param",
    "warmup",
    "flash_duration",
    "none1",
    "none2",
    "timelapse",
    "timelapse_interval",
    "timelapse_images",
    "lamp",
    "lamp_pwm",
)


def config_timeline(lines: DataFrame) -> DataFrame:
    """Kept lines of every configuration file, by kind-specific rules (case-sensitive).

    * mission arguments (``sample87.ma``): whitespace squeezed, lines starting
      ``b_arg`` kept up to the first ``#``;
    * camera settings (``solocam.cfg``): lines starting ``$,``;
    * camera parameters (``solocam.ini``): lines containing both ``:`` and ``_``;
    * proglets (``proglets.dat``): lines with ``#`` anywhere dropped, lines
      containing ``proglet`` kept once per file, at their first line number.
    """
    x = lines.withColumn("kind", F.regexp_extract(F.col("file_name"), r"^[^_]*_(.*)$", 1))
    squeezed = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+", " ")
    ma = (
        x.filter(F.col("kind") == "sample87.ma")
        .withColumn("_sq", squeezed)
        .filter(F.col("_sq").startswith("b_arg"))
        .withColumn("line", F.substring_index(F.col("_sq"), "#", 1))
        .drop("_sq")
    )
    cfg = x.filter((F.col("kind") == "solocam.cfg") & F.col("line").startswith("$,"))
    ini = x.filter((F.col("kind") == "solocam.ini") & F.col("line").contains(":") & F.col("line").contains("_"))
    prog = (
        x.filter((F.col("kind") == "proglets.dat") & ~F.col("line").contains("#") & F.col("line").contains("proglet"))
        .groupBy("deployment", "file_name", "kind", "line")
        .agg(F.min("line_no").alias("line_no"))
    )
    cols = ["deployment", "file_name", "kind", "line_no", "line"]
    return ma.select(*cols).unionByName(cfg.select(*cols)).unionByName(ini.select(*cols)).unionByName(prog.select(*cols))


def camera_config_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Meaningful configuration lines of every uploaded camera file."""
    return config_timeline(read_table(spark, root, "camera_config_lines"))


CAMERA_CONFIG_TIMELINE_SQL = """
WITH x AS (SELECT *, regexp_extract(file_name, '^[^_]*_(.*)$', 1) AS kind FROM camera_config_lines),
ma AS (SELECT deployment, file_name, kind, line_no,
              split_part(regexp_replace(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '#', 1) AS line
       FROM x WHERE kind = 'sample87.ma'
         AND starts_with(regexp_replace(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), 'b_arg')),
cfg AS (SELECT deployment, file_name, kind, line_no, line FROM x WHERE kind = 'solocam.cfg' AND starts_with(line, '$,')),
ini AS (SELECT deployment, file_name, kind, line_no, line FROM x
        WHERE kind = 'solocam.ini' AND contains(line, ':') AND contains(line, '_')),
pr AS (SELECT deployment, file_name, kind, min(line_no) AS line_no, line FROM x
       WHERE kind = 'proglets.dat' AND NOT contains(line, '#') AND contains(line, 'proglet') GROUP BY ALL)
SELECT * FROM ma UNION ALL SELECT * FROM cfg UNION ALL SELECT * FROM ini UNION ALL SELECT * FROM pr
"""


def settings_timeline(lines: DataFrame) -> DataFrame:
    """One row per camera '.cfg' file: id, upload date and time and its first 30 setting tokens."""
    files = lines.filter(F.col("file_name").endswith("_solocam.cfg")).select("deployment", "file_name").distinct()
    stamp = F.substring_index(F.col("file_name"), "_", 1)
    has_t = F.instr(stamp, "T") > 0
    files = files.select(
        "deployment",
        "file_name",
        F.row_number().over(Window.partitionBy("deployment").orderBy("file_name")).cast("int").alias("cfg_id"),
        F.substring_index(stamp, "T", 1).alias("cfg_date"),
        F.when(has_t, F.substring_index(stamp, "T", -1)).otherwise(F.lit("000000")).alias("cfg_time"),
        F.lit("solocam.cfg").alias("cfg_source"),
    )
    tok = (
        lines.filter(F.col("file_name").endswith("_solocam.cfg") & F.col("line").startswith("$,"))
        .select("deployment", "file_name", "line_no", F.posexplode(F.split(F.col("line"), ",")).alias("pos", "tok"))
        .filter(F.col("pos") > 0)
        .withColumn("tok", F.regexp_replace(F.col("tok"), r"[\"\s]", ""))
        .filter(F.col("tok") != "")
    )
    w = Window.partitionBy("deployment", "file_name").orderBy("line_no", "pos")
    tok = tok.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") <= len(SETTING_NAMES))
    wide = tok.groupBy("deployment", "file_name").agg(
        *[F.max(F.when(F.col("_i") == i + 1, F.col("tok"))).alias(n) for i, n in enumerate(SETTING_NAMES)]
    )
    return files.join(wide, ["deployment", "file_name"], "left").select(
        "deployment", "file_name", "cfg_id", "cfg_date", "cfg_time", "cfg_source", *SETTING_NAMES
    )


def camera_settings_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Positional camera settings per uploaded '.cfg' file, with upload date and time."""
    return settings_timeline(read_table(spark, root, "camera_config_lines"))


_SETTING_COLS = ",\n       ".join(f"max(CASE WHEN i = {i + 1} THEN tok END) AS {n}" for i, n in enumerate(SETTING_NAMES))

CAMERA_SETTINGS_TIMELINE_SQL = f"""
WITH f AS (SELECT DISTINCT deployment, file_name FROM camera_config_lines WHERE suffix(file_name, '_solocam.cfg')),
fi AS (SELECT deployment, file_name,
              CAST(row_number() OVER (PARTITION BY deployment ORDER BY file_name) AS INTEGER) AS cfg_id,
              split_part(split_part(file_name, '_', 1), 'T', 1) AS cfg_date,
              CASE WHEN contains(split_part(file_name, '_', 1), 'T') THEN split_part(split_part(file_name, '_', 1), 'T', 2)
                   ELSE '000000' END AS cfg_time,
              'solocam.cfg' AS cfg_source FROM f),
t AS (SELECT deployment, file_name, line_no, u.pos, regexp_replace(u.tok, '["\\s]', '', 'g') AS tok
      FROM camera_config_lines,
           LATERAL (SELECT unnest(string_split(line, ',')) AS tok, generate_subscripts(string_split(line, ','), 1) AS pos) u
      WHERE suffix(file_name, '_solocam.cfg') AND starts_with(line, '$,')),
r AS (SELECT *, row_number() OVER (PARTITION BY deployment, file_name ORDER BY line_no, pos) AS i
      FROM t WHERE pos > 1 AND tok <> ''),
w AS (SELECT deployment, file_name,
       {_SETTING_COLS}
      FROM r WHERE i <= 30 GROUP BY deployment, file_name)
SELECT fi.*, {", ".join("w." + n for n in SETTING_NAMES)}
FROM fi LEFT JOIN w USING (deployment, file_name)
"""


def write_config_timelines(spark: SparkSession, root: str, out: str) -> None:
    """Write one configuration timeline per deployment, kinds in the order ma, cfg, ini, proglets.

    Leading and trailing white space of lines is kept as written.
    """
    from glissade.sinks.writers import write_ordered_csv

    t = camera_config_timeline(spark, root)
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    t = t.withColumn("_kind_rank", rank)
    product = F.concat(F.col("deployment"), F.lit("-config-timeline.csv"))
    write_ordered_csv(t, out, product, ["file_name", "kind", "line_no", "line"], order=["_kind_rank", "file_name", "line_no"])


def write_settings_timelines(spark: SparkSession, root: str, out: str) -> None:
    """Write the camera settings timeline of each deployment, in upload order."""
    from glissade.sinks.writers import write_ordered_csv

    t = camera_settings_timeline(spark, root)
    product = F.concat(F.col("deployment"), F.lit("-settings-timeline.csv"))
    cols = [c for c in t.columns if c != "deployment"]
    write_ordered_csv(t, out, product, cols, order=["cfg_id"])
