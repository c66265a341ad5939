"""Decoded segment text files to observation rows, entirely in JVM expressions.

A decoded segment file is ``num_ascii_tags: N`` followed by N-1 ``key: value``
header lines, a line of sensor names, one of units, one of byte widths and
then space-separated data rows with ``NaN`` for missing values.  Each file is
one row (path, modification_time, content); parsing explodes its lines inside
the task that holds it, so files are decoded in parallel with no driver work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.operators.joins import join_small

# Sensors kept from decoded real-time files, in output order.
SEGMENT_SENSORS = (
    "m_depth",
    "m_pitch",
    "m_roll",
    "m_heading",
    "m_gps_lat",
    "m_gps_lon",
    "c_wpt_lat",
    "c_wpt_lon",
    "sci_water_cond",
    "sci_water_temp",
    "sci_water_pressure",
    "sci_flbbcd_chlor_units",
    "sci_flbbcd_bb_units",
    "sci_oxy4_oxygen",
)

# Suffixes of flight files and of their science partners.
FLIGHT_SUFFIXES = ("sbd", "dbd", "mbd")
SCIENCE_SUFFIXES = ("tbd", "ebd", "nbd")

# Header line that names the segment.
FULL_FILENAME = r"(?m)^full_filename:[ \t]*([^\r\n]*?)[ \t]*$"

# Time sensors of flight and science rows (epoch seconds).
FLIGHT_TIME = "m_present_time"
SCIENCE_TIME = "sci_m_present_time"


def latest_versions(files: DataFrame) -> DataFrame:
    """The latest version (greatest modification_time) of each path; a path has one version per time.

    Versions are chosen by path and time alone, so texts are neither shuffled nor, when
    outdated, parsed.
    """
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return join_small(files, latest, ["path", "modification_time"], "left_semi").select("path", "modification_time", "content")


def _split_blanks(c: Column) -> Column:
    return F.split(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""), r"[ \t]+")


def parse_layout(files: DataFrame) -> DataFrame:
    """Per file: its lines, header size, lower-cased sensor names, units and segment name."""
    lines = F.split(F.regexp_replace(F.col("content"), "\r", ""), "\n")
    x = files.withColumn("_lines", lines)
    n = F.regexp_extract(F.element_at(F.col("_lines"), 1), r"^num_ascii_tags:\s*(\d+)", 1)
    x = x.withColumn("_n", F.when(n != "", n.cast("int")))
    names = F.transform(_split_blanks(F.try_element_at(F.col("_lines"), F.col("_n") + 1)), lambda s: F.lower(s))
    units = _split_blanks(F.try_element_at(F.col("_lines"), F.col("_n") + 2))
    full = F.regexp_extract(F.col("content"), FULL_FILENAME, 1)
    return x.withColumn("_names", names).withColumn("_units", units).withColumn(
        "segment", F.when(full != "", F.translate(F.lower(full), "-", "_"))
    )


def _field(name: str) -> tuple[Column, Column]:
    idx = F.array_position(F.col("_names"), name)
    val = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int")).try_cast("double"))
    unit = F.when(idx > 0, F.try_element_at(F.col("_units"), idx.cast("int")))
    return F.nanvl(val, F.lit(None).cast("double")), unit


def decode_segments(files: DataFrame, sensors: Sequence[str] = SEGMENT_SENSORS) -> DataFrame:
    """Observation rows of the latest version of each decoded segment file.

    One row per data row whose field count equals the file's sensor count;
    truncated rows and header-only files give none.  'NaN' is NULL; time is
    ``m_present_time``, else ``sci_m_present_time``, to the microsecond; rows
    with neither are dropped.  Pressure recorded in bar becomes dbar.  Sensors
    absent from a file are NULL.  ``sensors`` selects the kept sensors before
    anything else is parsed.
    """
    x = parse_layout(latest_versions(files))
    x = x.select(
        "path",
        "segment",
        "_n",
        "_names",
        "_units",
        F.posexplode(F.col("_lines")).alias("_i", "_line"),
    )
    # data rows start after the tags, names, units and byte-width lines
    x = x.filter(F.col("_n").isNotNull() & (F.col("_i") >= F.col("_n") + 3))
    x = x.withColumn("_fields", _split_blanks(F.col("_line"))).filter(F.size("_fields") == F.size("_names"))
    ft, _ = _field(FLIGHT_TIME)
    st, _ = _field(SCIENCE_TIME)
    secs = F.coalesce(ft, st)
    cols = []
    for s in sensors:
        v, unit = _field(s.lower())
        if s == "sci_water_pressure":
            v = F.when(unit == "bar", v * 10.0).otherwise(v)
        cols.append(v.alias(s))
    out = x.select(
        "path",
        "segment",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        F.timestamp_micros(F.round(secs * 1e6).cast("long")).alias("time"),
        *cols,
    )
    return out.filter(F.col("time").isNotNull())


def segment_file_report(files: DataFrame) -> DataFrame:
    """Per latest file version: data rows decoded, truncated rows and whether it is header-only."""
    x = parse_layout(latest_versions(files)).select(
        "path", "segment", "_n", "_names", F.posexplode(F.col("_lines")).alias("_i", "_line")
    )
    x = x.withColumn("_data", F.col("_n").isNotNull() & (F.col("_i") >= F.col("_n") + 3) & (F.trim("_line") != ""))
    x = x.withColumn("_ok", F.col("_data") & (F.size(_split_blanks(F.col("_line"))) == F.size("_names")))
    g = x.groupBy("path", "segment").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("n_rows"),
        F.count(F.when(F.col("_data") & ~F.col("_ok"), 1)).alias("n_truncated"),
    )
    return g.withColumn("header_only", F.col("n_rows") + F.col("n_truncated") == 0)


def merge_decoded_files(files: DataFrame, sensors: Sequence[str] = SEGMENT_SENSORS) -> DataFrame:
    """Rows of separately decoded flight files merged with those of their science partners on exact time.

    Partners share folder and base name in any case.  A sensor takes its last flight value at
    that time, else its last science value, so neither file hides what the other recorded.
    ``source`` tells which files had a row at that time.
    """
    files = files.withColumns({
        "_pair": F.lower(F.regexp_extract("path", r"^(.*)\.[^./]*$", 1)), "_kind": F.lower(F.substring_index("path", ".", -1)),
    }).filter(F.col("_kind").isin(*FLIGHT_SUFFIXES, *SCIENCE_SUFFIXES))
    pairs = files.select("path", "_pair", F.col("_kind").isin(*FLIGHT_SUFFIXES).alias("_flight"))
    rows = decode_segments(files.select("path", "modification_time", "content"), sensors).join(pairs, "path")
    rank = F.struct("_flight", "path", "line_no")
    merged = rows.groupBy("_pair", "time").agg(
        F.max_by("segment", rank).alias("segment"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in sensors],
        F.bool_or("_flight").alias("_f"),
        F.bool_or(~F.col("_flight")).alias("_s"),
    )
    flown = files.filter(F.col("_kind").isin(*FLIGHT_SUFFIXES) & (F.col("content") != "")).select("_pair").distinct()
    source = F.when(F.col("_f") & F.col("_s"), "both").when(F.col("_f"), "flight").otherwise("science")
    merged = merged.join(flown, "_pair", "left_semi").withColumn("source", source)
    return merged.select(F.col("_pair").alias("raw_file"), "segment", "time", *sensors, "source").orderBy("raw_file", "time")
