"""Decoding of segment text: hand-made files covering the layout's odd cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from glissade.sources import segments as S

UTC = dt.timezone.utc

# Made-up segment files for the test: CRLF endings, mixed-case names, trailing
# blanks, a truncated last row, NaN, pressure in bar and a header-only file.
FLIGHT = (
    "num_ascii_tags: 4\r\n"
    "full_filename: unit01-2022-298-2-0\r\n"
    "filename_extension: sbd\r\n"
    "sensor_list_crc: 0A1B2C3D\r\n"
    "m_present_time M_Depth m_pitch sci_water_pressure  \r\n"
    "timestamp m rad bar\r\n"
    "8 4 4 4\r\n"
    "1670247900.5 0.5 NaN 1.25\r\n"
    "  1670247904.000001   NaN -0.45 NaN  \r\n"
    "1670247908.0 2.5\r\n"
)
HEADER_ONLY = (
    "num_ascii_tags: 3\n"
    "full_filename: unit01-2022-298-2-1\n"
    "filename_extension: sbd\n"
    "m_present_time m_depth\n"
    "timestamp m\n"
    "8 4\n"
)
SCIENCE = (
    "num_ascii_tags: 2\n"
    "full_filename: unit01-2022-298-2-2\n"
    "sci_m_present_time sci_water_temp\n"
    "timestamp degc\n"
    "8 4\n"
    "1670247910.25 3.5\n"
    "NaN 4.0\n"
)


def _files(spark):
    t0 = dt.datetime(2022, 10, 25, tzinfo=UTC)
    t1 = dt.datetime(2022, 10, 26, tzinfo=UTC)
    rows = [
        ("a/unit01_2022_298_2_0_sbd.dat", t0, "num_ascii_tags: 1\nstale version\n"),
        ("a/unit01_2022_298_2_0_sbd.dat", t1, FLIGHT),
        ("a/unit01_2022_298_2_1_sbd.dat", t0, HEADER_ONLY),
        ("a/unit01_2022_298_2_2_tbd.dat", t0, SCIENCE),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, content string")


def test_decode_rows_and_rules(spark):
    out = S.decode_segments(_files(spark)).orderBy("path", "line_no").collect()
    assert [(r.path.split("/")[-1], r.line_no) for r in out] == [
        ("unit01_2022_298_2_0_sbd.dat", 8),
        ("unit01_2022_298_2_0_sbd.dat", 9),
        ("unit01_2022_298_2_2_tbd.dat", 6),
    ]
    first, second, sci = out
    assert first.segment == "unit01_2022_298_2_0"
    assert first.time == dt.datetime(2022, 12, 5, 13, 45, 0, 500000)
    assert first.m_depth == 0.5 and first.m_pitch is None
    assert first.sci_water_pressure == 12.5
    assert second.time == dt.datetime(2022, 12, 5, 13, 45, 4, 1)
    assert second.m_depth is None and second.m_pitch == -0.45
    assert sci.sci_water_temp == 3.5 and sci.m_depth is None
    assert sci.time == dt.datetime(2022, 12, 5, 13, 45, 10, 250000)


def test_sensor_selection_and_report(spark):
    out = S.decode_segments(_files(spark), ["m_depth"])
    assert out.columns == ["path", "segment", "line_no", "time", "m_depth"]
    rep = {r.path.split("/")[-1]: r for r in S.segment_file_report(_files(spark)).collect()}
    assert rep["unit01_2022_298_2_0_sbd.dat"].n_truncated == 1
    assert rep["unit01_2022_298_2_0_sbd.dat"].n_rows == 2
    assert rep["unit01_2022_298_2_1_sbd.dat"].header_only


def _decoded(time: str, sensors: str, *rows: str) -> str:
    """Made-up decoded file with two sensors beside the time."""
    head = f"num_ascii_tags: 2\nfull_filename: unit01-2022-298-2-0\n{time} {sensors}\ns m degc\n8 4 4\n"
    return head + "".join(f"{r}\n" for r in rows)


def test_merge_keeps_values_of_both_files(spark):
    t = dt.datetime(2022, 10, 25, tzinfo=UTC)
    both = "m_depth sci_water_temp"
    rows = [
        ("cards/d/0001.dbd", t, _decoded("m_present_time", both, "1 1.0 9.0", "2 2.0 NaN", "2 2.5 NaN")),
        ("cards/d/0001.EBD", t, _decoded("sci_m_present_time", both, "1 NaN 4.0", "2 7.0 5.0", "3 NaN 6.0")),
        ("cards/d/0002.dbd", t, _decoded("m_present_time", both, "1 3.0 NaN")),
        ("cards/d/0002.ebd", t, ""),
        ("cards/d/0003.dbd", t, ""),
        ("cards/d/0003.ebd", t, _decoded("sci_m_present_time", both, "1 NaN 4.0")),
    ]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, content string")
    out = S.merge_decoded_files(files, ["m_depth", "sci_water_temp"]).collect()
    assert [(r.raw_file[-1], r.time.second, r.m_depth, r.sci_water_temp, r.source) for r in out] == [
        ("1", 1, 1.0, 9.0, "both"),
        ("1", 2, 2.5, 5.0, "both"),  # the flight file logged this time twice: its last value counts
        ("1", 3, None, 6.0, "science"),
        ("2", 1, 3.0, None, "flight"),
    ]


def test_decode_real_tables(spark, sf001):
    from glissade.plans.segments import decode_segments

    df = decode_segments(spark, sf001)
    assert df.columns[:4] == ["path", "segment", "line_no", "time"]
    n = df.count()
    assert n > 0
    assert df.select("path", "line_no").distinct().count() == n
    assert df.filter(F.col("time").isNull()).count() == 0
