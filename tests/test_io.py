"""Round trips of the file readers and product writers, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from helpers import assert_frames_match, spark_pdf
from pyspark.sql import functions as F

from glissade.sources import files as FS

# Made-up decoded segment file for the test.
SEGMENT = (
    "num_ascii_tags: 3\n"
    "full_filename: unit01-2022-298-2-0\n"
    "sensor_list_crc: 0A1B2C3D\n"
    "m_present_time m_depth\n"
    "timestamp m\n"
    "8 4\n"
    "1670247900.5 0.5\n"
    "1670247901.5 1.5\n"
)


def test_manifest_and_text_files(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    with open(f"{scratch}/a/b/unit01_sbd.dat", "w") as f:
        f.write(SEGMENT)
    with open(f"{scratch}/a/other.txt", "w") as f:
        f.write("x\n")
    for name in ("_empty.dat", "b/.hidden"):
        open(f"{scratch}/a/{name}", "w").close()
    m = FS.scan_manifest(spark, f"{scratch}/a").collect()
    sizes = {"_empty.dat": 0, "b/.hidden": 0, "other.txt": 2, "b/unit01_sbd.dat": len(SEGMENT)}
    assert {r.path: r.length for r in m} == {f"file:{scratch}/a/{name}": n for name, n in sizes.items()}
    assert all(abs(r.modification_time.timestamp() - os.path.getmtime(r.path[5:])) < 1 for r in m)
    assert {os.path.basename(r.path) for r in FS.scan_manifest(spark, f"file:{scratch}/a", "*.dat").collect()} == {"_empty.dat", "unit01_sbd.dat"}
    t = FS.scan_text_files(spark, f"{scratch}/a", glob="*.dat")
    from glissade.sources.segments import decode_segments

    rows = decode_segments(t).collect()
    assert [r.m_depth for r in sorted(rows, key=lambda r: r.line_no)] == [0.5, 1.5]


def test_attributes_on_which_products_differ_are_dropped(spark, scratch):
    from glissade.plans.products import concat_profile_products

    columns = ["deployment", "mode", "profile_name", "profile_time", "profile_direction", "time"]
    for name, units in (("a", "m"), ("b", "cm")):
        scalars = [F.lit(name).alias(c) for c in columns]
        depth = F.lit(1.0).alias("depth", metadata={"units": units, "long_name": "Depth"})
        spark.range(2).select(*scalars, depth).write.parquet(f"{scratch}/out/product={name}")
    x = concat_profile_products(spark, scratch, f"{scratch}/out")
    assert x.count() == 4
    assert x.schema["depth"].metadata == {"long_name": "Depth"}


def test_segment_headers_from_binary(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    # made-up raw segment: text header followed by binary payload
    with open(f"{scratch}/raw/00010000.sbd", "wb") as f:
        f.write(b"dbd_label: DBD_ASC(dinkum_binary_data)file\nfull_filename: unit01-2022-298-2-0\n")
        f.write(b"sensor_list_crc: 0A1B2C3D\n\x00\x01\xff\xfePAYLOAD")
    h = FS.scan_segment_headers(spark, f"{scratch}/raw").collect()[0]
    assert "full_filename: unit01-2022-298-2-0" in h.head and "PAYLOAD" not in h.head


def test_config_lines_keep_whitespace(spark, scratch):
    os.makedirs(f"{scratch}/gl01-20240101")
    with open(f"{scratch}/gl01-20240101/20240101_solocam.cfg", "w") as f:
        f.write("# comment\n$,settings,1920x1080\n  padded line \n")
    rows = FS.scan_config_lines(spark, scratch).orderBy("line_no").collect()
    assert [(r.deployment, r.file_name, r.line_no, r.line) for r in rows] == [
        ("gl01-20240101", "20240101_solocam.cfg", 1, "# comment"),
        ("gl01-20240101", "20240101_solocam.cfg", 2, "$,settings,1920x1080"),
        ("gl01-20240101", "20240101_solocam.cfg", 3, "  padded line "),
    ]


def test_bottles_and_catalogue(spark, scratch):
    from glissade.plans.calibration import match_bottles

    with open(f"{scratch}/bottles.csv", "w") as f:
        f.write("deployment,cast_id,datetime,depth,density,sal\n")
        f.write("d,1,05/12/2023 13:45,10.0,1027.1,34.1\n")
        f.write("d,1,2023-12-05 13:45,20.0,1027.2,34.2\n")
    row = [("d", "rt", 1.0, dt.datetime(2023, 12, 5, 13, 45), 10.0, 34.0)]
    rows = spark.createDataFrame(row, "deployment string, mode string, dive double, time timestamp, depth double, x_qc double")
    found = match_bottles(FS.scan_bottles(spark, f"{scratch}/bottles.csv"), rows, max_minutes=0).collect()
    assert {r.bottle_depth: r.status for r in found} == {10.0: "matched", 20.0: "unreadable"}
    cat = FS.catalog_from_yaml(
        spark,
        "sci_water_temp:\n  nc_var_name: temperature\n  dtype: f4\n  attrs:\n    units: Celsius\n    long_name: Temperature\n",
    ).collect()[0]
    assert cat.nc_var_name == "temperature" and cat.units == "Celsius" and cat.attrs["long_name"] == "Temperature"


def test_raw_checkpoint_is_kept_unless_clobbered(spark, sf001, scratch):
    from glissade.plans.timeseries import prepare_timeseries, run_prepare_timeseries

    out = f"{scratch}/run"
    counts = run_prepare_timeseries(spark, sf001, out)
    assert counts.count() == spark.read.parquet(f"{sf001}/glider_obs.parquet").select("deployment", "mode").distinct().count()
    first = spark.read.parquet(f"{out}/observations").count()
    run_prepare_timeseries(spark, sf001, out)
    assert spark.read.parquet(f"{out}/observations").count() == first
    run_prepare_timeseries(spark, sf001, out, clobber=True)
    assert spark.read.parquet(f"{out}/observations").count() == first
    series = spark.read.parquet(f"{out}/series")
    lead = ["deployment", "mode", "time"]
    series = series.select(*lead, *[c for c in series.columns if c not in lead])
    assert_frames_match(spark_pdf(series), spark_pdf(prepare_timeseries(spark, sf001)), lead)


def test_image_and_config_writers(spark, sf001, scratch):
    from glissade.plans import configs, imagery

    imagery.write_image_metadata_files(spark, sf001, f"{scratch}/img")
    meta = imagery.image_metadata(spark, sf001)
    for dep in [r.deployment for r in meta.select("deployment").distinct().collect()]:
        parts = sorted(glob.glob(f"{scratch}/img/product={dep}-imagery-metadata.csv/part-*"))
        lines = [ln for p in parts for ln in open(p) if not ln.startswith("img_file")]
        assert len(lines) == meta.filter(F.col("deployment") == dep).count()
    repeats = imagery.write_image_lists(spark, sf001, f"{scratch}/lists")
    assert repeats.columns == ["deployment", "img_file"]
    listed = imagery.image_listing_export(spark, sf001).filter("out_path is not null").select("out_path", "img_file")
    back = spark.read.option("header", True).csv(f"{scratch}/lists")
    path = F.concat_ws("/", "project", "year", "deployment", F.lit("sensors"), "cam_type", F.lit("images.csv"))
    assert sorted(back.select(path, "img_file").collect()) == sorted(listed.collect())
    configs.write_config_timelines(spark, sf001, f"{scratch}/cfg")
    configs.write_settings_timelines(spark, sf001, f"{scratch}/settings")
    n = configs.camera_config_timeline(spark, sf001).count()
    written = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/cfg")
    assert written.count() == n


def test_segment_writer_replaces_segments(spark, sf001, scratch):
    from glissade.plans.segments import decode_segments, read_segment_files, write_segment_files

    write_segment_files(spark, sf001, f"{scratch}/seg")
    write_segment_files(spark, sf001, f"{scratch}/seg")
    assert read_segment_files(spark, f"{scratch}/seg").count() == decode_segments(spark, sf001).count()


def test_segment_rewritten_without_rows_loses_its_rows(spark, scratch):
    from glissade.plans.segments import read_segment_files, write_segment_files

    t = dt.datetime(2022, 12, 5)
    first = [("a_sbd.dat", t, SEGMENT)]
    header_only = [*first, ("a_sbd.dat", t + dt.timedelta(days=1), SEGMENT[: SEGMENT.index("1670247900.5")])]
    for run, (versions, left) in enumerate([(first, 2), (header_only, 0)]):
        table = spark.createDataFrame(versions, "path string, modification_time timestamp, content string")
        table.write.parquet(f"{scratch}/{run}/ascii_segments.parquet")
        write_segment_files(spark, f"{scratch}/{run}", f"{scratch}/out")
        assert read_segment_files(spark, f"{scratch}/out").count() == left


def test_folders_become_tables(spark, scratch):
    """Made-up files of every kind, one of them broken and one in no known root; then some are loaded again."""
    from glissade.sources.folders import load_folders

    def put(path, text):
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "wb") as f:
            f.write(text if isinstance(text, bytes) else text.encode())

    put("decoded/cards/gl01-20240101/1.dbd", SEGMENT)
    put("decoded/cards/gl01-20240101/2.dbd", "")
    put("raw/cards/gl01-20240101/1.dbd", b"full_filename: a\nsensor_list_crc: 1A\n\x00\xff" + b"x" * 100_000)
    put("raw/cache/1a.cac", b"\x00")
    put("images/imagery/gl01-20240101/images/Dir0000/cam 1.jpg", b"\xff\xd8")
    put("config/gl01-20240101/20240101_solocam.cfg", "one\n\n  three \n")
    put("bottles/gl01-20240101.csv", "cast_id,datetime,depth,density,sal\n7,05/12/2023 13:45,10.5,1027.125,\n")
    put("bottles/gl02-20240101.csv", "cast_id,datetime,depth,density,sal\nseven,,,,\n")
    put("catalogue/sensor_defs.yml", "m_Depth:\n  nc_var_name: depth\n  dtype: f4\n  attrs: {units: m, valid_min: 0, comment: null}\n")
    put("elsewhere/note.txt", "?")
    report = {r.path: r for r in load_folders(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert len(report) == 10
    assert {p for p, r in report.items() if r.problem} == {"elsewhere/note.txt", "bottles/gl02-20240101.csv"}
    assert report["config/gl01-20240101/20240101_solocam.cfg"].n_rows == 3
    table = lambda name: spark.read.parquet(f"{scratch}/out/{name}.parquet")
    assert {r.path: r.content for r in table("decoded_files").collect()} == {"cards/gl01-20240101/1.dbd": SEGMENT, "cards/gl01-20240101/2.dbd": ""}
    assert {r.path: r.head for r in table("file_listing").collect()} == {
        "cards/gl01-20240101/1.dbd": "full_filename: a\nsensor_list_crc: 1A\n", "cache/1a.cac": None}
    assert [r.deployment for r in table("camera_images").collect()] == ["gl01-20240101"]
    assert [r.line for r in table("camera_config_lines").orderBy("line_no").collect()] == ["one", "", "  three "]
    assert [tuple(r) for r in table("bottle_samples").collect()] == [("gl01-20240101", 7, "05/12/2023 13:45", 10.5, 1027.125, None)]
    sensor = table("sensor_defs").first()
    assert (sensor.sensor, sensor.units, sensor.valid_min, sensor.attrs[0].key) == ("m_Depth", "m", 0.0, "comment")

    put("config/gl01-20240101/20240101_solocam.cfg", "only\n")
    put("bottles/gl01-20240101.csv", "cast_id,datetime,depth,density,sal\n")
    put("catalogue/sensor_defs.yml", "m_roll: {dtype: f4}\n")
    load_folders(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [r.line for r in table("camera_config_lines").collect()] == ["only"]
    assert table("bottle_samples").count() == 0 and table("decoded_files").count() == 2
    assert [r.sensor for r in table("sensor_defs").collect()] == ["m_roll"]


def test_many_files_are_read_by_many_tasks(spark):
    """A made-up listing; images are not opened."""
    from glissade.sources.folders import KINDS, read_kind

    name = F.format_string("imagery/gl01-20240101/cam %d.jpg", "id")
    files = spark.range(1000).select(name.alias("path"), name.alias("name"), F.lit(1).cast("long").alias("length"), F.current_timestamp().alias("modification_time"))
    tasks = read_kind(files, KINDS["images"]).groupBy(F.spark_partition_id()).agg(F.count("file"), F.count_distinct("path")).collect()
    assert len(tasks) >= 4 and sum(n for _, n, _ in tasks) == sum(n for _, _, n in tasks) == 1000


def test_headers_are_read_in_pieces():
    import io

    tags = b"".join(b"tag_%s: %d\n" % (b"x" * (i % 9), i) for i in range(1000))
    for end in (b"", b"\x00\x01", b"no tag\n", b"9: x"):
        stream = io.BytesIO(tags.replace(b"tag_xx", b"tag_") + end + b"\x00" * 3_000_000 * bool(end))
        assert FS.read_header(stream, piece=64) == tags.replace(b"tag_xx", b"tag_")
        assert stream.tell() < len(tags) + 200


def test_colliding_sensor_names_are_refused(spark):
    from glissade.operators.clean import lowercase_columns

    assert lowercase_columns(spark.createDataFrame([(1, 2)], ["m_Depth", "Time"])).columns == ["m_depth", "time"]
    with pytest.raises(ValueError, match="m_depth"):
        lowercase_columns(spark.createDataFrame([(1, 2)], ["m_Depth", "m_depth"]))


def test_raw_checkpoint_survives_an_early_end(spark, sf001, scratch):
    """A run that fails while it writes observations leaves nothing that hides the profiles from the next."""
    from glissade.plans.timeseries import scan_checkpoint, write_raw_checkpoint

    obs, profiles = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("glider_obs", "glider_profiles"))
    broken = obs.withColumn("line_no", F.when(F.rand() >= 0, F.raise_error(F.lit("lost"))).cast("long"))
    with pytest.raises(Exception, match="lost"):
        write_raw_checkpoint(broken, profiles, f"{scratch}/out")
    write_raw_checkpoint(obs, profiles, f"{scratch}/out")
    stored = scan_checkpoint(spark, f"{scratch}/out")
    assert [t.count() for t in stored] == [obs.count(), profiles.count()]
