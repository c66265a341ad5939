"""From folders of files to the tables that all jobs read.

A folder holds one root per kind of file: ``decoded`` (decoded segment text), ``raw`` (binary segment files and caches),
``images``, ``config/{deployment}``, ``bottles/{deployment}.csv`` and ``catalogue``. Files are listed and read inside tasks, one at a
time; a file that cannot be read is reported and the others go on.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.session import scratch_folder, spread_files
from glissade.sources.files import open_storage, read_header, scan_manifest
from glissade.sources.tables import read_if_exists


def decode_text(data: bytes) -> str:
    """Text of a file: UTF-8, else the instruments' ISO-8859-1."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("ISO-8859-1")


def config_lines(name: str, text: str) -> list[tuple]:
    """Numbered lines; a final newline ends the last one rather than starting another."""
    deployment, found, file_name = name.rpartition("/")
    if not found or not deployment:
        raise ValueError("not in a deployment's folder")
    lines = text.replace("\r", "").removesuffix("\n").split("\n")
    return [(deployment.rpartition("/")[2], file_name, i, line) for i, line in enumerate(lines, 1)]


def bottle_rows(name: str, text: str) -> list[tuple]:
    """Bottle samples of one deployment; empty fields are NULL and dates stay text."""
    number = lambda kind, value: kind(value) if value else None
    return [
        (name.rpartition("/")[2].removesuffix(".csv"), number(int, r["cast_id"]), r["datetime"] or None,
         *[number(float, r[c]) for c in ("depth", "density", "sal")])
        for r in csv.DictReader(io.StringIO(text))
    ]


def catalogue_rows(name: str, text: str) -> list[tuple]:
    """Sensor definitions: published name, storage type and attributes by sensor."""
    import yaml

    rows = []
    for sensor, entry in (yaml.safe_load(text) or {}).items():
        entry = entry or {}
        attrs = dict(entry.get("attrs") or {})
        own = [attrs.pop(c, None) for c in ("units", "long_name", "valid_min", "valid_max")]
        bounds = [None if v is None else float(v) for v in own[2:]]
        rest = [{"key": str(k), "value": None if v is None else str(v)} for k, v in attrs.items()]
        rows.append((str(sensor), entry.get("nc_var_name"), entry.get("dtype"), entry.get("type"), *own[:2], *bounds, rest))
    return rows


@dataclass(frozen=True)
class Kind:
    """How the files of one root fill a table.

    ``key`` tells which file a row is from: columns, each with its SQL expression over the file's path. Without it the file is the whole table.
    """

    table: str
    schema: str
    key: dict[str, str]
    parse: Callable[[str, str], list[tuple]] | None = None  # rows of a whole text; without it the file's own row counts
    content: str = ""  # column of the file's own row that holds what is read of it
    header_only: bool = False


LISTED = "path string, length long, modification_time timestamp"
KINDS = {
    "decoded": Kind("decoded_files", "path string, modification_time timestamp, content string", {"path": "file"}, content="content"),
    "raw": Kind("file_listing", f"{LISTED}, head string", {"path": "file"}, content="head", header_only=True),
    "images": Kind("camera_images", f"deployment string, {LISTED}", {"path": "file"}),
    "config": Kind(
        "camera_config_lines", "deployment string, file_name string, line_no int, line string",
        {"deployment": "split_part(file, '/', -2)", "file_name": "split_part(file, '/', -1)"}, config_lines,
    ),
    "bottles": Kind(
        "bottle_samples", "deployment string, cast_id long, datetime string, depth double, density double, sal double",
        {"deployment": "replace(split_part(file, '/', -1), '.csv')"}, bottle_rows,
    ),
    "catalogue": Kind(
        "sensor_defs",
        "sensor string, nc_var_name string, dtype string, type string, units string, long_name string, valid_min double, valid_max double, "
        "attrs array<struct<key:string,value:string>>", {}, catalogue_rows,
    ),
}


# A task passes on what it has read when it holds so many rows, or rows of so many bytes of files.
HELD_ROWS, HELD_BYTES = 10_000, 4 << 20


def read_kind(files: DataFrame, kind: Kind) -> DataFrame:
    """The rows that files (path, name, length, modification_time) give, with ``file`` and ``problem``; ``name`` is the path under the root."""
    columns = [c.split()[0] for c in kind.schema.replace("array<struct<key:string,value:string>>", "list").split(", ")]

    def own_row(file, data: bytes | None) -> tuple:
        parts = file.name.split("/")
        values = {
            "path": file.name, "length": file.length, "modification_time": file.modification_time,
            "deployment": parts[1] if len(parts) > 2 else None, kind.content: decode_text(data) if data else ("" if kind.content == "content" else None),
        }
        return tuple(values[c] for c in columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        table = lambda: pd.DataFrame(held, columns=[*columns, "file", "problem", "found"], dtype=object)
        for file in (f for batch in batches for f in batch.itertuples(index=False)):
            problem, rows, data = None, [], None
            try:
                if kind.parse or kind.content:
                    storage, inner, _ = open_storage(file.path)
                    with storage.open_input_stream(inner) as stream:
                        data = read_header(stream) if kind.header_only else stream.read()
                rows = kind.parse(file.name, decode_text(data)) if kind.parse else [own_row(file, data)]
            except Exception as error:  # whatever is wrong with one file, the others are loaded
                problem = f"{type(error).__name__}: {error}"[:500]
            held += [(*row, file.name, problem, bool(rows)) for row in rows or [(None,) * len(columns)]]
            size += len(data or b"")
            if len(held) >= HELD_ROWS or size >= HELD_BYTES:
                yield table()
                held, size = [], 0
        if held:
            yield table()

    return spread_files(files).mapInPandas(read, f"{kind.schema}, file string, problem string, found boolean")


def replace_files(loaded: DataFrame, kind: Kind, path: str) -> None:
    """Add the rows of files to a table, in place of what the table has from the same files. Unreadable files change nothing."""
    rows = loaded.filter("found").drop("file", "problem", "found")
    stored = read_if_exists(loaded.sparkSession, path) if kind.key else None
    if stored is None:
        if kind.key or not rows.isEmpty():
            rows.write.mode("overwrite").parquet(path)
        return
    again = loaded.filter("problem IS NULL").selectExpr(*[f"{value} AS {name}" for name, value in kind.key.items()]).distinct()
    if stored.join(again, list(kind.key), "left_semi").isEmpty():
        rows.write.mode("append").parquet(path)
    else:
        rows.unionByName(stored.join(again, list(kind.key), "left_anti")).checkpoint().write.mode("overwrite").parquet(path)


def load_folders(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all files under ``folder`` into tables under ``out``; (path, table_name, n_rows, problem) of every file.

    ``path`` starts with the file's root. Files outside the known roots have no table, and files that cannot be parsed no rows; ``problem``
    says why. Loading a file again replaces its rows.
    """
    staged = scratch_folder(spark, "folders")
    listed = scan_manifest(spark, folder)
    # a listed path is the folder as given, with "file:" before it where no storage is named
    top = folder.rstrip("/") if "://" in folder else "file:" + folder.rstrip("/").removeprefix("file:")
    below = F.expr(f"substring(path, {len(top) + 2})")
    files = listed.withColumn("name", below).withColumn("root", F.substring_index("name", "/", 1))
    files.write.parquet(f"{staged}/files")
    files = spark.read.parquet(f"{staged}/files")
    known = F.col("root").isin(*KINDS) & F.col("name").contains("/")
    report = files.filter(~known).select("name", F.lit(None).cast("string"), F.lit(0).cast("long"), F.lit("fits no table"))
    for root, kind in KINDS.items():
        own = files.filter(known & (F.col("root") == root)).withColumn("name", F.expr(f"substring(name, {len(root) + 2})"))
        read_kind(own.select("path", "name", "length", "modification_time"), kind).write.parquet(f"{staged}/{root}")
        rows = spark.read.parquet(f"{staged}/{root}")
        replace_files(rows, kind, f"{out.rstrip('/')}/{kind.table}.parquet")
        counts = rows.groupBy("file").agg(F.count_if("found").alias("n"), F.max("problem").alias("problem"))
        report = report.union(counts.select(F.concat(F.lit(f"{root}/"), "file"), F.lit(kind.table), "n", "problem"))
    return report.toDF("path", "table_name", "n_rows", "problem")
