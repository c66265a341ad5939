"""Readers of files in storage: listings, segment text, configuration files, bottles, catalogue.

Listings never read file contents; folders are listed inside tasks.  Text files are read whole per file and split into
lines inside the task holding the file.
"""

from __future__ import annotations

import fnmatch
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import BinaryIO

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.functions.columns import basename
from glissade.session import checkpoint_root, spread_files

BOTTLE_SCHEMA = "deployment string, cast_id long, datetime string, depth double, density double, sal double"


LISTED = "path string, length long, modification_time timestamp, is_folder boolean"


def open_storage(path: str) -> tuple[FileSystem, str, str]:
    """The file system holding ``path``, the path inside it and the prefix that makes paths whole again."""
    if "://" not in path:
        return LocalFileSystem(), path.removeprefix("file:"), "file:"
    scheme = path.split("://", 1)[0]
    storage, inner = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    # object stores name the bucket inside the path; others name a host before it
    return storage, inner, f"{scheme}://" if path.startswith(f"{scheme}://{inner}") else path[: path.index(inner)]


LISTING_BATCH = 10_000  # names that a task holds at a time


def _entries(storage: FileSystem, folder: str) -> Iterator[list[FileInfo]]:
    """What stands directly in a folder, in batches. A local folder is read as a stream; object stores return a folder at once."""
    if isinstance(storage, LocalFileSystem):
        with os.scandir(folder) as names:
            while batch := [e.path for e in islice(names, LISTING_BATCH)]:
                yield storage.get_file_info(batch)
    else:
        found = storage.get_file_info(FileSelector(folder))
        for i in range(0, len(found), LISTING_BATCH):
            yield found[i : i + LISTING_BATCH]


def _list_folders(glob: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for folder in (f for batch in batches for f in batch["path"]):
            storage, inner, prefix = open_storage(folder)
            for found in _entries(storage, inner):
                found = [f for f in found if f.type == FileType.Directory or fnmatch.fnmatchcase(f.base_name, glob)]
                yield pd.DataFrame({
                    "path": [prefix + f.path for f in found],
                    "length": [f.size or 0 for f in found],
                    "modification_time": pd.to_datetime([f.mtime for f in found], utc=True),
                    "is_folder": [f.type == FileType.Directory for f in found],
                })

    return listed


def scan_manifest(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under ``folder`` (recursively), optionally matching a name glob: path, length, modification_time.

    Every file is listed, also empty ones and names starting with '_' or '.', which
    Spark's own file sources leave out.  Folders are listed level by level, the folders of one level by many tasks, and
    each level is stored in the shared folder.
    """
    checkpoint_root(spark)
    found, level = [], spark.createDataFrame([(folder.rstrip("/"),)], "path string")
    while not found or not level.isEmpty():
        found.append(spread_files(level).mapInPandas(_list_folders(glob), LISTED).checkpoint())
        level = found[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, found).filter(~F.col("is_folder")).drop("is_folder")


def scan_text_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Whole text files under ``folder``: path, modification_time, content (one row per file)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.decode(F.col("content"), "ISO-8859-1").alias("content"),
    )


TAG_LINES = re.compile(rb"(?:[A-Za-z_]+: [^\r\n]*\r?\n)*+")
TAG_START = re.compile(rb"[A-Za-z_]*:?|[A-Za-z_]+: [^\r\n]*\r?")


def read_header(stream: BinaryIO, piece: int = 4096) -> bytes:
    """The 'key: value' lines at the start of a file, read in pieces until a line is none; however long the file goes on."""
    data = b""
    while more := stream.read(piece):
        data += more
        header = TAG_LINES.match(data).group()
        if not TAG_START.fullmatch(data, len(header)):
            return header
    return TAG_LINES.match(data).group()


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        heads = []
        for path in batch["path"]:
            storage, inner, _ = open_storage(path)
            with storage.open_input_stream(inner) as stream:
                heads.append(read_header(stream).decode("ISO-8859-1") or None)
        yield batch.assign(head=heads)


def scan_segment_headers(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Raw segment files with the text header at their start: path, length, modification_time, head.

    The header ends at the first line that is not a 'key: value' tag, however long it is; what follows is not read.
    """
    files = spread_files(scan_manifest(spark, folder, glob))
    return files.mapInPandas(_read_headers, "path string, length long, modification_time timestamp, head string")


def scan_config_lines(spark: SparkSession, folder: str, deployment: str | None = None) -> DataFrame:
    """Lines of configuration files: deployment, file_name, line_no (from 1), line.

    ``deployment`` names the deployment of the files; without it the parent
    folder's name is used.
    """
    files = scan_text_files(spark, folder)
    dep = F.lit(deployment) if deployment else F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)
    # a final newline ends the last line rather than starting an empty one
    text = F.regexp_replace(F.regexp_replace(F.col("content"), "\r", ""), r"\n\z", "")
    x = files.select(dep.alias("deployment"), basename("path").alias("file_name"), F.posexplode(F.split(text, "\n")).alias("i", "line"))
    return x.select("deployment", "file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")


SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


def _read_attributes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in (p for batch in batches for p in batch["path"]):
        storage, inner, _ = open_storage(path)
        schema = json.loads((pq.read_metadata(inner, filesystem=storage).metadata or {}).get(SPARK_SCHEMA, b'{"fields": []}'))
        rows = [(f["name"], key, json.dumps(value)) for f in schema["fields"] for key, value in f["metadata"].items()]
        yield pd.DataFrame(rows, columns=["column", "key", "value"])


def agreed_attributes(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Column attributes of the Parquet files under ``folder`` on which no two files differ, by column name.

    Footers are read inside tasks; only one row per column and attribute comes back.
    """
    files = spread_files(scan_manifest(spark, folder, "*.parquet").select("path"))
    found = files.mapInPandas(_read_attributes, "column string, key string, value string")
    agreed = found.groupBy("column", "key").agg(F.min("value").alias("low"), F.max("value").alias("high")).filter("low = high")
    out: dict[str, dict] = {}
    for r in agreed.collect():
        out.setdefault(r["column"], {})[r["key"]] = json.loads(r["low"])
    return out


def scan_bottles(spark: SparkSession, path: str) -> DataFrame:
    """Bottle sample CSV files with a header, read with a fixed schema (dates stay text)."""
    return spark.read.option("header", True).schema(BOTTLE_SCHEMA).csv(path)


def catalog_from_yaml(spark: SparkSession, text: str) -> DataFrame:
    """Sensor catalogue from the YAML text of a sensor-definition file.

    Each top-level key is a sensor with ``nc_var_name``, ``dtype`` or
    ``type`` and an ``attrs`` map.  The catalogue is a small dimension table
    built on the driver from the user's file.
    """
    import yaml

    doc = yaml.safe_load(text) or {}
    rows = []
    for sensor, entry in doc.items():
        entry = entry or {}
        attrs = {str(k): (None if v is None else str(v)) for k, v in (entry.get("attrs") or {}).items()}
        rows.append(
            (
                str(sensor),
                entry.get("nc_var_name"),
                entry.get("dtype"),
                entry.get("type"),
                attrs.get("units"),
                attrs.get("long_name"),
                attrs,
            )
        )
    schema = "sensor string, nc_var_name string, dtype string, type string, units string, long_name string, attrs map<string,string>"
    return spark.createDataFrame(rows, schema)
