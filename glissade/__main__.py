"""Command-line runner: compute a query into a table, or run a publishing job.

    python -m glissade query timeseries.prepare_timeseries --tables DIR --out PATH [--format parquet|csv]
    python -m glissade publish trajectory --tables DIR --out PATH
    python -m glissade load --folder DIR --tables DIR
    python -m glissade list

Queries are the ``(spark, tables)`` functions of ``glissade.plans``; their
result is written with Spark (never collected).  Publishing jobs write the
products of one family under ``--out``.  ``load`` turns folders of files into the
tables, and shows the files that it could not use.  The session comes from
``spark-submit`` (whose master and settings apply) or a new default session.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from glissade.sources.folders import load_folders

PLAN_MODULES = (
    "timeseries",
    "profiles",
    "imagery",
    "quality",
    "physics",
    "optics",
    "products",
    "segments",
    "manifests",
    "configs",
    "calibration",
)

PUBLISHERS = {
    "series": ("timeseries", "run_prepare_timeseries"),
    "trajectory": ("products", "write_trajectory_products"),
    "profiles": ("products", "write_profile_product_files"),
    "acoustics": ("products", "write_acoustics_files"),
    "image-metadata": ("imagery", "write_image_metadata_files"),
    "image-lists": ("imagery", "write_image_lists"),
    "config-timelines": ("configs", "write_config_timelines"),
    "settings-timelines": ("configs", "write_settings_timelines"),
    "segments": ("segments", "write_segment_files"),
    "bottle-calibration": ("calibration", "write_bottle_calibration"),
}


def available_queries() -> list[str]:
    """Names ``module.function`` of every query taking (spark, tables)."""
    names = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"glissade.plans.{mod_name}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "root")
            ):
                names.append(f"{mod_name}.{name}")
    return sorted(names)


def _session() -> SparkSession:
    """The running session (e.g. under spark-submit), or a new one with the jobs' settings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return (
        SparkSession.builder.appName("glissade")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m glissade")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="compute one query and write its rows")
    q.add_argument("name", help="module.function, see 'list'")
    q.add_argument("--tables", required=True, help="folder of {table}.parquet files")
    q.add_argument("--out", required=True)
    q.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p = sub.add_parser("publish", help="write the products of one family")
    p.add_argument("family", choices=sorted(PUBLISHERS))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    f = sub.add_parser("load", help="load folders of files into tables")
    f.add_argument("--folder", required=True, help="folder with decoded, raw, images, config, bottles and catalogue")
    f.add_argument("--tables", required=True)
    sub.add_parser("list", help="list the available queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(available_queries()))
        return 0
    spark = _session()
    if args.command == "load":
        load_folders(spark, args.folder, args.tables).filter("problem IS NOT NULL").show(truncate=False)
        return 0
    if args.command == "query":
        if args.name not in available_queries():
            parser.error(f"unknown query {args.name!r}; see 'list'")
        mod_name, fn_name = args.name.split(".", 1)
        fn = getattr(importlib.import_module(f"glissade.plans.{mod_name}"), fn_name)
        writer = fn(spark, args.tables).write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
        return 0
    mod_name, fn_name = PUBLISHERS[args.family]
    report = getattr(importlib.import_module(f"glissade.plans.{mod_name}"), fn_name)(spark, args.tables, args.out)
    if report is not None:  # counts, repeated names or refused deployments
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
