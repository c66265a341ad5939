"""Streaming jobs run over a table folder until everything present is processed.

Each function streams one input table of ``root`` into a new folder under the
session's checkpoint root and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glissade.session import scratch_folder, use_utc
from glissade.sources.tables import read_table
from glissade.streaming import jobs


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_ingest_segments(spark: SparkSession, root: str) -> DataFrame:
    """Decoded observations kept current as real-time segment files arrive or are rewritten."""
    use_utc(spark)
    return jobs.ingest_segments(spark, _source(root, "ascii_segments"), scratch_folder(spark, "ingest-segments"))


def stream_refresh_series(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned series kept current as observation rows arrive, late rows included."""
    use_utc(spark)
    return jobs.refresh_series(spark, _source(root, "glider_obs"), scratch_folder(spark, "refresh-series"))


def stream_pair_late(spark: SparkSession, root: str) -> DataFrame:
    """Segment conversion plan kept current as raw files arrive; late science files upgrade it."""
    use_utc(spark)
    return jobs.pair_late(spark, _source(root, "file_listing"), scratch_folder(spark, "pair-late"))


def stream_image_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Camera images tagged with the nearest glider state as they are listed."""
    use_utc(spark)
    obs = read_table(spark, root, "glider_obs")
    return jobs.stream_images(spark, _source(root, "camera_images"), obs, scratch_folder(spark, "stream-images"))
