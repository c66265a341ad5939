"""Cleaning of loaded observations: invalid times, NaN, duplicate times, interpolation."""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glissade.functions.columns import nan_to_null
from glissade.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, interpolate_time, with_time_bucket
from glissade.session import limit_task_size

SERIES_KEYS = ("deployment", "mode")

# Interpolated navigation columns added to the cleaned series and their sources.
INTERPOLATED = {"idepth": "depth", "imdepth": "m_depth", "impitch": "m_pitch", "imroll": "m_roll"}


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        seen, dup = set(), []
        for c in lowered:
            if c in seen:
                dup.append(c)
            seen.add(c)
        raise ValueError(f"columns collide when lower-cased: {sorted(set(dup))}")
    return df.toDF(*lowered)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def drop_epoch_zero(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Drop rows whose time is NULL or exactly 1970-01-01 00:00:00 UTC."""
    return df.filter(F.col(time_col).isNotNull() & (F.unix_micros(F.col(time_col)) != 0))


def dedup_keep_last(
    df: DataFrame,
    keys: Sequence[str] = ("deployment", "mode", "time"),
    order: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Keep, per key, the whole row with the greatest ``order`` (source order).

    Values are never merged across rows: NULLs in the winning row beat values in
    losing rows.  Written as an aggregation so that exact copies and repeated
    keys collapse map-side before the shuffle; the order leads the row that is
    compared, so it is shuffled once.
    """
    limit_task_size(df.sparkSession)
    rest = [c for c in df.columns if c not in (*keys, *order)]
    kept = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in kept])


def clean_series(
    obs: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    interpolate: dict[str, str] | None = None,
    keep_bucket: bool = False,
    derived: dict | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Loaded observations to the cleaned, deduplicated, interpolated series.

    Sensor names are lower-cased first; names that then collide are an error.
    Order matters and follows the loader: NaN to NULL, drop NULL and epoch-zero
    times, keep the last row per (key, time) in source order, then add the
    interpolated columns.  ``derived`` adds row-level columns (name to Column)
    after deduplication, which ``interpolate`` may then use as sources; all
    interpolations share one carry pass, and none runs when ``interpolate`` is
    empty.  ``columns`` keeps only those sensor columns (plus what derived and
    interpolated columns need; inputs of ``derived`` must be listed): the
    winning row of a time does not depend on the other columns, so they are
    never read from storage.  With
    ``keep_bucket`` the time-bucket column is kept so that later joins on it
    reuse the partitioning of the ordered pass.
    """
    interpolate = INTERPOLATED if interpolate is None else interpolate
    derived = derived or {}
    lead = [*keys, "time"]
    obs = lowercase_columns(obs)
    if columns is not None:
        ident = ["source_file", "line_no"]
        sources = [c for c in interpolate.values() if c in obs.columns]
        needed = list(dict.fromkeys([*lead, *ident, *columns, *sources]))
        obs = obs.select(*needed)
    cols = lead + [c for c in obs.columns if c not in lead]
    x = drop_epoch_zero(nan_as_null(obs))
    x = dedup_keep_last(x, [*keys, "time"])
    if derived:
        x = x.withColumns(derived)
    x = with_time_bucket(x, "time", bucket_seconds)
    if interpolate:
        x = interpolate_time(x, interpolate, keys)
    out = cols + [c for c in derived if c not in cols] + [c for c in interpolate if c not in cols]
    if columns is not None:
        keep = set(lead) | set(ident) | set(columns) | set(derived) | set(interpolate)
        out = [c for c in out if c in keep]
    if keep_bucket:
        out.append(BUCKET)
    return x.select(*out)
