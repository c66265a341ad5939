"""Joins Spark has no operator for: nearest-in-time (as-of) and time-interval joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, Anchor, nearest_anchors, with_time_bucket


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    ties: str = "later",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    prefix: str = "",
    each: Sequence[str] = (),
) -> DataFrame:
    """Attach to every left row the right row of the same keys nearest in time.

    No distance limit: rows before the first or after the last right row take
    that row.  ``ties`` decides equal distances ('later' or 'earlier'), or asks for
    the latest right row at or before the left one ('before').  The
    matched row's values are taken even when NULL; ``{prefix}{right_time}`` is
    the matched time.  Columns named in ``each`` come instead from the nearest row
    where that column has a value.  Left rows with a NULL time, or whose keys have no right
    row, keep NULL match columns.  Both sides are tagged and unioned, so the
    work is one window pass per (key, time bucket) plus a small carry table.
    """
    if ties not in ("later", "earlier", "before"):
        raise ValueError("ties must be 'later', 'earlier' or 'before'")
    keys = list(keys)
    lcols = left.columns
    l_ = left.withColumn("_at", F.col(left_time)).withColumn("_side", F.lit(0))
    r_ = right.select(
        *keys,
        F.col(right_time).alias("_at"),
        *[F.col(v).alias(f"_rv_{v}") for v in (*values, *each)],
        F.lit(1).alias("_side"),
    )
    u = l_.unionByName(r_, allowMissingColumns=True)
    u = with_time_bucket(u, "_at", bucket_seconds)
    on_right = F.col("_side") == 1
    anchors = {"m": Anchor(on_right, {"ts": F.col("_at"), **{v: F.col(f"_rv_{v}") for v in values}})}
    for v in each:
        anchors[f"e_{v}"] = Anchor(on_right & F.col(f"_rv_{v}").isNotNull(), {v: F.col(f"_rv_{v}")})
    u = nearest_anchors(u, keys, anchors, time_col="_at").filter(F.col("_side") == 0)

    def match(name: str) -> Column:
        p, n, t = F.col(f"{name}_prev"), F.col(f"{name}_next"), F.unix_micros(F.col("_at"))
        dp, dn = t - p["t"], n["t"] - t
        take_prev = n.isNull() | (p.isNotNull() & ((dp < dn) if ties == "later" else (dp <= dn)))
        return F.when(F.col("_at").isNotNull(), p if ties == "before" else F.when(take_prev, p).otherwise(n))

    found = u.select(*lcols, *[match(name).alias(f"_{name}") for name in anchors])
    return found.select(
        *lcols,
        F.col("_m.ts").alias(f"{prefix}{right_time}"),
        *[F.col(f"_m.{v}").alias(f"{prefix}{v}") for v in values],
        *[F.col(f"_e_{v}.{v}").alias(f"{prefix}{v}") for v in each],
    )


def profile_buckets(profiles: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per profile and time bucket it overlaps (the bucket key of an interval join).

    A profile spans a bounded time (one descent or ascent), so this adds a
    handful of rows per profile.
    """
    width = int(bucket_seconds * 1_000_000)
    b0 = F.floor(F.unix_micros("start_time") / F.lit(width)).cast("long")
    b1 = F.floor(F.unix_micros("end_time") / F.lit(width)).cast("long")
    return profiles.filter(F.col("start_time") <= F.col("end_time")).withColumn(
        BUCKET, F.explode(F.sequence(b0, b1))
    )


def interval_join(
    obs: DataFrame,
    profiles: DataFrame,
    keys: Sequence[str] = ("deployment", "mode"),
    how: str = "inner",
    time_col: str = "time",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows joined to every profile of their keys with start_time <= time <= end_time.

    An equi-join on (keys, time bucket) followed by the range test, so each row
    meets only the profiles of its own bucket.  ``obs`` must carry the bucket of
    ``time_col`` (``with_time_bucket``); ``how`` may be 'inner' or 'left_semi'.
    """
    keys = list(keys)
    pb = profile_buckets(profiles, bucket_seconds)
    prof_cols = [c for c in pb.columns if c not in keys and c != BUCKET]
    pb = pb.select(*keys, BUCKET, *[F.col(c).alias(f"_p_{c}") for c in prof_cols])
    cond = [obs[k] == pb[k] for k in keys] + [
        obs[BUCKET] == pb[BUCKET],
        obs[time_col] >= pb["_p_start_time"],
        obs[time_col] <= pb["_p_end_time"],
    ]
    j = obs.join(pb, cond, how)
    if how == "left_semi":
        return j
    j = j.drop(*[pb[k] for k in keys], pb[BUCKET])
    return j.select(*obs.columns, *[F.col(f"_p_{c}").alias(c) for c in prof_cols])


def earliest_match(df: DataFrame, row_keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each row key, the match with the smallest ``order_col``.

    Partitioned by the row key (which includes the time bucket), so the window
    reuses the join's partitioning.
    """
    w = Window.partitionBy(*row_keys)
    return df.withColumn("_first", F.min(order_col).over(w)).filter(
        F.col(order_col) == F.col("_first")
    ).drop("_first")


# Largest table, in bytes of values, that is broadcast to every task.
BROADCAST_BYTES = 32 << 20


def value_bytes(df: DataFrame) -> int:
    """Bytes that the values of a table take, text and nested values at their written length."""
    fixed = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4, "date": 4}
    widths = [8 + fixed.get(kind, 8) for _, kind in df.dtypes]
    open_ended = [c for c, kind in df.dtypes if kind in ("string", "binary") or "<" in kind]
    sizes = [F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`").cast("string"))), F.lit(0)) for c in open_ended]
    row = df.agg(F.count(F.lit(1)), *sizes).first()
    return row[0] * sum(widths) + sum(row[1:])


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join per-group results (one row per group) back onto observation rows.

    The small side is checkpointed in the shared folder (so it is computed
    once and its lineage is cut) and measured; it is broadcast only when its
    values take at most ``max_bytes``, otherwise the join shuffles both sides and
    adaptive execution splits skewed groups.  Broadcasting keeps the large
    side from being shuffled by a handful of group keys.
    """
    from glissade.session import checkpoint_root

    checkpoint_root(big.sparkSession)
    small = small.checkpoint()
    if value_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
