"""Ordered-series primitives that never put a whole deployment into one task.

Glider series are ordered by time within a key such as (deployment, mode).  A
plain ``Window.partitionBy(deployment, mode)`` sends each deployment to a single
task, which breaks down when one deployment holds a large share of the data.

The operators here cut each series into fixed time buckets and work per
(key, bucket).  Whatever must cross a bucket boundary is carried through a small
per-bucket table (one row per bucket, not per sample):

* ``nearest_anchors`` finds, for every row, the nearest earlier and later rows
  that satisfy a condition (a non-null value, a row of another kind).  Carries
  from earlier and later buckets enter each bucket as two sentinel rows, so the
  answer needs one window pass over (key, bucket) and no join back.
* ``with_positions`` numbers rows within the whole key from per-bucket counts.
* ``chunked_frame`` regroups numbered rows into chunks of a fixed number of rows
  with halo rows copied from the neighbouring chunks, so that row-count frames
  (rolling windows, lag and lead) are exact at chunk edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.session import limit_task_size

DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_CHUNK_ROWS = 50_000
BUCKET = "_bucket"


def with_time_bucket(
    df: DataFrame,
    time_col: str = "time",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    name: str = BUCKET,
) -> DataFrame:
    """Add the fixed-width time bucket of each row (NULL for a NULL time)."""
    width = int(bucket_seconds * 1_000_000)
    return df.withColumn(name, F.floor(F.unix_micros(F.col(time_col)) / F.lit(width)).cast("long"))


@dataclass(frozen=True)
class Anchor:
    """Rows where ``present`` holds are anchors; ``values`` are carried from them.

    Values must be fixed-width types (numbers, timestamps, booleans) so that the
    per-bucket statistics stay in hash aggregation.
    """

    present: Column
    values: Mapping[str, Column]


def _anchor_struct(t: Column, fields: Mapping[str, Column]) -> Column:
    return F.struct(t.cast("long").alias("t"), *[c.alias(k) for k, c in fields.items()])


def nearest_anchors(
    df: DataFrame,
    keys: Sequence[str],
    anchors: Mapping[str, Anchor],
    time_col: str = "time",
    bucket_col: str = BUCKET,
    strict: bool = False,
) -> DataFrame:
    """For each row and anchor name, add ``{name}_prev`` and ``{name}_next``.

    ``{name}_prev`` is the struct ``(t, *values)`` of the latest anchor row at or
    before the row (strictly before when ``strict``) within ``keys`` in time
    order; ``{name}_next`` the earliest at or after it.  ``t`` is epoch
    microseconds.  NULL when there is none.  Anchor rows sort before other rows
    of the same time.  ``df`` must carry ``bucket_col`` (see ``with_time_bucket``).
    """
    limit_task_size(df.sparkSession)
    keys = list(keys)
    part = keys + [bucket_col]
    base = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    present_any = F.lit(False)
    for name, a in anchors.items():
        base = base.withColumn(f"_p_{name}", a.present)
        present_any = present_any | F.coalesce(F.col(f"_p_{name}"), F.lit(False))

    # Per-bucket first and last anchor, with fixed-width buffers only.
    aggs = []
    for name, a in anchors.items():
        at = F.when(F.col(f"_p_{name}"), F.col("_t"))
        aggs.append(F.min(at).alias(f"_ft_{name}"))
        aggs.append(F.max(at).alias(f"_lt_{name}"))
        for k, c in a.values.items():
            aggs.append(F.min_by(c, at).alias(f"_fv_{name}_{k}"))
            aggs.append(F.max_by(c, at).alias(f"_lv_{name}_{k}"))
    stats = base.groupBy(*part).agg(*aggs)

    # Carry across buckets: last anchor of all earlier buckets, first of all later ones.
    before = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc(bucket_col)).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, a in anchors.items():
        last_s = F.when(
            F.col(f"_lt_{name}").isNotNull(),
            _anchor_struct(F.col(f"_lt_{name}"), {k: F.col(f"_lv_{name}_{k}") for k in a.values}),
        )
        first_s = F.when(
            F.col(f"_ft_{name}").isNotNull(),
            _anchor_struct(F.col(f"_ft_{name}"), {k: F.col(f"_fv_{name}_{k}") for k in a.values}),
        )
        carry_cols.append(F.last(last_s, True).over(before).alias(f"_cp_{name}"))
        carry_cols.append(F.last(first_s, True).over(after).alias(f"_cn_{name}"))
    carry = stats.select(*part, *carry_cols)

    sentinels = carry.select(
        *part,
        F.explode(
            F.array(
                F.struct(F.lit(-1).alias("o"), *[F.col(f"_cp_{n}").alias(n) for n in anchors]),
                F.struct(F.lit(1).alias("o"), *[F.col(f"_cn_{n}").alias(n) for n in anchors]),
            )
        ).alias("_s"),
    ).select(*part, F.col("_s.o").alias("_ord"), *[F.col(f"_s.{n}").alias(f"_a_{n}") for n in anchors])

    data = base.withColumn("_ord", F.lit(0)).withColumn("_tie", F.when(present_any, 0).otherwise(1))
    for name, a in anchors.items():
        data = data.withColumn(
            f"_a_{name}", F.when(F.col(f"_p_{name}"), _anchor_struct(F.col("_t"), a.values))
        )
    data = data.drop(*[f"_p_{n}" for n in anchors])
    u = data.unionByName(sentinels, allowMissingColumns=True)

    end = -1 if strict else 0
    w_prev = Window.partitionBy(*part).orderBy("_ord", "_t", "_tie").rowsBetween(Window.unboundedPreceding, end)
    w_next = (
        Window.partitionBy(*part)
        .orderBy(F.desc("_ord"), F.desc("_t"), "_tie")
        .rowsBetween(Window.unboundedPreceding, end)
    )
    out = u.select(
        "*",
        *[F.last(f"_a_{n}", True).over(w_prev).alias(f"{n}_prev") for n in anchors],
        *[F.last(f"_a_{n}", True).over(w_next).alias(f"{n}_next") for n in anchors],
    )
    return out.filter(F.col("_ord") == 0).drop("_ord", "_tie", "_t", *[f"_a_{n}" for n in anchors])


def interpolate_time(
    df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    time_col: str = "time",
    bucket_col: str = BUCKET,
) -> DataFrame:
    """Linear interpolation in time of interior gaps, one output column per source.

    ``columns`` maps output name to source column.  Non-null values are copied; a
    NULL between non-null values gets ``x0 + (x1 - x0)(t - t0)/(t1 - t0)`` from
    the nearest non-null neighbours (microsecond times, no gap limit); leading
    and trailing NULLs stay NULL.  All columns share one window pass.
    """
    anchors = {
        f"_i_{out}": Anchor(F.col(src).isNotNull(), {"v": F.col(src)}) for out, src in columns.items()
    }
    x = nearest_anchors(df, keys, anchors, time_col=time_col, bucket_col=bucket_col)
    t = F.unix_micros(F.col(time_col)).cast("double")
    outs = {}
    for out, src in columns.items():
        p, n = F.col(f"_i_{out}_prev"), F.col(f"_i_{out}_next")
        t0, t1 = p["t"].cast("double"), n["t"].cast("double")
        x0, x1 = p["v"], n["v"]
        outs[out] = F.when(F.col(src).isNotNull(), F.col(src)).when(
            p.isNotNull() & n.isNotNull(), x0 + (x1 - x0) * (t - t0) / (t1 - t0)
        )
    x = x.withColumns(outs)
    return x.drop(*[f"{a}_prev" for a in anchors], *[f"{a}_next" for a in anchors])


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket_col: str = BUCKET,
    pos: str = "_pos",
    count: str = "_count",
) -> DataFrame:
    """Number rows 0, 1, ... within ``keys`` by ``order_cols`` and add the key's row count.

    ``bucket_col`` must be non-decreasing in the order (for example the time
    bucket of the leading order column).  Offsets come from per-bucket counts, so
    only the (key, bucket) groups are sorted, never a whole key.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys,
        bucket_col,
        F.coalesce(
            F.sum("_n").over(wk.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_n").over(wk).alias(count),
    )
    j = df.join(offsets, [*keys, bucket_col], "inner")
    wr = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    return j.withColumn(pos, F.col("_off") + F.row_number().over(wr) - 1).drop("_off")


def chunked_frame(
    df: DataFrame,
    pos: str = "_pos",
    halo: int = 1,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk: str = "_chunk",
    own: str = "_own",
) -> DataFrame:
    """Assign numbered rows to chunks of ``chunk_rows`` rows plus ``halo`` copied rows.

    Each row appears once in its own chunk (``own`` true) and, when it lies
    within ``halo`` rows of a chunk edge, again in the neighbouring chunk (``own``
    false).  A window partitioned by (key, chunk) and ordered by ``pos`` then
    sees every row within ``halo`` positions of its own rows.
    """
    if halo > chunk_rows:
        raise ValueError("halo must not exceed chunk_rows")
    c = F.floor(F.col(pos) / F.lit(chunk_rows)).cast("long")
    off = F.col(pos) - c * F.lit(chunk_rows)
    chunks = F.array_compact(
        F.array(
            c,
            F.when((off < halo) & (c > 0), c - 1),
            F.when(off >= chunk_rows - halo, c + 1),
        )
    )
    return (
        df.withColumn("_home", c)
        .withColumn(chunk, F.explode(chunks))
        .withColumn(own, F.col(chunk) == F.col("_home"))
        .drop("_home")
    )


def ordered_samples(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str = "time",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    halo: int = 1,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, Window]:
    """Non-null samples of ``value_col`` numbered in time order and chunked with a halo.

    Returns the chunked rows and the window (key, chunk) ordered by position.
    Callers compute frame expressions over it and keep ``_own`` rows.
    """
    keys = list(keys)
    s = df.filter(F.col(value_col).isNotNull())
    s = with_time_bucket(s, time_col, bucket_seconds)
    s = with_positions(s, keys, [F.col(time_col)])
    s = chunked_frame(s, halo=halo, chunk_rows=chunk_rows)
    w = Window.partitionBy(*keys, "_chunk").orderBy("_pos")
    return s, w
