"""Exact group quantiles without holding a group's values in one buffer.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so one large deployment would sit in one task's memory.  Here
a mergeable quantile sketch first brackets each wanted order statistic within
a narrow rank band; then only the distinct values inside the band are counted
(with map-side combining) and ranked.  The band holds about
``2 * band / accuracy`` of the group's ranks, so its size is bounded however
many rows or ties the group has.  The result equals linear interpolation
between order statistics (position ``p * (n - 1)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glissade.operators.joins import join_small
from glissade.session import checkpoint_root


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    band: float = 4.0,
    out: str = "_q",
    extra_aggs: Sequence = (),
) -> DataFrame:
    """Per group of ``keys``: array ``out`` of exact quantiles of non-null ``value``, one per prob.

    Two passes over the input: a sketch per group, then one aggregation in
    which each row contributes once, by its value when it lies inside a
    bracket and by the bracket edge below it otherwise.  Groups of
    fewer than ``accuracy`` values are small by definition and take the whole
    group as their bracket.  For larger groups the sketch's rank error is at
    most n/accuracy and the interpolation positions lie within 2/n of p·n, so
    a bracket of ``band`` (at least 4) rank errors on each side contains the
    order statistics; the job fails loudly rather than return a wrong value if
    that bound were ever broken.  Groups without a value are absent.
    ``extra_aggs`` (aliased aggregate columns over ``_v``, the value) ride
    along in the sketch pass and are returned next to ``out``.
    """
    if band < 4:
        raise ValueError("band must be at least 4 rank errors")
    keys = list(keys)
    probs = [float(p) for p in probs]
    m = len(probs)
    delta = band / accuracy
    lo_ps = [max(p - delta, 0.0) for p in probs]
    hi_ps = [min(p + delta, 1.0) for p in probs]
    x = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    sketch = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", lo_ps + hi_ps, accuracy).alias("_a"), *extra_aggs
    )
    extra = [c for c in sketch.columns if c not in (*keys, "_n", "_a")]
    # one small row per group, used three times below: computed once, lineage cut
    checkpoint_root(df.sparkSession)
    sketch = sketch.checkpoint()
    whole = F.col("_n") < accuracy
    brackets = sketch.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        F.lit(p).alias("p"),
                        F.when(whole, F.lit(float("-inf"))).otherwise(F.col("_a")[i]).alias("lo"),
                        F.when(whole, F.lit(float("inf"))).otherwise(F.col("_a")[m + i]).alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_b"),
    ).select(*keys, "_n", "_b.i", "_b.p", "_b.lo", "_b.hi")
    pos = F.col("p") * (F.col("_n") - 1)
    brackets = brackets.withColumn("_k0", F.floor(pos).cast("long")).withColumn("_k1", F.ceil(pos).cast("long"))
    brackets = brackets.withColumn("_frac", pos - F.col("_k0"))

    # one row per input row: a value inside any bracket keeps its value; a
    # value outside all brackets collapses onto the greatest bracket edge below
    # it, which keeps every "count below a bracket" exact
    # the m brackets of a group as plain columns, so the per-row tests are
    # ordinary (code-generated) comparisons
    edges = brackets.groupBy(*keys).agg(
        *[F.max(F.when(F.col("i") == i, F.col("lo"))).alias(f"_lo{i}") for i in range(m)],
        *[F.max(F.when(F.col("i") == i, F.col("hi"))).alias(f"_hi{i}") for i in range(m)],
    )
    v = F.col("_v")
    in_band = F.lit(False)
    for i in range(m):
        in_band = in_band | ((F.col(f"_lo{i}") <= v) & (v <= F.col(f"_hi{i}")))
    bounds = [F.col(f"_lo{i}") for i in range(m)] + [F.col(f"_hi{i}") for i in range(m)]
    below_edges = [F.when(b <= v, b) for b in bounds]
    edge_below = F.coalesce(F.greatest(*below_edges) if len(below_edges) > 1 else below_edges[0], F.lit(float("-inf")))
    y = join_small(x, edges, keys).select(*keys, in_band.alias("_band"), F.when(in_band, v).otherwise(edge_below).alias("_key"))
    counts = y.groupBy(*keys, "_key", "_band").agg(F.count(F.lit(1)).alias("_c"))

    per = counts.join(brackets.select(*keys, "i", "lo", "hi", "_k0", "_k1"), keys)
    below = per.groupBy(*keys, "i").agg(F.sum(F.when(F.col("_key") < F.col("lo"), F.col("_c")).otherwise(0)).alias("_below"))
    inside = per.filter(F.col("_band") & (F.col("_key") >= F.col("lo")) & (F.col("_key") <= F.col("hi")))
    w = Window.partitionBy(*keys, "i").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(w)).join(below, [*keys, "i"])
    hi_rank = F.col("_below") + F.col("_cum")
    lo_rank = hi_rank - F.col("_c")
    pick0 = (lo_rank <= F.col("_k0")) & (F.col("_k0") < hi_rank)
    pick1 = (lo_rank <= F.col("_k1")) & (F.col("_k1") < hi_rank)
    picked = inside.groupBy(*keys, "i").agg(
        F.min(F.when(pick0, F.col("_key"))).alias("_v0"), F.min(F.when(pick1, F.col("_key"))).alias("_v1")
    )
    res = brackets.join(picked, [*keys, "i"], "left")
    ok = F.col("_v0").isNotNull() & F.col("_v1").isNotNull()
    q = F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))
    q = F.when(ok, q).otherwise(F.raise_error(F.lit("quantile bracket missed an order statistic")).cast("double"))
    res = res.withColumn("_qv", q)
    pairs = res.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", "_qv"))).alias("_pairs"))
    result = pairs.select(*keys, F.transform("_pairs", lambda s: s["_qv"]).alias(out))
    if extra:
        result = result.join(sketch.select(*keys, *extra), keys)
    return result
