"""Optical processing: backscatter chain and fluorescence quenching correction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glissade.functions.optics import solar_elevation
from glissade.operators.joins import join_small
from glissade.session import checkpoint_root

KEYS = ("deployment", "mode")


def day_night(df: DataFrame, day_elevation: float = 10.0, time_col: str = "time") -> DataFrame:
    """Mark rows as day or night from the solar elevation at their time and position.

    Night rows have the sun below the horizon; day rows have it higher than
    ``day_elevation`` degrees, so twilight rows are neither.  ``period_date``
    is the local solar date of a day row, and for a night row the date of the
    morning that ends it.
    """
    elev = solar_elevation(F.col(time_col), F.col("lat"), F.col("lon"))
    local_us = F.unix_micros(F.col(time_col)) + (F.col("lon") * 240e6).cast("long")
    x = df.withColumn("_elev", elev)
    x = x.withColumn("is_day", F.when(F.col("_elev") > day_elevation, True).when(F.col("_elev") < 0, False))
    shift = F.when(F.col("is_day"), F.lit(0)).otherwise(F.lit(12 * 3600 * 1_000_000))
    return x.withColumn("period_date", F.to_date(F.timestamp_micros(local_us + shift))).drop("_elev")


def correct_quenching(
    rows: DataFrame,
    keys: Sequence[str] = KEYS,
    night_day_group: bool = True,
    day_elevation: float = 10.0,
    max_depth: float | None = None,
    n_smallest: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Correct daytime fluorescence quenching with the night-time fluorescence-to-backscatter ratio.

    ``rows`` has keys, time, dive, depth, flr, bbp, lat and lon.  Each day is
    paired with the preceding night (``night_day_group``) or the following one.
    Per day dive, night-minus-day fluorescence is compared in 1 m bins, down to
    ``max_depth`` if given; among the ``n_smallest`` smallest absolute differences and
    the bins where the difference changes sign, the bin with the steepest
    change of the difference gives the quenching depth.  Above it, day values
    become max(flr, night ratio x bbp).  Groups without night rows (polar
    day) are returned unchanged with ``no_night`` true.  Columns named in ``carry`` are returned too.
    """
    keys = list(keys)
    # read five times below: the sun's height is worked out once a row
    checkpoint_root(rows.sparkSession)
    x = day_night(rows, day_elevation).withColumn("_bin", F.floor("depth").cast("double")).checkpoint()
    night = x.filter((F.col("is_day") == F.lit(False)) & F.col("flr").isNotNull())
    ratio = F.when(F.col("bbp") > 0, F.col("flr") / F.col("bbp"))
    night_bins = night.groupBy(*keys, F.col("period_date").alias("_night"), "_bin").agg(
        F.avg("flr").alias("_night_flr"), F.sum(ratio).alias("_rsum"), F.count(ratio).alias("_rn")
    )
    day = x.filter(F.col("is_day") & F.col("flr").isNotNull())
    if max_depth is not None:
        day = day.filter(F.col("depth") <= max_depth)
    pair = F.col("period_date") if night_day_group else F.date_add(F.col("period_date"), 1)
    day_dives = day.groupBy(*keys, "dive").agg(F.min(pair).alias("_night"))
    day_bins = day.groupBy(*keys, "dive", "_bin").agg(F.avg("flr").alias("_day_flr"))
    d = day_bins.join(day_dives, [*keys, "dive"]).join(night_bins, [*keys, "_night", "_bin"])
    d = d.withColumn("_diff", F.col("_night_flr") - F.col("_day_flr"))
    wb = Window.partitionBy(*keys, "dive").orderBy("_bin")
    d = d.withColumn("_prev", F.lag("_diff").over(wb))
    d = d.withColumn("_grad", F.abs(F.col("_diff") - F.col("_prev")))
    d = d.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "dive").orderBy(F.abs("_diff"), "_bin")))
    flips = F.col("_prev").isNotNull() & (F.signum("_diff") != F.signum("_prev"))
    cand = d.filter((F.col("_rank") <= n_smallest) | flips)
    qd = cand.groupBy(*keys, "dive", "_night").agg(
        F.min_by(F.col("_bin"), F.struct((-F.coalesce(F.col("_grad"), F.lit(0.0))).alias("g"), F.col("_bin").alias("b"))).alias("quench_depth")
    )
    # night ratio above the quenching depth, from the per-bin sums
    nr = qd.join(night_bins, [*keys, "_night"]).filter(F.col("_bin") <= F.col("quench_depth"))
    nr = nr.groupBy(*keys, "dive").agg((F.sum("_rsum") / F.sum("_rn")).alias("_night_ratio"))
    qd = qd.join(nr, [*keys, "dive"], "left")
    has_night = night.select(*keys).distinct().withColumn("_has_night", F.lit(True))
    out = join_small(join_small(x, qd.drop("_night"), [*keys, "dive"], "left"), has_night, keys, "left")
    corr = F.when(
        F.col("is_day")
        & (F.col("depth") <= F.col("quench_depth"))
        & F.col("_night_ratio").isNotNull()
        & F.col("bbp").isNotNull(),
        F.greatest(F.col("flr"), F.col("_night_ratio") * F.col("bbp")),
    ).otherwise(F.col("flr"))
    return out.select(
        *keys,
        "time",
        "dive",
        "depth",
        "flr",
        F.when(F.col("flr").isNotNull(), corr).alias("flr_qnch"),
        F.when(F.col("is_day"), F.col("quench_depth")).alias("quench_depth"),
        "is_day",
        F.col("_has_night").isNull().alias("no_night"),
        *carry,
    )
