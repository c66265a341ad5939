"""Calibration of glider salinity against ship bottle samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glissade.operators.calibration import fit_groups
from glissade.operators.joins import asof_nearest, join_small
from glissade.plans.imagery import preferred_mode_series
from glissade.plans.quality import qc_physics
from glissade.plans.timeseries import cleaned
from glissade.session import checkpoint_root, use_utc
from glissade.sources.tables import read_table


BOTTLE_TIME = "dd/MM/yyyy HH:mm"


def nearest_level(bottles: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach to each bottle the row of its own dive nearest in ``level`` (``_m``); ties go to the earlier row.

    Bottles and rows are ordered by level together within a dive, so the work grows with
    their sum rather than their product, and only dives that have a bottle are shuffled.
    """
    keys = ["deployment", "mode", "dive"]
    rows = join_small(rows, bottles.select(*keys).distinct(), keys, "left_semi")
    found = F.struct(F.col("level").alias("level"), F.col("time"), F.col("depth"), F.col("x_qc"))
    anchors = rows.select(*keys, "level", "time", found.alias("_a"), F.lit(0).alias("_bottle"))
    u = anchors.unionByName(bottles.withColumn("_bottle", F.lit(1)), allowMissingColumns=True)
    dive = Window.partitionBy(*keys)
    above = dive.orderBy("level", "_bottle", F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    below = dive.orderBy(F.desc("level"), "_bottle", F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_p", F.last("_a", True).over(above)).withColumn("_n", F.last("_a", True).over(below))
    up, down = F.col("level") - F.col("_p.level"), F.col("_n.level") - F.col("level")
    earlier = F.col("_p.time") <= F.col("_n.time")
    take_p = F.col("_n").isNull() | (F.col("_p").isNotNull() & ((up < down) | ((up == down) & earlier)))
    u = u.withColumn("_m", F.when(take_p, F.col("_p")).otherwise(F.col("_n")))
    return u.filter("_bottle = 1").drop("_a", "_bottle", "_p", "_n", "time")


def match_bottles(
    bottles: DataFrame, rows: DataFrame, by: str = "depth", max_diff: float = 5.0, max_minutes: float = 120.0
) -> DataFrame:
    """Every distinct bottle with the glider row it pairs with, or the reason why it has none.

    ``rows`` has deployment, mode, dive, time, depth, x_qc and the column ``by`` ('depth' or
    'density').  A bottle belongs to the dive of the row nearest to it in time and pairs with
    that dive's row nearest in ``by``.  ``status`` is the first that applies of unreadable (no
    day-first time), no_value (no salinity), no_dive (no row within ``max_minutes``), too_far
    (more than ``max_diff`` apart in ``by``) and matched.
    """
    if by not in ("depth", "density"):
        raise ValueError(f"by must be 'depth' or 'density', got {by!r}")
    rows = preferred_mode_series(rows.filter(F.col("x_qc").isNotNull() & F.col(by).isNotNull()))
    rows = rows.withColumn("level", F.col(by))
    b = bottles.select("deployment", "cast_id", "datetime", "depth", "density", "sal").distinct()
    b = b.select(
        "deployment", "cast_id", "datetime", F.col("depth").alias("bottle_depth"), F.col("density").alias("bottle_density"),
        "sal", F.try_to_timestamp(F.col("datetime"), F.lit(BOTTLE_TIME)).alias("bottle_time"),
    )
    # as-of values must have a fixed width: the mode travels as a flag
    timed = rows.select("deployment", "time", "dive", (F.col("mode") == "delayed").alias("delayed"))
    b = asof_nearest(b, timed, ["deployment"], "bottle_time", "time", ["dive", "delayed"], ties="earlier", prefix="_near_")
    away = F.abs(F.unix_micros("bottle_time") - F.unix_micros("_near_time"))
    early = (
        F.when(F.col("bottle_time").isNull(), "unreadable")
        .when(F.col("sal").isNull() | F.isnan("sal"), "no_value")
        .when(away.isNull() | (away > int(max_minutes * 60_000_000)), "no_dive")
    )
    b = b.select(
        "deployment", "cast_id", "datetime", "bottle_depth", "bottle_density", "sal", early.alias("_early"),
        F.when(F.col("_near_delayed"), "delayed").otherwise("rt").alias("mode"),
        F.col("_near_dive").alias("dive"), F.col(f"bottle_{by}").alias("level"),
    ).checkpoint()
    near = nearest_level(b.filter(F.col("_early").isNull()), rows)
    apart = F.abs(F.col("_m.level") - F.col("level"))
    near = near.withColumn("status", F.when(apart <= max_diff, "matched").otherwise("too_far"))
    out = near.unionByName(b.filter(F.col("_early").isNotNull()).withColumn("status", F.col("_early")), allowMissingColumns=True)
    matched = F.col("status") == "matched"
    return out.select(
        "deployment", "cast_id", "datetime", "bottle_depth", "bottle_density", "sal", "status",
        F.when(matched, F.col("mode")).alias("mode"),
        F.when(matched, F.col("dive")).alias("dive"),
        F.when(matched, F.col("_m.time")).alias("glider_time"),
        F.when(matched, F.col("_m.depth")).alias("glider_depth"),
        F.when(matched, F.col("_m.x_qc")).alias("glider_salinity"),
    )


def calibrate(rows: DataFrame, pairs: DataFrame, epsilon: float = 1.5, alpha: float = 1e-4) -> DataFrame:
    """Fit sal = a + b·x per deployment (Huber, joint scale) and apply it to every glider row.

    Where a deployment's fit fails, its rows have no coefficients and no calibrated salinity.
    """
    pairs = pairs.filter("status = 'matched'").select("deployment", F.col("glider_salinity").alias("x"), F.col("sal").alias("y"))
    fits = pairs.groupBy("deployment").applyInPandas(
        lambda pdf: fit_groups(pdf, epsilon, alpha),
        schema="deployment string, intercept double, slope double, n_pairs long",
    )
    j = join_small(rows, fits, "deployment")
    return j.select(
        "deployment",
        "mode",
        "time",
        F.col("x_qc").alias("salinity_qc"),
        "intercept",
        "slope",
        "n_pairs",
        (F.col("intercept") + F.col("slope") * F.col("x_qc")).alias("salinity_cal"),
    )


def glider_salinity(spark: SparkSession, root: str, density: bool = False) -> DataFrame:
    """Quality-controlled salinity of every glider row, stored once for the steps that follow.

    ``density`` adds the recorded density of each row.
    """
    use_utc(spark)
    checkpoint_root(spark)
    q = qc_physics(spark, root).filter(F.col("variable") == "salinity")
    q = q.select("deployment", "mode", "time", "dive", "depth", "x_qc")
    if density:
        recorded = cleaned(spark, root, columns=["density"], interpolate={}).select("deployment", "mode", "time", "density")
        q = q.join(recorded, ["deployment", "mode", "time"], "left")
    return q.checkpoint()


def bottle_matchup(
    spark: SparkSession, root: str, by: str = "depth", max_diff: float = 5.0, max_minutes: float = 120.0
) -> DataFrame:
    """Ship bottle samples with the glider rows they pair with, and why the others have none."""
    rows = glider_salinity(spark, root, density=by == "density")
    return match_bottles(read_table(spark, root, "bottle_samples"), rows, by, max_diff, max_minutes)


def bottle_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Glider salinity calibrated per deployment against matched bottle samples."""
    rows = glider_salinity(spark, root)
    return calibrate(rows, match_bottles(read_table(spark, root, "bottle_samples"), rows))


def write_bottle_calibration(spark: SparkSession, root: str, out: str) -> None:
    """Write the calibrated series and, beside it, every bottle with its glider row or the reason it has none."""
    rows = glider_salinity(spark, root)
    match_bottles(read_table(spark, root, "bottle_samples"), rows).write.mode("overwrite").parquet(f"{out}/bottles")
    calibrate(rows, spark.read.parquet(f"{out}/bottles")).write.mode("overwrite").parquet(f"{out}/series")
