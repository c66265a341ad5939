"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1. Its integral sets how many
words the source gives; its shape sets when. A source's documents stand in a fixed random order, and
the running word count up to a document is the demand at which it is due. Inverting the
source's cumulative demand turns that count into a training position, and sorting by position
across sources gives the curriculum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.llm.text import free_name, let, words
from glissade.operators.joins import join_small

# A schedule is a list of (time, weight) points from time 0 to 1, joined by straight lines.
Schedule = Sequence[tuple[float, float]]
BUCKETS = 4096


def integral(schedule: Schedule) -> float:
    """The mean weight of a schedule over training."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight so that no share exceeds ``most`` times its size; the excess is shared out anew."""
    shares, free = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while free:
        left, weight = total - sum(shares), sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in free:
                shares[i] = left * weights[i] / weight
            break
        # Shares of the others only grow from here, so whoever is above the limit stays there.
        for i in over:
            shares[i] = float(most * sizes[i])
        free = [i for i in free if i not in over]
    return shares


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """(demand met at the end, demand met before, time, weight, slope) of each line, demand as a fraction of the whole."""
    whole, done, out = integral(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 > t0:
            area = (t1 - t0) * (w0 + w1) / 2 / whole
            out.append((done + area, done, float(t0), w0 / whole, (w1 - w0) / (t1 - t0) / whole))
            done += area
    return out


def training_time(segments: Column, demand: Column) -> Column:
    """The time at which a schedule's cumulative demand reaches ``demand`` (0 to 1)."""
    after = F.filter(segments, lambda s: s["until"] >= demand)
    line = F.coalesce(F.get(after, F.lit(0)), F.element_at(segments, -1))

    def solve(s: Column) -> Column:
        need = F.greatest(demand - s["done"], F.lit(0.0))
        root = F.sqrt(F.greatest(s["weight"] * s["weight"] + 2 * s["slope"] * need, F.lit(0.0)))
        return s["time"] + F.when(need == 0, F.lit(0.0)).otherwise(2 * need / (s["weight"] + root))

    return F.least(let(line, solve), F.lit(1.0))


def plan_mixture(
    docs: DataFrame, schedules: Callable[[list[str | None]], list[Schedule]], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Decide how many words of each document a training run takes, and when.

    ``schedules`` gives the weight schedules of the sources, which it receives in code point order with
    NULL last. The mix takes ``share`` times the words of all documents; a source gives at most ``most``
    times its own. ``most`` may be any whole number of passes.

    All columns of ``docs`` stay; added is ``mix``, a struct of size (words), source_size, target, taken
    (words taken, repeats counted) and passes: for each pass that takes any of the document, its number,
    words and training position. Each source takes exactly its target, rounded; the last document of a
    pass may be taken in part.

    The order within a source depends on doc_id and text alone, so reruns agree. NULL and empty
    texts have size 0 and are taken zero words; a NULL source is a source; repeated rows each count.
    The table of sources (one row each) passes through the driver.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows, place, source = (free_name(docs, f"mixture_{x}") for x in ("row", "place", "source"))
    sized = docs.withColumn(
        rows, F.struct(F.size(words(text)).cast("long").alias("size"), F.xxhash64(F.col("doc_id").cast("string"), F.lit(7)).alias("h"))
    )
    part = F.pmod(F.col(rows)["h"], F.lit(BUCKETS)).cast("int")
    sums = sized.groupBy(F.col("source").cast("string").alias("name"), part.alias("part")).agg(F.sum(f"{rows}.size").alias("n")).checkpoint()
    totals = sums.groupBy("name").agg(F.sum("n").alias("n")).orderBy(F.asc_nulls_last("name")).collect()
    plans = schedules([r["name"] for r in totals])
    sizes = [r["n"] for r in totals]
    targets = share_out(sizes, [integral(p) for p in plans], share * sum(sizes), most)
    table = docs.sparkSession.createDataFrame(
        [(r["name"], r["n"], t, _segments(p) if integral(p) > 0 else []) for r, t, p in zip(totals, targets, plans)],
        "name string, source_size long, target double, "
        "segments array<struct<until:double,done:double,time:double,weight:double,slope:double>>",
    )
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    starts = sums.select("name", "part", (F.sum("n").over(before) - F.col("n")).alias("start"))
    starts = starts.select(F.struct("name", "part", "start").alias(place))
    table = table.select(F.struct("name", "source_size", "target", "segments").alias(source))
    name = F.col("source").cast("string")
    placed = join_small(sized, starts, name.eqNullSafe(F.col(place)["name"]) & (part == F.col(place)["part"]))
    placed = join_small(placed, table, name.eqNullSafe(F.col(source)["name"]))
    row, of = F.col(rows), F.col(source)
    until = Window.partitionBy(f"{place}.name", f"{place}.part").orderBy(row["h"], row["size"], F.xxhash64(text)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    placed = placed.withColumn(place, F.col(place)["start"] + F.sum(row["size"]).over(until) - row["size"])

    def taken(number: Column) -> Column:
        asked = F.round(of["target"]).cast("long") - number * of["source_size"]
        n = F.greatest(F.lit(0), F.least(row["size"], asked - F.col(place)))
        middle = (number * of["source_size"] + F.col(place) + n / 2) / F.nullif(of["target"], F.lit(0.0))
        return F.struct(number.alias("pass"), n.alias("words"), F.when(n > 0, training_time(of["segments"], middle)).alias("position"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), taken), lambda p: p["words"] > 0)
    mix = let(passes, lambda p: F.struct(
        row["size"].alias("size"), of["source_size"].alias("source_size"), of["target"].alias("target"),
        F.aggregate(p, F.lit(0).cast("long"), lambda s, x: s + x["words"]).alias("taken"), p.alias("passes"),
    ))
    return placed.select(*docs.columns, mix.alias(free_name(docs, "mix")))


def mix_documents(
    docs: DataFrame, schedules: Callable[[list[str | None]], list[Schedule]], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The documents in training order, with the columns of ``docs``: one row for each time a document is taken.

    The one document per source that a target ends in is taken whole, or not at all if less than half of it was wanted.
    See ``plan_mixture`` for the parameters and for NULLs, empty texts and repeated rows.
    """
    planned = plan_mixture(docs, schedules, share, most)
    mix, take = planned.columns[-1], free_name(planned, "take")
    wanted = F.filter(F.col(f"{mix}.passes"), lambda p: 2 * p["words"] >= F.col(f"{mix}.size"))
    return planned.withColumn(take, F.explode(wanted)).orderBy(f"{take}.position", "doc_id", f"{take}.pass").select(*docs.columns)
