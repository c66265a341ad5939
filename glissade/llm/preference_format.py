"""Formatting preference pairs for training.

A pair is two conversations, one chosen and one rejected, that begin alike. The turns they share are
rendered once, as the prompt; what follows in each is a completion, of which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = ("prompt", "chosen", "rejected")


def format_preferences(turns: DataFrame) -> DataFrame:
    """Format pairs given as turns: pair_id, chosen (boolean: of the chosen conversation), turn (its number), role, text.

    The prompt is the longest common prefix: all turns before the first turn number at which the conversations
    differ. Returns one row per pair: pair_id, prompt, chosen, chosen_trained, rejected, rejected_trained. A turn is written as its role
    in markers, its text and an end marker; the ``trained`` columns are lists of (start, end) character spans of what
    the assistant says, end markers included. A pair of any length is one row, so a task holds one at least.

    A NULL role or text counts as empty; exact repeats of a turn count once, and different texts under one number
    follow one another by role and text; rows with a NULL pair_id, side or turn number belong to no pair and are left out. Equal
    conversations are all prompt; if one side has no rows at all, there is no prompt. Other columns are ignored.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL AND turn IS NOT NULL")
    sides = turns.groupBy("pair_id", "turn", *said).agg(F.bool_or("chosen").alias("c"), F.bool_or(~F.col("chosen")).alias("r"))
    differ = F.min(F.when(~(F.col("c") & F.col("r")), F.col("turn"))).alias("cut")
    cuts = sides.groupBy("pair_id").agg(differ).withColumnRenamed("pair_id", "cut_pair")
    shared = F.col("cut").isNull() | (F.col("turn") < F.col("cut"))
    own = F.array_compact(F.array(F.when(F.col("c"), F.lit("chosen")), F.when(F.col("r"), F.lit("rejected"))))
    parts = F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(own)).alias("part")

    head = F.concat(F.lit("<|"), "role", F.lit("|>\n"))
    rows = sides.join(cuts, F.col("pair_id") == F.col("cut_pair")).select(
        "pair_id", "turn", "role", "text", parts, head.alias("head"), F.concat(head, "text", F.lit("<|end|>\n")).alias("all")
    )
    before = Window.partitionBy("pair_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.length("all")).over(before).cast("int"))
    span = F.struct((F.col("end") - F.length("all") + F.length("head")).alias("start"), (F.col("end") - 1).alias("end"))
    columns = []
    for part in PARTS:
        here = F.col("part") == part
        written = F.sort_array(F.collect_list(F.when(here, F.struct("end", "all"))))
        columns.append(F.array_join(written["all"], "").alias(part))
        if part != "prompt":
            columns.append(F.sort_array(F.collect_list(F.when(here & (F.col("role") == "assistant"), span))).alias(f"{part}_trained"))
    return rows.groupBy("pair_id").agg(*columns)
