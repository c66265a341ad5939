"""Rule-based quality filtering: fixed text rules, then likeness to trusted text.

Texts that pass the fixed rules are judged by the log-likelihood ratio of their hashed
n-grams between two multinomials: one over the trusted documents, one over the whole corpus.
The mean ratio per n-gram is compared with a fixed threshold, so every document has the same
verdict in every run. All of it is column expressions; the model is one array of bounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.llm.text import free_name, let, words
from glissade.operators.joins import join_small

TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def repeated_words(found: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the text holds more than once."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(other["h"] == x["h"], F.lit(False))
        starts = F.transform(
            ordered, lambda x, i: F.when(same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)), x["i"])
        )
        return let(F.sort_array(F.filter(starts, lambda x: x.isNotNull())), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeated))

    windows = F.transform(F.sequence(F.lit(1), F.size(found) - size + 1), lambda i: F.xxhash64(F.slice(found, i, size)))
    return F.when(F.size(found) < size, F.lit(0)).otherwise(let(windows, count))


def base_rules(text: Column) -> Column:
    """A struct of the counts behind the fixed rules, and ``base_failed``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return let(
        F.struct(
            counts.alias("w"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("lines"),
        ),
        lambda x: F.struct(
            x["w"]["n_words"].cast("long").alias("n_words"),
            x["chars"].cast("long").alias("word_chars"),
            x["symbols"].cast("long").alias("n_symbols"),
            x["lines"].cast("long").alias("n_dup_lines"),
            x["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
            ((x["w"]["n_words"] < 20) | (100 * x["w"]["n_repeat_words"].cast("long") > 30 * x["w"]["n_words"])).alias(
                "base_failed"
            ),
        ),
    )


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Hash buckets of a text's words, punctuation runs and pairs of neighbours."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    one = lambda t: F.transform(t, lambda x: F.pmod(F.xxhash64(x), F.lit(buckets)).cast("int"))
    two = lambda t: F.transform(t, lambda x, i: F.pmod(F.xxhash64(x, F.get(t, i + 1)), F.lit(buckets)).cast("int"))
    return let(tokens, lambda t: F.concat(one(t), two(t)))


def likeness_model(docs: DataFrame, trusted: DataFrame, buckets: int, prior: float) -> DataFrame:
    """One row with one array: for each bucket, the log ratio of its rate in trusted text to that in all text.

    ``prior`` pseudo-counts at equal rates pull buckets with few n-grams towards zero.
    Counts cover every document; they are summed inside each task before they are shuffled.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    texts = join_small(docs.select("doc_id", "text"), ids, F.col("doc_id") == F.col("trusted_id"), "left")
    grams = texts.select(F.col("trusted_id").isNotNull().cast("long").alias("t"), F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("t")).checkpoint()
    n, t = counts.agg(F.sum("n"), F.sum("t")).first()
    share = (t or 0) / (n or 1)
    ratio = F.log((F.coalesce("t", F.lit(0)) + prior * share) / ((F.coalesce("n", F.lit(0)) + prior) * share)) if share else F.lit(0.0)
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    rows = every.select(F.struct("bucket", ratio.cast("float").alias("r")).alias("x"))
    return rows.agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["r"]).alias("model")).checkpoint()


def likeness(text: Column, model: Column, buckets: int) -> Column:
    """Mean log ratio per n-gram; zero for a text without any."""
    total = lambda b: F.aggregate(b, F.lit(0.0), lambda s, x: s + F.get(model, x))
    return let(ngram_buckets(text, buckets), lambda b: F.when(F.size(b) == 0, F.lit(0.0)).otherwise(total(b) / F.size(b)))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 16, prior: float = 30.0
) -> DataFrame:
    """Judge every document of a table (doc_id, text) by the fixed rules and by likeness to trusted text.

    ``trusted`` names the trusted documents by doc_id. Returns doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and score. ``kept`` is false if the
    fixed rules fail, else whether the score reaches ``threshold``.

    NULL and empty texts have no words and fail the rules; a NULL doc_id is kept in the result; repeated
    rows are judged each, and alike; without trusted documents every score is zero. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = likeness_model(docs, trusted, buckets, prior)
    judged = docs.withColumn("model", model.scalar()).select(
        "doc_id", base_rules(F.col("text")).alias("r"), likeness(F.col("text"), F.col("model"), buckets).alias("score")
    )
    return judged.select("doc_id", "r.*", (~F.col("r.base_failed") & (F.col("score") >= threshold)).alias("kept"), "score")


def keep_good(
    docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 16, prior: float = 30.0
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    model = likeness_model(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), trusted, buckets, prior)
    name = free_name(docs, "likeness_model")
    good = likeness(F.col("text"), F.col(name), buckets) >= threshold
    return docs.withColumn(name, model.scalar()).where(~base_rules(F.col("text"))["base_failed"] & good).select(*docs.columns)
