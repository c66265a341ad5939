"""Toxicity by maximum-scoring segments.

Every word has log odds of toxic against clean text, with Dirichlet priors: a rare word leans
on the words that share its first letters, and those on the corpus. A linear scan finds all
maximal segments of a text, the passages whose summed log odds no extension or cut improves. How
high such sums get in clean text of a given length follows an extreme-value law, which turns the passages of a
document into one probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.llm.text import free_name, let
from glissade.operators.joins import join_small
from glissade.session import checkpoint_root

WORD = re.compile(r"[^\W_]+")
STEM = 4  # letters that a word shares with its family
FAMILY = "*"  # stands before a family's letters in tables of terms; no word holds it
DRIFT = -0.03  # log odds of a word that the model has nothing on
SCORED = "doc_id long, score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicModel:
    """Log odds of words and word families, and the extreme-value parameters of clean text.

    A vocabulary too large for memory is a table instead, ``terms`` (term, odds), and the dictionaries are empty.
    """

    base_rate: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    terms: DataFrame | None = None

    def holding(self, terms: Iterable[tuple[str, float]]) -> ToxicModel:
        """This model with the given terms in memory."""
        words, stems = {}, {}
        for term, odds in terms:
            if term.startswith(FAMILY):
                stems[term[len(FAMILY) :]] = odds
            else:
                words[term] = odds
        for word in words:
            stems.setdefault(word[:STEM], 0.0)
        return replace(self, words=words, stems=stems, terms=None)

    def hits(self, found: Sequence[str]) -> list[tuple[int, float]]:
        """(place, log odds) of the words that speak for toxic text."""
        stems, out = self.stems, []
        for i, word in enumerate(found):
            if word[:STEM] in stems:
                odds = self.words.get(word, stems[word[:STEM]])
                if odds > 0:
                    out.append((i, odds))
        return out

    def probability(self, sums: Sequence[float], length: int) -> float:
        """Probability that a text is toxic, from the scores of its passages.

        The best r passages of clean text reach a total normalised score t with a chance of about
        exp(-t) t^(r-1) / (r! (r-1)!); the smallest such chance is weighed against the rate of toxic texts.
        """
        chance, total = 1.0, 0.0
        for r, s in enumerate(sorted(sums, reverse=True), 1):
            total += self.decay * s - math.log(max(length, 2))
            if total <= 0:
                break
            log_chance = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            chance = min(chance, math.exp(min(0.0, log_chance)))
        return self.base_rate / (self.base_rate + (1 - self.base_rate) * max(chance, 1e-12)) if self.base_rate else 0.0


def maximal_segments(hits: Sequence[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first hit, last hit, score), where every place between hits scores ``drift``.

    One pass: a candidate is merged with an earlier one whenever their span scores more than either.
    """
    kept: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum up to its end
    total, last = 0.0, None
    for i, (place, odds) in enumerate(hits):
        if last is not None:
            total += drift * (place - last - 1)
        first, before, total, last = i, total, total + odds, place
        while kept:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j -= 1
            if j < 0 or kept[j][3] >= total:
                break
            first, before = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, i, before, total))
    return [(a, b, end - begin) for a, b, begin, end in kept]


def distinct_contexts(count: Column, mask: Column) -> Column:
    """Occurrences with different next words, so that copies of one text count once.

    ``mask`` has one of 64 bits set for each next word; nearly full masks say no more than the count.
    """
    bits = F.bit_count(mask)
    return F.when(bits > 56, count.cast("double")).otherwise(F.least(count, -64 * F.log(1 - F.least(bits, F.lit(56)) / 64)))


def fit_toxic_model(docs: DataFrame, labels: DataFrame, prior: float = 3.0, least_odds: float = 2.5, in_memory: int = 100_000) -> ToxicModel:
    """Learn word log odds from all documents that ``labels`` (doc_id, toxic) covers.

    ``prior`` is the weight, in occurrences, of a word's family and of a family's corpus rate. The model keeps
    all words and families with log odds of at least ``least_odds``: up to ``in_memory`` of them in memory, more as a table.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("known_id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    texts = join_small(docs.select("doc_id", "text"), known, F.col("doc_id") == F.col("known_id")).select("text", "toxic")
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    with_next = let(tokens, lambda t: F.transform(t, lambda w, i: F.struct(
        w.alias("word"), F.pmod(F.xxhash64(F.get(t, i + 1)), F.lit(64)).cast("int").alias("next")
    )))
    seen = texts.select("toxic", F.explode(with_next).alias("w"))
    toxic, clean = F.col("toxic") > 0, F.col("toxic") == 0
    counts = seen.groupBy("w.word").agg(
        F.count_if(toxic).alias("n1"), F.count_if(clean).alias("n0"),
        F.expr("coalesce(bit_or(CASE WHEN toxic > 0 THEN shiftleft(1L, w.next) END), 0)").alias("m1"),
        F.expr("coalesce(bit_or(CASE WHEN toxic = 0 THEN shiftleft(1L, w.next) END), 0)").alias("m0"),
    ).select(
        "word", F.substring("word", 1, STEM).alias("stem"), "n0",
        distinct_contexts(F.col("n1"), F.col("m1")).alias("e1"), distinct_contexts(F.col("n0"), F.col("m0")).alias("e0"),
    ).checkpoint()
    n1, n0, all_clean = (x or 0.0 for x in counts.agg(F.sum("e1"), F.sum("e0"), F.sum("n0")).first())
    if not n1 or not n0:
        return ToxicModel()
    rate = n1 / (n1 + n0)
    odds = lambda share: F.log(share / (1 - share)) - math.log(rate / (1 - rate))
    # A family counts words, not occurrences: it stands in for its words that are not known yet.
    each = F.col("e1") + F.col("e0")
    stems = counts.groupBy("stem").agg(F.sum(F.col("e1") / each).alias("s1"), F.sum(F.col("e0") / each).alias("s0")).select(
        "stem", ((F.col("s1") + prior * rate) / (F.col("s1") + F.col("s0") + prior)).alias("share")
    )
    families = stems.select(F.concat(F.lit(FAMILY), "stem").alias("term"), odds(F.col("share")).alias("odds"), F.lit(0).cast("long").alias("n0"))
    share = (F.col("e1") + prior * F.col("share")) / (F.col("e1") + F.col("e0") + prior)
    known_words = counts.where("e1 > 0").join(stems, "stem").select(F.col("word").alias("term"), odds(share).alias("odds"), "n0")
    terms = known_words.union(families).where(F.col("odds") >= least_odds).checkpoint()
    # Clean text holds these words at these rates; one more, of middling odds, stands for those not seen yet.
    # Words of nearly equal odds count together, so there are few rows whatever the vocabulary.
    step = F.round("odds", 3)
    rates = terms.where("n0 > 0").groupBy(step.alias("step")).agg(F.avg("odds").alias("odds"), F.sum("n0").alias("n0")).orderBy("step").collect()
    scores = [(r["odds"], r["n0"] / all_clean) for r in rates] + [(least_odds + 1, 1 / all_clean)]
    by_label = known.agg(F.avg("toxic")).first()[0]
    model = ToxicModel(base_rate=min(max(by_label, 1e-6), 0.5), decay=decay_rate(scores), terms=terms.select("term", "odds"))
    return model.holding(map(tuple, model.terms.collect())) if terms.count() <= in_memory else model


def decay_rate(scores: Sequence[tuple[float, float]], drift: float = DRIFT) -> float:
    """The positive root x of E[exp(x * score)] = 1 for words of (score, rate), all others scoring ``drift``."""
    rest = 1 - sum(p for _, p in scores)
    excess = lambda x: sum(p * math.exp(min(x * s, 700.0)) for s, p in scores) + rest * math.exp(x * drift) - 1
    low, high = 1e-6, 1.0
    if excess(low) >= 0:
        return low
    while excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def score_text(model: ToxicModel, text: str) -> tuple[float, list[dict]]:
    """Probability of being toxic, and the passages behind it as character spans."""
    lowered = text.lower()
    found = WORD.findall(lowered)
    hits = model.hits(found)
    segments = maximal_segments(hits)
    score = model.probability([s for _, _, s in segments], len(found))
    if not segments:
        return score, []
    wanted = {hits[i][0] for a, b, _ in segments for i in (a, b)}
    spans = {i: m.span() for i, m in enumerate(WORD.finditer(lowered)) if i in wanted}
    return score, [{"start": spans[hits[a][0]][0], "end": spans[hits[b][0]][1], "score": s} for a, b, s in segments]


def with_terms(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``docs`` and, as last column, the model's terms in each text: a struct of terms and odds, NULL if there are none.

    It is NULL throughout if the model holds its terms in memory.
    """
    name, key = free_name(docs, "toxic_terms"), free_name(docs, "toxic_text")
    if model.terms is None:
        return docs.withColumn(name, F.lit(None).cast("struct<terms:array<string>,odds:array<double>>"))

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        found = [set(WORD.findall((t or "").lower())) for t in texts]
        return pd.Series([[*words, *{FAMILY + w[:STEM] for w in words}] for words in found], dtype=object)

    # Texts that share a hash get the terms of both, which changes neither's score.
    text = F.col("text").cast("string")
    each = docs.select(F.xxhash64(text).alias(key), F.explode(terms_of(text)).alias("term"))
    held = join_small(each, model.terms, "term").groupBy(key).agg(F.collect_set(F.struct("term", "odds")).alias("t"))
    held = held.select(key, F.struct(F.col("t.term").alias("terms"), F.col("t.odds").alias("odds")).alias(name))
    return docs.withColumn(key, F.xxhash64(text)).join(held, key, "left").select(*docs.columns, name)


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """(doc_id, score, passages) of every document of a table (doc_id, text).

    ``score`` is the probability that the text is toxic; ``passages`` are its toxic segments: character
    span (in lower case) and summed log odds. NULL and empty texts score as clean text of no length
    and have no passages; a NULL doc_id is kept; repeated rows score alike. Other columns are ignored.
    """

    looked_up, model = with_terms(docs.select("doc_id", "text"), model), replace(model, terms=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scored = [
                score_text(model.holding(zip(k["terms"], k["odds"])) if k else model, t.as_py() or "")
                for t, k in zip(batch["text"], batch["known"].to_pylist())
            ]
            columns = [batch["doc_id"], pa.array([s for s, _ in scored], pa.float64()), pa.array([p for _, p in scored], kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    plain = looked_up.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col(looked_up.columns[-1]).alias("known"))
    return plain.mapInArrow(run, SCORED)


def keep_civil(docs: DataFrame, model: ToxicModel, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity score is under ``threshold``, with all their columns."""

    looked_up, model = with_terms(docs, model), replace(model, terms=None)
    known = F.col(looked_up.columns[-1])

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [score_text(model if k is None else model.holding(zip(k, odds)), t or "")[0] for t, k, odds in zip(*batch)], dtype="float64"
            )

    return looked_up.where(score(F.col("text").cast("string"), known["terms"], known["odds"]) < threshold).select(*docs.columns)
