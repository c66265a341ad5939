"""Phrases whose words stand together far more often than apart, per language.

Every place in a text starts a run of up to three words: a suffix of the text, cut at that depth. Suffixes are dealt to
groups by their first word, so that each group fits in memory; a word too frequent for one group is split by its second
word, and such a pair by its third. Each group builds its part of the suffix tree by itself: equal suffixes are a leaf,
and a phrase occurs as often as the leaves below it in total.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glissade.llm.word_codes import byte_set, encode_words, text_slices
from glissade.operators.joins import join_small
from glissade.session import scratch_folder

DEPTH = 3
BREAKS = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
BETWEEN = BREAKS | byte_set((0x09, 0x09), (0x20, 0x20))


@dataclass
class Suffixes:
    """Distinct suffixes of some texts, as codes of their words (-1 past the end), and how often each occurs."""

    vocabulary: pa.Array
    langs: pa.Array
    lang: np.ndarray
    codes: list[np.ndarray]
    n: np.ndarray

    def first_words(self, depth: int, rows: np.ndarray) -> pa.Array:
        """The first ``depth`` words of the given suffixes, or as many as there are, with spaces between."""
        codes = np.stack([c[rows] for c in self.codes[:depth]], axis=1)
        ends = np.append(0, np.cumsum((codes >= 0).sum(axis=1))).astype(np.int32)
        return joined(pa.ListArray.from_arrays(ends, self.vocabulary.take(pa.array(codes[codes >= 0]))), " ")


def joined(strings: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(strings, pa.scalar(separator, pa.large_string()))


def find_suffixes(rows: pa.RecordBatch, depth: int) -> Suffixes:
    words, langs = encode_words(rows["text"], BETWEEN, BREAKS), rows["lang"].dictionary_encode()
    codes = [words.code]
    for k in range(1, depth):
        code = np.full(len(words.code), -1, np.int64)
        code[:-k] = np.where(words.piece[k:] == words.piece[:-k], words.code[k:], -1)
        codes.append(code)
    # Distinct suffixes are numbered word by word, so that no number outgrows 64 bits.
    number = langs.indices.to_numpy().astype(np.int64)[words.text]
    for code in codes:
        _, first, number, n = np.unique(
            number * (len(words.vocabulary) + 1) + code + 1, return_index=True, return_inverse=True, return_counts=True
        )
    return Suffixes(words.vocabulary, langs.dictionary, langs.indices.to_numpy()[words.text[first]], [c[first] for c in codes], n)


def places(found: Suffixes, frequent: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for the prefix by which each suffix is dealt, and how many words the prefix has beyond the first.

    ``frequent`` lists, by length, the prefixes that are split by one more word.
    """
    hashes = np.array([zlib.crc32(w.encode()) for w in found.vocabulary.to_pylist()] + [0], dtype=np.int64)
    place, more = hashes[found.codes[0]], np.zeros(len(found.n), np.int64)
    rows = np.arange(len(place))
    for depth, prefixes in enumerate(frequent, 1):
        rows = rows[np.asarray(pc.is_in(found.first_words(depth, rows), pa.array(prefixes, pa.large_string())), dtype=bool)]
        more[rows] = depth
        place[rows] = (place[rows] * 31 + hashes[found.codes[depth][rows]]) % (1 << 32)
    return place, more


def count_prefixes(docs: DataFrame, frequent: Sequence[Sequence[str]]) -> DataFrame:
    """(lang, phrase, place, n) of all prefixes that are one word longer than the longest frequent ones, which they extend."""
    depth = len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = find_suffixes(part, depth)
                place, more = places(found, frequent)
                rows = np.flatnonzero((more == depth - 1) & (found.codes[-1] >= 0))
                yield pa.RecordBatch.from_arrays(
                    [found.langs.take(pa.array(found.lang[rows])), found.first_words(depth, rows).cast(pa.string()), pa.array(place[rows]),
                     pa.array(found.n[rows])],
                    ["lang", "phrase", "place", "n"],
                )

    return docs.mapInArrow(count, "lang string, phrase string, place long, n long").groupBy("lang", "phrase", "place").agg(F.sum("n").alias("n"))


def pack_buckets(loads: np.ndarray, budget: int) -> np.ndarray:
    """The group of each bucket: neighbours share one while their loads stay within the budget."""
    groups, group, held = np.zeros(len(loads), np.int32), 0, 0
    for bucket, load in enumerate(loads):
        if held and held + load > budget:
            group, held = group + 1, 0
        groups[bucket], held = group, held + load
    return groups


def deal_suffixes(docs: DataFrame, frequent: Sequence[Sequence[str]], groups: np.ndarray) -> DataFrame:
    """The suffixes of all texts: one row per group, language and stretch of text, suffixes one to a line."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = find_suffixes(part, DEPTH)
                place, more = places(found, frequent)
                length = np.sum([c >= 0 for c in found.codes], axis=0)
                rows = np.flatnonzero(length > np.maximum(more, 1))
                group = groups[place[rows] % len(groups)].astype(np.int64)
                key = (group * len(found.langs) + found.lang[rows]) * DEPTH + more[rows]
                order = np.argsort(key, kind="stable")
                rows, group, key = rows[order], group[order], key[order]
                firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
                ends = np.append(firsts, len(rows)).astype(np.int32)
                lines = joined(pa.ListArray.from_arrays(ends, found.first_words(DEPTH, rows)), "\n")
                counts = pa.ListArray.from_arrays(ends, pa.array(found.n[rows]))
                lang, known = found.langs.take(pa.array(found.lang[rows[firsts]])), np.maximum(more[rows[firsts]], 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[firsts]), lang, pa.array(known), lines.cast(pa.string()), counts], ["group", "lang", "known", "suffixes", "counts"]
                )

    return docs.mapInArrow(deal, "group long, lang string, known long, suffixes string, counts array<long>")


def subtree_counts(rows: pa.Table, least: int) -> pa.Table:
    """(lang, phrase, words, n) of the phrases with ``least`` occurrences in one group's part of the suffix tree.

    Phrases of up to ``known`` words may have leaves in other groups; they are counted already.
    """
    out = []
    for key in rows.select(["lang", "known"]).group_by(["lang", "known"]).aggregate([]).to_pylist():
        own = rows.filter((pc.field("lang") == key["lang"]) & (pc.field("known") == key["known"]))
        suffixes = pc.list_flatten(pc.split_pattern(own["suffixes"].cast(pa.large_string()), "\n"))
        leaves = pa.table([suffixes, pc.list_flatten(own["counts"])], ["phrase", "n"]).group_by("phrase").aggregate([("n", "sum")])
        words = pc.split_pattern(leaves["phrase"], " ")
        for depth in range(key["known"] + 1, DEPTH + 1):
            deep = pc.greater_equal(pc.list_value_length(words), depth)
            phrase = joined(pc.list_slice(words.filter(deep), 0, depth), " ")
            nodes = pa.table([phrase, leaves["n_sum"].filter(deep)], ["phrase", "n"]).group_by("phrase").aggregate([("n", "sum")])
            nodes = nodes.filter(pc.field("n_sum") >= least)
            fixed = [pa.array([v] * nodes.num_rows, t) for v, t in ((key["lang"], pa.string()), (depth, pa.int64()))]
            out.append(pa.table([fixed[0], nodes["phrase"].cast(pa.string()), fixed[1], nodes["n_sum"]], ["lang", "phrase", "words", "n"]))
    return pa.concat_tables(out)


def count_phrases(docs: DataFrame, least: int, budget: int) -> DataFrame:
    """(lang, phrase, words, n) of all words, and of the phrases of up to ``DEPTH`` words with ``least`` occurrences."""
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "phrases")
    frequent: list[list[str]] = []
    prefixes = []
    while len(frequent) < DEPTH:
        count_prefixes(docs, frequent).write.parquet(f"{folder}/prefixes/{len(frequent)}")
        prefixes.append(spark.read.parquet(f"{folder}/prefixes/{len(frequent)}"))
        # More than ``budget`` occurrences each: there are few of them.
        over = prefixes[-1].groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") > budget)
        found = [r["phrase"] for r in over.collect()] if len(frequent) < DEPTH - 1 else []
        if not found:
            break
        frequent.append(found)
    total = prefixes[0].agg(F.sum("n")).first()[0] or 0
    loads = np.zeros(16 * (total // budget + 1), np.int64)
    for depth, table in enumerate(prefixes):
        split = frequent[depth] if depth < len(frequent) else []
        light = table.join(F.broadcast(spark.createDataFrame([(p,) for p in split], "phrase string")), "phrase", "left_anti")
        for r in light.groupBy((F.col("place") % len(loads)).alias("bucket")).agg(F.sum("n").alias("n")).collect():
            loads[r["bucket"]] += r["n"]
    dealt = deal_suffixes(docs, frequent, pack_buckets(loads, budget)).groupBy("group")
    nodes = dealt.applyInArrow(lambda rows: subtree_counts(rows, least), "lang string, phrase string, words long, n long")
    for depth, table in enumerate(prefixes, 1):
        known = table.select("lang", "phrase", F.lit(depth).cast("long").alias("words"), "n")
        if depth > 1:  # phrases beyond the split ones are counted in the tree
            split = frequent[depth - 1] if depth <= len(frequent) else []
            known = known.where(F.col("n") >= least).join(F.broadcast(spark.createDataFrame([(p,) for p in split], "phrase string")), "phrase", "left_semi")
        nodes = nodes.unionByName(known)
    nodes.write.parquet(f"{folder}/nodes")
    return spark.read.parquet(f"{folder}/nodes")


def find_phrases(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50, budget: int = 1_000_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases of two or three words.

    Words are lower-cased (A to Z) and stand between blanks; punctuation and line ends part phrases. A phrase with ``a``
    occurrences, ``least`` or more, is cut in two where score = floor(1,000,000 a^2 / (l r)) is lowest, with ``l`` and ``r`` the occurrences of
    both parts; the first such cut counts. Left out are phrases within a longer one that makes up ``inside_percent`` of their
    occurrences. ``n`` is the number of words in the language. Ranks go by falling score and count, then by phrase.

    A NULL lang is ``und``; NULL and empty texts hold no words; repeated rows count again; other columns are ignored. A text is
    read whole, and a task holds one at least. A group has at most ``budget`` suffixes, unless a single phrase has more.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = count_phrases(texts, least, budget)
    phrases = counts.where((F.col("words") > 1) & (F.col("n") >= least))
    parts = counts.where((F.col("words") < DEPTH) & (F.col("n") >= least))

    word = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1))
    piece = lambda start, length: F.array_join(F.slice(word, start, length), " ")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), cut.alias("k")).select(
        "lang", "phrase", "words", "a", "k", piece(F.lit(1), F.col("k")).alias("first"), piece(F.col("k") + 1, F.col("words").cast("int")).alias("rest")
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = join_small(cuts, parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    score = F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), wide("l") * wide("r"))
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.col("words") == DEPTH).select(
        "lang", F.explode(F.array(piece(F.lit(1), F.lit(2)), piece(F.lit(2), F.lit(2)))).alias("phrase"), "n"
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    sizes = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank).where(F.col("rank") <= top)
    return join_small(best, sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
