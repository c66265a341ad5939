"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in at most ``d`` bits agree on all but ``d`` of any blocks their
bits are divided into, so they meet in a bucket of fingerprints that agree on the remaining
blocks. Inside a bucket, the Hamming distances of every fingerprint to a fixed set of
reference fingerprints (pivots) are tabulated once. By the triangle inequality, a pair whose
distances to any pivot differ by more than ``d`` cannot be within ``d`` bits, and only pairs that pass
this for all pivots are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.llm.components import connected_components
from glissade.llm.text import LOWER, UPPER, free_name
from glissade.operators.joins import join_small
from glissade.session import checkpoint_root

LOWER_CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())
BITS = 64
# Reference fingerprints, drawn once from a seeded generator; results do not depend on them.
PIVOTS = np.random.default_rng(2024).integers(0, 1 << 63, 12, np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half the shingles' hashes have it."""
    import xxhash

    words = (text or "").encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), 1 << 16):
        part = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, digest, fingerprint) of every document: a hash of its text, and a long with the fingerprint's 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array(found)], ["doc_id", "digest", "fingerprint"])

    text = F.col("text").cast("string")
    plain = docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"), text.alias("text"))
    return plain.mapInArrow(run, "doc_id long, digest long, fingerprint long")


def text_digest() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def block_masks(distance: int) -> list[int]:
    """Bit masks of which at least one covers only equal bits in any pair within ``distance`` bits.

    The bits are divided into ``distance + 2`` blocks, and each mask joins two of them.
    """
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def bucket_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join each fingerprint of a bucket to the others it can reach in steps of ``distance`` bits.

    One link per newly reached fingerprint, so a dense bucket gives no more links than it has fingerprints.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = left[np.abs(table[left, 0] - table[i, 0]) <= distance]
            near = near[(np.abs(table[near] - table[i]) <= distance).all(axis=1)]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= distance]
            if len(near):
                links += [(i, int(j)) for j in near]
                reached += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def near_links(prints: DataFrame, distance: int = 3, bucket_rows: int = 4096) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints. A bucket of over ``bucket_rows`` is divided into parts and
    every two parts meet in a task of their own, so no task holds an unbounded bucket and no pair is missed.
    """
    masks = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)) for m in block_masks(distance)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bits")
    )
    large = keyed.groupBy("mask", "bits").count().where(F.col("count") > bucket_rows)
    large = large.select("mask", "bits", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    meets: Column = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q"))
    )
    buckets = (
        join_small(keyed, large, ["mask", "bits"], "left")
        .select("fingerprint", "mask", "bits", F.explode(meets).alias("part"))
        .repartition("mask", "bits", "part")
        .groupBy("mask", "bits", "part").agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1).select("prints")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch["prints"]:
                found = bucket.values.to_numpy(zero_copy_only=False)
                links = bucket_links(found.view(np.uint64), distance)
                a += [found[i] for i, _ in links]
                b += [found[j] for _, j in links]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def with_components(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints of documents with the ``component_id`` that they reach: the smallest doc_id, if any has one, and with
    ``component``, a fingerprint that stands for all linked ones."""
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    linked = connected_components(near_links(groups.select("fingerprint"), distance))
    linked = linked.union(linked.select("component", "component").distinct()).toDF("fingerprint", "component")
    lowest = linked.join(groups, "fingerprint").groupBy("component").agg(F.min("low").alias("component_id"))
    named = groups.join(linked.join(lowest, "component"), "fingerprint", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("component_id", "low").alias("component_id"),
    )
    return prints.join(named, prints["fingerprint"] == named["print"]).drop("print")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the documents of a table (doc_id, text) whose fingerprints are linked.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id: the smallest doc_id reachable over links,
    the document's own included.

    Texts without words (NULL, empty, blank) have fingerprint zero and are linked like any other; a text of
    fewer than ``shingle`` words is one shingle. Repeated rows are returned each; a NULL doc_id is kept
    and never names a component unless no member has an id. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = with_components(fingerprints(docs, shingle).drop("digest").checkpoint(), distance)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    All columns are kept. Every group keeps exactly one row, also if rows repeat, share a doc_id but not their text, or have
    no doc_id; rows with one come first, and of different texts under one doc_id a hash decides.
    """
    checkpoint_root(docs.sparkSession)
    found = with_components(fingerprints(docs, shingle).checkpoint(), distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    stay_id, stay_digest = free_name(docs, "stay_id"), free_name(docs, "stay_digest")
    stay = found.groupBy("component").agg(first).select(F.col("first.doc_id").alias(stay_id), F.col("first.digest").alias(stay_digest))
    own = docs.withColumn(stay_id, F.col("doc_id").cast("long")).withColumn(stay_digest, text_digest())
    same = own[stay_id].eqNullSafe(stay[stay_id]) & (own[stay_digest] == stay[stay_digest])
    return own.join(stay, same, "left_semi").dropDuplicates([stay_id, stay_digest]).select(*docs.columns)
