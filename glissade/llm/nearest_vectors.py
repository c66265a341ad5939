"""Exact search for the vectors with the highest inner products, with one KD-tree per shard.

Vectors are dealt to shards of bounded size. Each shard's tree is split at medians down to small
leaves with tight bounding boxes. A box bounds the inner product of a query with anything in it, so a query always opens
the most promising box it knows and stops when no bound reaches its k-th best score so far. All queries
search one shard first; the k-th scores found there are passed on and cut the search in every other shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.session import checkpoint_root

LEAF = 256
NOTHING = -(1 << 62)  # under every score
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Tree:
    """A KD-tree: each box's lowest and highest values, its two halves (0: none) and, for leaves, its row numbers."""

    low: np.ndarray
    high: np.ndarray
    halves: np.ndarray
    rows: list[np.ndarray]


def median_tree(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split at the median of the widest side until ``leaf`` rows are left; equal points are halved by row number. The root is box 0."""
    low, high, halves, rows = [], [], [], [np.arange(len(points))]
    while len(low) < len(rows):
        here = rows[len(low)]
        part = points[here]
        low.append(part.min(axis=0))
        high.append(part.max(axis=0))
        if len(here) <= leaf:
            halves.append((0, 0))
            continue
        order = np.argpartition(part[:, (high[-1] - low[-1]).argmax()], len(here) // 2)
        halves.append((len(rows), len(rows) + 1))
        rows[len(low) - 1] = here[:0]
        rows += [here[order[: len(here) // 2]], here[order[len(here) // 2 :]]]
    return Tree(np.stack(low), np.stack(high), np.array(halves), rows)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, equal scores by smaller id, from the best down."""
    if scores.shape[1] > k:
        # Ties at the k-th score must all be looked at before ids decide.
        kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        keep = min(scores.shape[1], int((scores >= kth).sum(axis=1).max()))
        top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_shard(
    ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, leaf: int = LEAF
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each query's (ids, scores) of its k best points in a shard, and how many leaves all queries visited.

    Points that score under ``floor`` may be missing (score NOTHING). The queries walk the tree side by side: in each step every
    query opens the box with its highest bound, and those at the same box are served together.
    """
    # Products up to 2^53 are exact in floating point, which is much faster.
    exact = np.abs(points).max(initial=0) * np.abs(queries).max(initial=0) * max(points.shape[1], 1) < 2.0**53
    kind = np.float64 if exact else np.int64
    points, asked = points.astype(kind), queries.astype(kind)
    tree = median_tree(points, leaf)
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    # The bounds of boxes that a query knows and has not opened.
    waiting = np.full((len(queries), len(tree.rows)), NOTHING, kind)
    waiting[:, 0] = up @ tree.high[0] + down @ tree.low[0]
    found_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    found = np.full((len(queries), k), NOTHING)
    kth, going, visits = floor.copy(), np.arange(len(queries)), 0
    while len(going):
        box = waiting[going].argmax(axis=1)
        bound = waiting[going, box]
        open_ = (bound > NOTHING) & (bound >= kth[going])
        going, box = going[open_], box[open_]
        waiting[going, box] = NOTHING
        for number in np.unique(box):
            who, rows, halves = going[box == number], tree.rows[number], tree.halves[number]
            if halves[0]:
                waiting[who[:, None], halves] = up[who] @ tree.high[halves].T + down[who] @ tree.low[halves].T
                continue
            visits += len(who)
            scores = (asked[who] @ points[rows].T).astype(np.int64)
            scores[query_ids[who, None] == ids[None, rows]] = NOTHING
            hopeful = (scores >= kth[who, None]).any(axis=1)
            who, scores = who[hopeful], scores[hopeful]
            if len(who):
                near = np.broadcast_to(ids[rows], scores.shape)
                found_ids[who], found[who] = best(np.hstack([found_ids[who], near]), np.hstack([found[who], scores]), k)
                kth[who] = np.maximum(kth[who], found[who, -1])
    return found_ids, found, visits


def _blocks(df: DataFrame, number: Column) -> DataFrame:
    """One row per block: its ids and its vectors (64-bit integers, one after the other)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for rows in batch["rows"]:
                part = rows.values
                ids.append(part.field("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
                lists = part.field("v")
                vectors.append(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(ids, pa.binary()), pa.array(vectors, pa.binary())], ["block", "ids", "vectors"])

    grouped = df.groupBy(number.alias("block")).agg(F.collect_list(F.struct("id", "v")).alias("rows"))
    return grouped.mapInArrow(run, "block int, ids binary, vectors binary")


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each row's shard (ids, vectors) for its block of queries (query_ids, queries, floor)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: np.frombuffer(batch[c][row].as_buffer(), np.int64) if batch[c][row].is_valid else None
                ids, query_ids, floor = get("ids"), get("query_ids"), get("floor")
                points, queries = get("vectors").reshape(len(ids), -1), get("queries").reshape(len(query_ids), -1)
                floor = np.full(len(query_ids), NOTHING) if floor is None else floor
                near, scores, _ = search_shard(ids, points, query_ids, queries, floor, k)
                whose, real = np.repeat(query_ids, k), scores.ravel() != NOTHING
                columns = [whose[real], near.ravel()[real], scores.ravel()[real]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, FOUND)


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, shard_rows: int = 8192, block_rows: int = 1024
) -> DataFrame:
    """The ``k`` highest inner products of query vectors with all other vectors of a table (vec_id, embedding).

    ``queries`` is the condition that makes a row a query. Components x count as floor(scale * x). Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller vec_id; a query with fewer than
    ``k`` other vectors gets all of them.

    Vectors that are NULL or empty or hold a NULL or non-finite component take no part, nor do rows without a vec_id. Shorter
    vectors count as padded with zeros. A repeated vec_id counts once, with its smallest vector. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    points = (
        vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), whole.alias("v"), queries.alias("asked"))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")).checkpoint()
    )
    n, asked, width = points.agg(F.count(F.lit(1)), F.count_if("asked"), F.max(F.size("v"))).first()
    width = width or 0
    padded = F.when(F.size("v") == width, F.col("v")).otherwise(F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    points = points.withColumn("v", padded)
    deal = lambda rows, per, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, -(-rows // per)))).cast("int")
    shards = _blocks(points, deal(n, shard_rows, 1)).checkpoint()
    blocks = _blocks(points.where("asked"), deal(asked, block_rows, 2)).toDF("query_block", "query_ids", "queries").checkpoint()

    # A query block meets every shard by the shard's number; first the pilot, whose k-th scores the others start from.
    n_shards = max(1, -(-n // shard_rows))
    meet = lambda asked, numbers: asked.withColumn("block", F.explode(numbers)).repartition("block", "query_block").join(shards, "block")
    no_floor = blocks.withColumn("floor", F.lit(None).cast("binary"))
    pilot = _search(meet(no_floor, F.array(F.lit(0))), k).checkpoint()
    floors = pilot.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    known = points.where("asked").select("id", "v").join(floors, F.col("id") == F.col("query_id"), "left")
    kth = known.select(deal(asked, block_rows, 2).alias("b"), "id", F.coalesce("floor", F.lit(NOTHING)).alias("floor"))
    lists = kth.groupBy("b").agg(F.map_from_entries(F.collect_list(F.struct("id", "floor"))).alias("floors"))
    rest = F.sequence(F.lit(1), F.lit(n_shards - 1)) if n_shards > 1 else F.array().cast("array<int>")
    with_floor = _with_floor(blocks.join(lists, F.col("query_block") == F.col("b")))
    found = pilot.union(_search(meet(with_floor, rest), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_floor(blocks: DataFrame) -> DataFrame:
    """Query blocks with their k-th scores in the order of their queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = []
            for ids, known in zip(batch["query_ids"], batch["floors"].to_pylist()):
                known = dict(known)
                floors.append(np.array([known[i] for i in np.frombuffer(ids.as_buffer(), np.int64).tolist()], np.int64).tobytes())
            columns = [batch["query_block"], batch["query_ids"], batch["queries"], pa.array(floors, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["query_block", "query_ids", "queries", "floor"])

    plain = blocks.select("query_block", "query_ids", "queries", "floors")
    return plain.mapInArrow(run, "query_block int, query_ids binary, queries binary, floor binary")
