"""How far the sources of each language differ in their words.

The counts of all kept terms in all sources of a language form a matrix that is mostly zero. Two sources compare by
the chi-square distance of their term shares. Terms that a source lacks all have one share, so whatever is zero is
priced from a few numbers per source. Only terms that both sources have are visited, by walking a quadtree over the
matrix for pairs of its quadrants: a pair goes on only while both quadrants hold counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glissade.llm.word_codes import byte_set, encode_words, text_slices, unique_sums
from glissade.operators.joins import join_small
from glissade.session import scratch_folder

NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SCALE = 1_000_000_000
PAIRS_AT_ONCE = 1 << 18  # pairs of quadrants that a task holds per step of its walk


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term in every source, and the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = encode_words(rows["text"], NOT_LETTERS)
                size = max(len(words.vocabulary), 1)
                in_text, n = unique_sums(words.text * size + words.code, np.ones(len(words.code), np.int64))
                lang, source = (rows[c].dictionary_encode().indices.to_numpy() for c in ("lang", "source"))
                _, firsts, group = np.unique(lang.astype(np.int64) * rows.num_rows + source, return_index=True, return_inverse=True)
                cells, n, docs = unique_sums(group[in_text // size] * size + in_text % size, n, np.ones(len(n), np.int64))
                place = pa.array(firsts[cells // size])
                yield pa.RecordBatch.from_arrays(
                    [rows["lang"].take(place), rows["source"].take(place), words.vocabulary.take(pa.array(cells % size)).cast(pa.string()),
                     pa.array(n), pa.array(docs)],
                    ["lang", "source", "term", "n", "docs"],
                )

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact beyond 64 bits; NULL where there are no terms."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(terms > 0, 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")))


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def walk_pairs(row: np.ndarray, column: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of a sparse matrix's cells that share a column, row of i before row of j, in bounded portions.

    The cells, given by distinct (row, column), are the leaves of a quadtree; quadrants without cells are not in it.
    """
    depth = int(max(row.max(), column.max())).bit_length()
    levels = []  # from the root: first child of each quadrant, by half of the columns and half of the rows
    width = lambda level: (int(row.max()) >> level) + 1
    order = np.lexsort((row, column))
    below = column[order] * width(0) + row[order]
    for level in range(1, depth + 1):
        r, c = below % width(level - 1), below // width(level - 1)
        nodes, parent = np.unique((c >> 1) * width(level) + (r >> 1), return_inverse=True)
        child = np.full((len(nodes), 2, 2), -1, np.int64)
        child[parent, c & 1, r & 1] = np.arange(len(below))
        levels.append((child, r))
        below = nodes
    waiting = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE and level:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
        elif level:
            child, rows = levels[level - 1]
            found = [(child[a, c, r], child[b, c, s]) for c in (0, 1) for r in (0, 1) for s in (0, 1)]
            a, b = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
            keep = (a >= 0) & (b >= 0)
            a, b = a[keep], b[keep]
            ahead = rows[a] < rows[b] if level == 1 else rows[a] <= rows[b]
            waiting.append((level - 1, a[ahead], b[ahead]))
        elif len(a) and depth:
            yield order[a], order[b]


def shared_terms(cells: pa.Table) -> pa.Table:
    """(lang, source, item, value): what terms that both sources have add to their distance, beside their price as zeros."""
    names = pc.unique(cells["source"])
    row = np.asarray(pc.index_in(cells["source"], names), dtype=np.int64)
    column = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    p, zero = np.asarray(cells["p"]), np.asarray(cells["zero_p"])
    apart = lambda x, y: (x - y) ** 2 // y
    keys, value = np.empty(0, np.int64), np.empty(0, np.int64)
    for i, j in walk_pairs(row, column):
        for a, b in ((i, j), (j, i)):
            more = apart(p[a], p[b]) - apart(p[a], zero[b]) - apart(zero[a], p[b]) + apart(zero[a], zero[b])
            found, more = unique_sums(row[a] * len(names) + row[b], more)
            keys, value = unique_sums(np.append(keys, found), np.append(value, more))
    lang = pa.array([cells["lang"][0].as_py()] * len(keys), pa.string())
    sources = [names.take(pa.array(k)).cast(pa.string()) for k in (keys // len(names), keys % len(names))]
    return pa.table([lang, *sources, pa.array(value)], ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_cells: int = 250_000) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of each language of a table (lang, source, text).

    Part ``pair`` has a source's distance to every other source of its language, summed over the language's terms, those
    in at least ``min_docs`` of its documents. Part ``term`` has the ``top_terms`` terms that a source uses more than its language
    and that set it apart most. Ranks go by falling value, then by item. NULL text, lang and source count as empty. A
    source without terms is compared like any other, and a language without kept terms has distances of 0. Repeated rows
    are documents of their own; other columns are ignored; a text is read whole, and a task holds one at least.
    About ``block_cells`` counts of a language's terms are compared at a time.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    everywhere = Window.partitionBy("lang", "term")
    counted = term_counts(docs).select(
        "lang", "source", "term", "n", F.sum("docs").over(everywhere).alias("lang_docs"), F.sum("n").over(everywhere).alias("lang_n"),
        (F.min("source").over(everywhere) == F.col("source")).alias("first"),
    )
    counted.where(F.col("lang_docs") >= min_docs).drop("lang_docs").write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    in_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = cells.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
    groups = groups.na.fill(0, ["total", "lang_total", "terms"])
    groups = groups.withColumn("zero_p", share(F.lit(0), F.col("total"), F.col("terms")))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    priced = join_small(cells, groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = priced.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    # A language's terms are dealt to blocks by hash; a block has them for all sources.
    sizes = cells.groupBy("lang").agg(F.ceil(F.count("*") / block_cells).alias("blocks"))
    dealt = join_small(priced.select("lang", "source", "term", "p", "zero_p"), sizes, "lang")
    blocks = dealt.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).groupBy("lang", "block")
    both = blocks.applyInArrow(shared_terms, "lang string, source string, item string, value long")

    # All terms priced as absent from both sources, then what those add that one source has. Few counts differ within a source.
    other = groups.select("lang", F.col("source").alias("item"), F.col("zero_p").alias("item_p"))
    apart = F.col("source") != F.col("item")
    absent = join_small(groups, other, "lang").where(apart).select(
        "lang", "source", "item", F.coalesce(F.col("terms") * distance(F.col("zero_p"), F.col("item_p")), F.lit(0)).alias("value")
    )
    alike = priced.groupBy("lang", "source", "p", "zero_p").agg(F.count("*").alias("times"))
    single = join_small(alike, other, "lang").where(apart).select("lang", F.explode(F.array(
        F.struct("source", "item", (F.col("times") * (distance(F.col("p"), F.col("item_p")) - distance(F.col("zero_p"), F.col("item_p")))).alias("value")),
        F.struct(
            F.col("item").alias("source"), F.col("source").alias("item"),
            (F.col("times") * (distance(F.col("item_p"), F.col("p")) - distance(F.col("item_p"), F.col("zero_p")))).alias("value"),
        ),
    )).alias("pair")).select("lang", "pair.*")
    summed = absent.unionByName(single).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
