"""Packing documents into fixed-length token sequences with a controlled source mixture.

Every source is a queue of documents. The token stream is dealt in mixture windows
(by default as many tokens as 64 sequences): each window takes from every queue its
share of tokens, and what rounding leaves over or short in one window is made up in
the next ones (deficit round-robin). How much a queue has given after any number of
stream tokens has a closed form, so each document finds its own place in the stream from
its position in its queue alone. The work is one tokenizing pass, a small table of
queue lengths per task, and one cutting pass; tokens are never shuffled.

Documents stored in training order keep it: their sources' shares follow weight schedules
from window to window, and each queue holds its documents in stored order.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glissade.llm.source_mixture import Schedule
from glissade.operators.joins import join_small
from glissade.session import scratch_folder

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Letters up to U+024F once lower-cased, and the characters for which the tokenizer's own
# normalising and splitting equal lower() and PRETOKEN; any other text takes the tokenizer's full path.
LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ɏ"
PRETOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")
# Capitals whose lower-case form lies further on, such as that of Ə, are not among them.
NEAR = "".join(c for c in map(chr, range(0xBF, 0x250)) if len(c.lower()) == 1 and c.lower() <= "ɏ")
PLAIN = re.compile(f"[\t-\r\x20-\x7e\xa1-\xac\xae-\xb1\xb4-\xb8\xba\xbb{NEAR}]*").fullmatch
CACHED_WORDS = 300_000


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(rest)) for b in range(256)}


class WordTokens(dict):
    """Token ids of white-space-separated words as little-endian bytes, kept for frequent words.

    Tokens of this tokenizer never span white space, so a text's ids are its words' ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(self.width, "little") for i in ids])

    def __missing__(self, word: str) -> bytes:
        found = []
        for part in PRETOKEN.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                spelled = "".join([self.letters[b] for b in part.encode()])
                ids = self._bytes([t.id for t in self.tokenizer.model.tokenize(spelled)])
                if len(self.parts) < CACHED_WORDS:
                    self.parts[part] = ids
            found.append(ids)
        ids = b"".join(found)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if PLAIN(text) and "<|" not in text:
            return b"".join(map(self.__getitem__, text.split()))
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


class Dealing:
    """How many tokens each queue has given after any number of stream tokens.

    With ``weights`` the queues are served in proportion to them until one is empty; the
    others then share its part. Without, the shares are the queues' own lengths, so all
    queues last to the end. Whole numbers throughout, so shares are exact at any size.
    """

    def __init__(self, lengths: list[int], weights: list[float] | None, window: int):
        self.total, self.window, self.lengths = sum(lengths), window, lengths
        scale = 1_000_000
        self.phases: list[tuple[int, list[int], list[int]]] = []  # stream tokens before it, given before it, given in it
        given, left = [0] * len(lengths), list(lengths)
        shares = list(lengths) if weights is None else [max(0, round(w * scale)) for w in weights]
        while any(left):
            if not any(s for s, n in zip(shares, left) if n):
                shares = list(left)
            num, den = min(((n, s) for s, n in zip(shares, left) if n and s), key=lambda x: x[0] / x[1])
            part = [min(n, s * num // den) for s, n in zip(shares, left)]
            self.phases.append((sum(given), list(given), part))
            given = [g + p for g, p in zip(given, part)]
            left = [n - p for n, p in zip(left, part)]
        self.starts = [p[0] for p in self.phases]
        self.windows = -(-self.total // window)
        self.known: dict[int, list[int]] = {}

    def at_window(self, k: int) -> list[int]:
        """Tokens that each queue has given before window ``k``."""
        if k not in self.known:
            if len(self.known) > 4096:
                self.known.clear()
            self.known[k] = self._at_window(k)
        return self.known[k]

    def _at_window(self, k: int) -> list[int]:
        n = min(k * self.window, self.total)
        if not self.phases:
            return [0] * len(self.lengths)
        begin, given, part = self.phases[max(0, bisect_right(self.starts, n) - 1)]
        n, rest, out = n - begin, sum(part), []
        for g, p in zip(given, part):
            take = n * p // rest if rest else 0
            out.append(g + take)
            n, rest = n - take, rest - p
        return out

    def runs(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """(stream position, length) of the queue's tokens from ``begin`` to ``end``, cut where a window ends."""
        k = bisect_right(range(self.windows + 1), begin, key=lambda k: self.at_window(k)[queue]) - 1
        while begin < end:
            here, after = self.at_window(k), self.at_window(k + 1)
            n = min(end, after[queue]) - begin
            if n > 0:
                yield sum(here) + sum(after[:queue]) - sum(here[:queue]) + begin - here[queue], n
                begin += n
            k += 1


class Demand:
    """A schedule's share of its whole weight at any time from 0 to ``END``, in whole numbers that never fall."""

    END = 1 << 40

    def __init__(self, schedule: Schedule):
        points = [(round(t * self.END), max(0, round(w * 1_000_000))) for t, w in schedule]
        self.lines, self.whole = [], 0
        for (t0, w0), (t1, w1) in zip(points, points[1:]):
            if t1 > t0:
                self.lines.append((t0, t1 - t0, w0, w1, self.whole))
                self.whole += (w0 + w1) * (t1 - t0)
        self.starts = [line[0] for line in self.lines]

    def until(self, time: int) -> tuple[int, int]:
        """(part, whole) of the weight up to ``time``. A schedule without weight is due at the end."""
        if time >= self.END or not self.whole:
            return int(time >= self.END), 1
        begin, span, w0, w1, done = self.lines[max(0, bisect_right(self.starts, time) - 1)]
        at = min(max(time - begin, 0), span)
        return done + at * (2 * w0 * span + (w1 - w0) * at) // span, self.whole


class ScheduledDealing(Dealing):
    """Dealing in shares that follow weight schedules over the stream.

    ``queues`` holds the tokens of each queue by schedule. A window ends at the time by which all schedules
    together ask for its last token; times are interpolated between ``KNOTS`` known ones, so windows
    may be slightly longer or shorter than ``window``.
    """

    KNOTS = 1024

    def __init__(self, queues: Sequence[Mapping[tuple, int]], window: int):
        self.queues, self.window, self.known = queues, window, {}
        self.lengths = [sum(q.values()) for q in queues]
        self.total = sum(self.lengths)
        self.windows = -(-self.total // window)
        self.demands = {s: Demand(s) for q in queues for s in q}
        self.step = Demand.END // self.KNOTS
        self.reached = [sum(self.at_time(i * self.step)) for i in range(self.KNOTS + 1)]

    def at_time(self, time: int) -> list[int]:
        """Tokens that each queue has given by ``time``."""
        due = {s: d.until(time) for s, d in self.demands.items()}
        return [sum(n * due[s][0] // due[s][1] for s, n in q.items()) for q in self.queues]

    def _at_window(self, k: int) -> list[int]:
        n = k * self.window
        if n >= self.total:
            return self.lengths
        i = bisect_right(self.reached, n) - 1
        return self.at_time(i * self.step + (n - self.reached[i]) * self.step // (self.reached[i + 1] - self.reached[i]))


class Sequences:
    """Sequence number and offset of a stream position.

    All sequences are full; the last, incomplete one is cut into sequences whose lengths
    are powers of two, which need no padding.
    """

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length
        self.tail, at = [self.full * length], total % length
        while at:
            self.tail.append(self.tail[-1] + (1 << at.bit_length() - 1))
            at -= 1 << at.bit_length() - 1

    def cut(self, position: int, n: int) -> Iterator[tuple[int, int, int]]:
        """(sequence_id, offset, length) of the pieces of a run."""
        while n:
            if position < self.tail[0]:
                seq, offset = divmod(position, self.length)
                size = min(n, self.length - offset)
            else:
                i = bisect_right(self.tail, position) - 1
                seq, offset = self.full + i, position - self.tail[i]
                size = min(n, self.tail[i + 1] - position)
            yield seq, offset, size
            position, n = position + size, n - size


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, stretch: int | None = None) -> DataFrame:
    """Each document's ids (with ``end_id`` after them) and its place in its source's queue.

    Columns: doc_id, source, file, first, before (tokens of that source earlier in the same stretch), tokens, ids.
    A stretch is named by ``file`` and ``first``. It is all that a task reads; or, if ``stretch`` is given, at
    most about so many tokens of successive rows of a Parquet file, so that stretches sort in stored order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = word_tokens(tokenizer), {}
        end = end_id.to_bytes(known.width, "little")
        now, first, last, held = None, 0, 0, 0
        for batch in batches:
            ids = [known.encode(t or "") + end for t in batch["text"].to_pylist()]
            tokens, starts, firsts = [len(b) // known.width for b in ids], [], []
            for source, n, file, row in zip(batch["source"].to_pylist(), tokens, batch["file"].to_pylist(), batch["row"].to_pylist()):
                if file != now or not last <= row <= last + 1 or stretch and held >= stretch:
                    now, first, held, before = file, row, 0, {}
                last, held = row, held + n
                starts.append(before.get(source, 0))
                before[source] = starts[-1] + n
                firsts.append(first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["file"], pa.array(firsts, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "file", "first", "before", "tokens", "ids"],
            )

    if stretch:
        # Writers number their files; numbers of over five digits are longer, so names alone do not sort.
        name = F.col("_metadata.file_name")
        file, row = F.concat(F.lpad(F.regexp_extract(name, r"^part-(\d+)", 1), 10, "0"), name), F.col("_metadata.row_index")
    else:
        file, row = F.lit(""), F.spark_partition_id().cast("long")
    plain = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"), file.alias("file"), row.alias("row")
    )
    return plain.mapInArrow(run, "doc_id long, source string, file string, first long, before long, tokens long, ids binary")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    window_sequences: int = 64,
    weights: Mapping[str | None, float] | None = None,
    end_id: int = 1,
    max_queues: int = 1000,
    schedules: Callable[[list[str | None]], list[Schedule]] | None = None,
) -> DataFrame:
    """Pack the documents of a table (doc_id, text, source) into sequences of ``length`` tokens.

    Returns one row per piece of a document: doc_id, start (ids of the document before the
    piece), length, doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian
    unsigned 32-bit). Each id is in exactly one piece and sequences have no gaps.
    ``weights`` are token shares per source (a source without one waits for the others);
    by default every mixture window has the sources' overall shares.

    ``schedules`` instead lets the shares change over the stream: it gives the sources' weight schedules,
    as for ``source_mixture.plan_mixture``. ``docs`` must then be read straight from Parquet files that were
    written in training order, which each source keeps.

    A NULL or empty text is its end id alone; a NULL doc_id or source is kept, NULL being a source
    of its own; repeated rows are packed each; an empty table gives no rows. Other columns are
    ignored. The ``max_queues`` longest sources have their own queues; all others share one.
    """
    if weights is not None and schedules is not None:
        raise ValueError("give weights or schedules, not both")
    spark, window = docs.sparkSession, length * window_sequences
    folder = scratch_folder(spark, "tokens")
    tokenize(docs, tokenizer, end_id, window if schedules else None).write.option("compression", "zstd").parquet(folder)
    coded = spark.read.parquet(folder)

    stretches = coded.groupBy("source", "file", "first").agg(F.sum("tokens").alias("tokens"))
    by_source = stretches.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc("tokens"), F.asc_nulls_last("source"))
    longest = (by_source if schedules else by_source.limit(max_queues + 1)).collect()
    names = [r["source"] for r in longest[:max_queues]]
    shared = len(longest) > max_queues
    total = stretches.agg(F.sum("tokens")).first()[0] or 0
    lengths = [r["tokens"] for r in longest[:max_queues]]
    if shared:
        lengths.append(total - sum(lengths))
    if schedules:
        sources = sorted((r["source"] for r in longest), key=lambda n: (n is None, n or ""))
        planned = {n: tuple(map(tuple, s)) for n, s in zip(sources, schedules(sources))}
        by_schedule: list[dict[tuple, int]] = [{} for _ in lengths]
        for i, r in enumerate(longest):
            queue, schedule = by_schedule[min(i, max_queues)], planned[r["source"]]
            queue[schedule] = queue.get(schedule, 0) + r["tokens"]
        dealing = ScheduledDealing(by_schedule, window)
    else:
        given = None if weights is None else [weights.get(n, 0.0) for n in names] + [0.0] * shared
        dealing = Dealing(lengths, given, window)
    sequences = Sequences(total, length)

    # Where each stretch's part of each queue begins: a table of (stretches x sources) rows.
    queues = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "source string, queue int")
    parts = stretches.join(F.broadcast(queues), stretches["source"].eqNullSafe(queues["source"]), "left").select(
        stretches["source"].alias("part_source"), F.col("file").alias("part_file"), F.col("first").alias("part_first"), "tokens",
        F.coalesce("queue", F.lit(len(names))).alias("queue"),
    )
    in_queue = Window.partitionBy("queue").orderBy("part_file", "part_first", "part_source").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.select(
        "part_source", "part_file", "part_first", "queue", (F.sum("tokens").over(in_queue) - F.col("tokens")).alias("part_start")
    )
    placed = join_small(
        coded, parts,
        coded["source"].eqNullSafe(parts["part_source"]) & (coded["file"] == parts["part_file"]) & (coded["first"] == parts["part_first"]),
    ).select("doc_id", "queue", (F.col("part_start") + F.col("before")).alias("at"), "ids")
    width = word_tokens(tokenizer).width

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            places = zip(batch["queue"].to_pylist(), batch["at"].to_pylist(), batch["ids"])
            for i, (queue, at, ids) in enumerate(places):
                ids = np.frombuffer(ids.as_buffer(), f"<u{width}").astype("<u4")
                start = 0
                for position, n in dealing.runs(queue, at, at + len(ids)):
                    for sequence, offset, size in sequences.cut(position, n):
                        rows.append((i, start, size, len(ids), sequence, offset, ids[start : start + size].tobytes()))
                        start += size
                held += len(ids)
                if held > 2_000_000:
                    yield pieces(batch["doc_id"], rows)
                    rows, held = [], 0
            if rows:
                yield pieces(batch["doc_id"], rows)

    def pieces(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        at, *numbers, ids = zip(*rows)
        columns = [doc_ids.take(pa.array(at)), *[pa.array(x, pa.int64()) for x in numbers], pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, PIECES_SCHEMA)
