"""The words of many texts at once, as numbers: array work that the corpus counts share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text that is turned into words at a time; a longer text stands alone
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts in order: word i is ``vocabulary[code[i]]``."""

    vocabulary: pa.Array
    code: np.ndarray
    text: np.ndarray  # place of the text that holds the word
    piece: np.ndarray  # rises wherever a text or a breaking character lies between two words


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of all byte values, true within the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows into parts with at most ``size`` bytes of text each, or a single row."""
    lengths = batch[column].cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(np.asarray(pa.compute.binary_length(lengths)), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def encode_words(texts: pa.Array, between: np.ndarray, breaking: np.ndarray | None = None) -> Words:
    """Split texts (NULL: none) into words, runs of bytes outside ``between``, with A to Z in lower case.

    ``between`` and ``breaking``, a part of it, hold ASCII characters only, so no word ends inside a character.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(texts) else np.empty(0, np.uint8)
    firsts = ends[:-1] - ends[0] if len(texts) else np.empty(0, np.int64)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = firsts[firsts < len(data)]
    begins[opening] = inside[opening]
    starts = np.flatnonzero(begins)
    letters = LOWERED[data[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    text = np.searchsorted(firsts, starts, "right") - 1
    breaks = np.cumsum(breaking[data])[starts] if breaking is not None else 0
    return Words(words.dictionary.cast(pa.large_string()), np.asarray(words.indices, dtype=np.int64), text, text + breaks)


def unique_sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order and, for each, the sum of every array of values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[firsts], *(np.add.reduceat(v[order], firsts) if len(keys) else v for v in values)
