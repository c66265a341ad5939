"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its features are counts over its own characters and words and those of the lines
around it, and neighbouring lines tend to share a label. Forward-backward gives each line's
probability of being bad. Their mean, weighted by line length, is turned into a document's
probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte classes: other (letters beyond ASCII included), lower case, upper case, digit, space, punctuation, symbol.
CLASSES = np.zeros(256, np.uint8)
for number, members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1
):
    CLASSES[list(members)] = number
OWN = 13  # features of a line itself
PADDED_LINES = 1 << 16  # most lines, padding included, that texts are scored with at once; a longer text is scored alone
SCORED = "doc_id long, score double, bad_share double, n_lines long"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of a text's lines that hold any word; features include both neighbours'."""
    rows, packed, lengths, seen = [], [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        raw = np.frombuffer(line.encode(), np.uint8)
        share = np.bincount(CLASSES[raw], minlength=7) / len(raw)
        n = len(words)
        letters = share[0] + share[1] + share[2]
        rows.append((
            1.0, min(len(line), 2000) ** 0.5 / 20, share[2] / max(letters, 0.01), share[3], share[4], share[5], 4 * share[6], letters,
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(len(line) / n, 40) / 10, float(line in seen), float(n < 4),
        ))
        seen.add(line)
        lengths.append(len(line))
        if len(rows) == 10_000:
            packed.append(np.array(rows, np.float32))
            rows = []
    own = np.vstack([*packed, np.array(rows, np.float32).reshape(-1, OWN)])
    edge = np.zeros((1, OWN), np.float32)
    around = np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]]) if len(own) else np.zeros((0, 3 * OWN), np.float32)
    return around, np.array(lengths, np.float64)


def forward_backward(scores: np.ndarray, inside: np.ndarray, change: np.ndarray, count: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and (if ``count``) the expected number of each pair of neighbouring labels.

    ``scores`` (texts x lines) are the lines' log odds of being bad, ``inside`` marks real lines, ``change`` is the
    2 x 2 table of log weights for a label and its successor. Texts are padded at their end.
    """
    texts, lines = scores.shape
    own = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    own[~inside] = 1.0
    step = np.exp(np.clip(change, -10, 10))
    ahead = np.empty((lines, texts, 2))
    back = np.ones((lines, texts, 2))
    for t in range(lines):
        a = own[:, t] if t == 0 else (ahead[t - 1] @ step) * own[:, t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    for t in range(lines - 2, -1, -1):
        b = (back[t + 1] * own[:, t + 1]) @ step.T
        back[t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    bad = (both[:, :, 1] / both.sum(axis=2)).T
    pairs = np.zeros((2, 2))
    if count and lines > 1:
        joint = ahead[:-1, :, :, None] * step * (own.transpose(1, 0, 2)[1:] * back[1:])[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        pairs = (joint * inside.T[1:, :, None, None]).sum(axis=(0, 1))
    return bad, pairs


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences as one array, padded at their end, and which entries are real."""
    longest = max(map(len, sequences))
    out = np.zeros((len(sequences), longest, *sequences[0].shape[1:]), sequences[0].dtype)
    inside = np.zeros((len(sequences), longest), bool)
    for i, x in enumerate(sequences):
        out[i, : len(x)], inside[i, : len(x)] = x, True
    return out, inside


@dataclass
class LineModel:
    """Feature weights and label-change weights of the field, and the line from bad share to document quality."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = -8.0
    middle: float = 0.5

    def bad_lines(self, features: list[np.ndarray]) -> list[np.ndarray]:
        """Each line's probability of being bad, for texts of any lengths."""
        out: list[np.ndarray] = [np.zeros(0)] * len(features)
        order = sorted((i for i, x in enumerate(features) if len(x)), key=lambda i: len(features[i]))
        while order:
            # Texts of like length go together; the last one is the longest.
            size = max(1, min(256, PADDED_LINES // len(features[order[-1]])))
            part, order = order[-size:], order[:-size]
            scores, inside = padded([features[i] @ self.weights for i in part])
            bad, _ = forward_backward(scores, inside, self.change, count=False)
            for row, i in zip(bad, part):
                out[i] = row[: len(features[i])]
        return out

    def quality(self, bad_share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * (bad_share - self.middle), -50, 50)))


def _ascend(parameters: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for each parameter (Adam)."""
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, steps + 1):
        g = gradient(parameters)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        parameters = parameters + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return parameters


def train_line_model(texts: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 3, steps: int = 100, stretch: int = 40) -> LineModel:
    """Fit the field to (features, lengths, good) of labelled texts.

    Only documents have labels. All lines of a good one are good; those of a bad one start as bad, and
    after each round only its worst line and those that the field itself calls bad stay so. Long texts are learned from
    in stretches of ``stretch`` lines.
    """
    texts = [t for t in texts if len(t[0])]
    model = LineModel(np.zeros(3 * OWN), np.zeros((2, 2)))
    goods = np.array([g for _, _, g in texts])
    if not len(texts) or goods.min() == goods.max():
        return LineModel(model.weights, model.change, 0.0 if not len(texts) else (9.0 if goods[0] else -9.0), -1.0)
    labels = [np.full(len(x), 1.0 - g) for x, _, g in texts]
    cuts = [(i, a) for i, (x, _, _) in enumerate(texts) for a in range(0, len(x), stretch)]
    x, inside = padded([texts[i][0][a : a + stretch] for i, a in cuts])
    # Good and bad documents weigh the same in total.
    weight = np.array([0.5 / np.mean(goods == texts[i][2]) for i, _ in cuts])
    for turn in range(rounds):
        y, _ = padded([labels[i][a : a + stretch] for i, a in cuts])
        pairs = np.zeros((2, 2))
        both = inside[:, 1:]
        for a in (0, 1):
            for b in (0, 1):
                pairs[a, b] = ((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum()

        def gradient(p: np.ndarray) -> np.ndarray:
            w, change = p[: 3 * OWN], p[3 * OWN :].reshape(2, 2)
            bad, expected = forward_backward(x @ w.astype(np.float32), inside, change)
            error = np.where(inside, y - bad, 0.0) * weight[:, None]
            lines = inside.sum()
            return np.concatenate([np.tensordot(error.astype(np.float32), x, 2) / lines - 1e-4 * w, ((pairs - expected) / lines - 1e-3 * change).ravel()])

        fitted = _ascend(np.concatenate([model.weights, model.change.ravel()]), gradient, steps, 0.15)
        model = LineModel(fitted[: 3 * OWN], fitted[3 * OWN :].reshape(2, 2))
        found = model.bad_lines([t[0] for t in texts])
        labels = [np.zeros(len(b)) if g else ((b > 0.5) | (b == b.max())).astype(float) for b, (_, _, g) in zip(found, texts)]
    share = np.array([np.average(b, weights=n) for b, (_, n, _) in zip(found, texts)])

    def slope_gradient(p: np.ndarray) -> np.ndarray:
        error = goods - 1 / (1 + np.exp(-np.clip(p[0] * share + p[1], -50, 50)))
        return np.array([(error * share).mean() - 1e-4 * p[0], error.mean()])

    a, b = _ascend(np.array([-8.0, 4.0]), slope_gradient, 400, 0.1)
    a = min(a, -1e-3)
    model.slope, model.middle = float(a), float(-b / a)
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame, most: int = 1000) -> LineModel:
    """Learn from documents that ``labels`` (doc_id, quality) covers: at most ``most`` good and ``most`` bad ones.

    The sample is the same in every run: the labelled documents whose ids hash lowest.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("known_id")).agg(
        F.max("quality").cast("int").alias("good")
    )
    pick = lambda good: known.where(F.col("good") == good).orderBy(F.xxhash64("known_id"), "known_id").limit(most)
    chosen = pick(1).union(pick(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py() or "") for t in batch["text"]]
            x, n = ([f[i].tobytes() for f in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(x, pa.binary()), pa.array(n, pa.binary())], ["good", "x", "n"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id")).select("good", "text")
    rows = sorted(sample.mapInArrow(run, "good int, x binary, n binary").collect(), key=lambda r: (r["good"], r["x"]))
    return train_line_model([(np.frombuffer(r["x"], np.float32).reshape(-1, 3 * OWN), np.frombuffer(r["n"]), r["good"]) for r in rows])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score, bad_share, n_lines) of every document of a table (doc_id, text).

    ``score`` is the probability that the document is good. Texts without words (NULL, empty, blank) have no line,
    no bad share and the score of a text without bad lines; a NULL doc_id is kept; repeated rows score
    alike. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py() or "") for t in batch["text"]]
            bad = model.bad_lines([x for x, _ in found])
            share = np.array([np.average(b, weights=n) if len(b) else 0.0 for b, (_, n) in zip(bad, found)], float)
            columns = [batch["doc_id"], pa.array(model.quality(share)), pa.array(share), pa.array([len(b) for b in bad], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "bad_share", "n_lines"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCORED)
