"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

Every text is measured by a few dozen figures, and each figure is cut into
bins. The model is one lookup table per figure and one per chosen pair of
figures. Boosting learns them in turns: for one figure after the other, a
shallow tree over its bins is fitted to what all tables together still get
wrong, and a small part of it is added to the figure's table. Scoring a text
is one addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.llm.quality_rules import measure
from loket.llm.texts import ALPHANUMERIC, Block, blocks, words
from loket.operators.common import settle

# The model is fitted on at most this many labelled rows, picked by a hash of their id.
FITTED_ROWS = 60_000
BINS = 48
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 120
RATE = 0.15
LEAF_WEIGHT = 5.0

_SIGNS = {"exclamations": "!", "bars": "|", "stars": "*#$%&", "commas": ",", "stops": ".?", "digits": "0123456789", "quotes": "'\"",
          "slashes": "/\\:@=", "brackets": "()[]{}<>", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": "abcdefghijklmnopqrstuvwxyz"}
FEATURES = ("words", "word_length", "repeated_words", "repeated_lines", "words_per_line", "distinct_words", "short_words", "long_words",
            "top_heavy", "foreign", *_SIGNS)


def features(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` for every text of a block; all are finite, and an empty text has zeros."""
    counts = measure(block)
    found = words(block, ALPHANUMERIC)
    n, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(block.offsets), 1)
    length = found.end - found.start
    order = np.lexsort((found.key, found.text))
    text, key = found.text[order], found.key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(key)))
    most = np.zeros(len(block), np.int64)
    np.maximum.at(most, text[new], times)
    alnum = np.maximum(np.diff(found.first), 1)
    columns = [
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_repeat_words"] / n, counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        np.log1p(n / np.maximum(counts["n_lines"], 1)), np.bincount(text[new], minlength=len(block)) / alnum,
        np.bincount(found.text[length <= 3], minlength=len(block)) / alnum, np.bincount(found.text[length >= 12], minlength=len(block)) / alnum,
        most / alnum, block.sums(block.data >= 128) / size]
    columns += [block.sums(np.isin(np.arange(256), list(signs.encode()))[block.data]) / size for signs in _SIGNS.values()]
    return np.stack(columns, axis=1).astype(np.float64)


@dataclass
class AdditiveModel:
    """Lookup tables over binned figures, added up and squeezed into 0 to 1."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j])]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], x[:, a]), np.searchsorted(self.coarse[b], x[:, b])]
        return 1 / (1 + np.exp(-total))


def _step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + LEAF_WEIGHT)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over ordered bins, by the best cuts of their gradient and weight sums."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), _step(g.sum(), h.sum()))
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + LEAF_WEIGHT) + (g.sum() - gl) ** 2 / (h.sum() - hl + LEAF_WEIGHT)
    at = int(np.argmax(gain)) + 1
    return np.append(_shallow_tree(g[:at], h[:at], depth - 1), _shallow_tree(g[at:], h[at:], depth - 1))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best cut through both figures of a pair at once."""
    best, out = -1.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = [(g[p].sum(), h[p].sum()) for p in parts]
            gain = sum(s**2 / (w + LEAF_WEIGHT) for s, w in sums)
            if gain > best:
                best, out = gain, np.zeros_like(g)
                for p, (s, w) in zip(parts, sums):
                    out[p] = _step(s, w)
    return best, out


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of figures and their labels, 0 or 1. Without both labels the score is constant."""
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    total = np.full(len(y), model.base)
    for _ in range(ROUNDS):
        for j, at in enumerate(bins):
            p = 1 / (1 + np.exp(-total))
            n = len(model.tables[j])
            step = RATE * _shallow_tree(np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n))
            model.tables[j] += step
            total += step[at]
    rough = [np.searchsorted(e, c) for e, c in zip(coarse, x.T)]

    def sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        p, shape = 1 / (1 + np.exp(-total)), (len(coarse[a]) + 1, len(coarse[b]) + 1)
        at = rough[a] * shape[1] + rough[b]
        return tuple(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p)))

    gains = {(a, b): _quadrants(*sums(a, b))[0] for a in range(len(bins)) for b in range(a)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(ROUNDS // 6):
        for k, (a, b) in enumerate(model.pairs):
            step = RATE * _quadrants(*sums(a, b))[1]
            model.pair_tables[k] += step
            total += step[rough[a], rough[b]]
    return model


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``x``, the figures of every row."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                x = features(block)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows.start : block.rows.stop], rows], names=["doc_id", "x"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, x array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  rows: int = FITTED_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    The model is fitted on the documents that ``labels`` marks with 0 or 1, on at
    most ``rows`` of them. Rows without a label value are left out. A null text
    is scored like an empty one; repeated rows get equal scores.
    """
    figures = settle(measured(docs, doc_id, text))
    marks = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("double").alias("y"))
    known = figures.join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("x", "y").toPandas()
    x = np.stack(known["x"].to_numpy()) if len(known) else np.zeros((0, len(FEATURES)))
    model = docs.sparkSession.sparkContext.broadcast(fit_additive_model(x, known["y"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(x))], names=["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return figures.mapInArrow(run, f"doc_id {kind}, score double")
