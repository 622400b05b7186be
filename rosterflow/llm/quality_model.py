"""A quality score from document statistics, by gradient-boosted trees over histograms.

Statistics are sorted into at most 64 bins once. Each tree then splits on the
bin that best explains what the trees before it got wrong, found in sums by
bin. Trees are stored as flat arrays, so that scoring a batch is a few array
look-ups per level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import SPACED_WORDS, SpanHasher, byte_set, find_words, gather, shipped, text_chunks, typed

#: At most so many labelled documents are learned from.
SAMPLE = 20_000
BINS, TREES, DEPTH, RATE, PENALTY = 64, 80, 4, 0.15, 1.0

KINDS = {
    "upper": byte_set((65, 90)), "lower": byte_set((97, 122)), "digits": byte_set((48, 57)),
    "ends": byte_set((0x2E, 0x2E), (0x3F, 0x3F)), "shouts": byte_set((0x21, 0x21)), "bars": byte_set((0x7C, 0x7C)),
    "symbols": byte_set((0x23, 0x26), (0x2A, 0x2A), (0x3C, 0x3E), (0x40, 0x40)), "lines": byte_set((10, 10)),
    "quotes": byte_set((0x22, 0x22), (0x27, 0x29), (0x5B, 0x5D), (0x7B, 0x7B), (0x7D, 0x7D)), "other": byte_set((128, 255)),
}


def distinct_share(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct values over all values, by document; 1 where there are none."""
    n = np.diff(offsets)
    doc = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    kinds = np.unique((doc << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
    return np.where(n > 0, np.bincount(kinds.astype(np.int64), minlength=len(n)) / np.maximum(n, 1), 1.0)


def statistics(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """Sizes, shares of kinds of characters, and how much repeats, as a row of numbers per document."""
    starts, ends, words = find_words(data, offsets, SPACED_WORDS)
    size, n = np.diff(offsets), np.diff(words)
    columns = [np.log1p(size), np.log1p(n), size / np.maximum(n, 1)]
    for table in KINDS.values():
        columns.append(np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets]) / np.maximum(size, 1))
    hashes = hasher.spans(hasher.sums(data), starts, ends)
    columns.append(distinct_share(hashes, words))
    # Runs of four words that end inside their document.
    runs = np.maximum(n - 3, 0)
    fours = gather(hasher.every(hasher.sums(hashes), 4), words[:-1], runs)
    columns.append(distinct_share(fours, np.concatenate(([0], np.cumsum(runs)))))
    return np.stack(columns, axis=1)


class BoostedTrees:
    """``feature``, ``cut`` and ``value`` hold every tree by node; the children of node i are 2i + 1 and 2i + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        inner, nodes = 2 ** DEPTH - 1, 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.cut = np.full((TREES, inner), np.inf)
        self.value = np.zeros((TREES, nodes))
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                first, width = 2 ** level - 1, 2 ** level
                best = np.full(width, 1e-6)
                split = np.full(width, -1)
                place = (node - first) * BINS
                for f, edge in enumerate(edges):
                    cell = place + binned[:, f]
                    g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, bend))
                    left, right = g ** 2 / (h + PENALTY), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PENALTY)
                    gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + PENALTY))[:, :len(edge)]
                    if not len(edge):
                        continue
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better], split[better] = gain[better, at[better]], at[better]
                    self.feature[t, first + better], self.cut[t, first + better] = f, edge[at[better]]
                bins = np.where(split < 0, BINS, split)
                node = 2 * node + 1 + (binned[np.arange(len(y)), self.feature[t, node]] > bins[node - first])
            g, h = (np.bincount(node, v, nodes) for v in (slope, bend))
            self.value[t] = RATE * g / (h + PENALTY)
            score += self.value[t, node]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        score, row = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
            score += value[node]
        return 1 / (1 + np.exp(-score))


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """These columns of each document and ``statistics``, an array of numbers."""
    def run(batches):
        hasher = SpanHasher()
        for rows, data, offsets in text_chunks(batches):
            x = statistics(data, offsets, hasher)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), lists], [*keep, "statistics"])

    return (docs.select(*keep, F.col("text").cast("string").alias("text"))
            .mapInArrow(run, typed(docs, *keep) + ", statistics array<double>"))


def learn_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = SAMPLE) -> BoostedTrees | None:
    """Fit on at most ``sample`` labelled documents, those with the smallest hash of ``doc_id``."""
    chosen = (labels.where(may_learn).select("doc_id", F.col("quality").cast("double").alias("quality")).dropna()
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (document_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "quality")
            .orderBy("doc_id", "statistics").select("statistics", "quality").collect())
    return BoostedTrees(np.array([r.statistics for r in rows]), np.array([r.quality for r in rows])) if rows else None


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a whole text is of quality 1.

    Learns from ``labels`` (``doc_id``, ``quality``) where ``may_learn``, a
    condition on ``doc_id``, holds. Of several labels of one document the
    highest counts. NULL and empty texts are scored by their size; without
    labels every score is 0.5.
    """
    fitted = shipped(docs.sparkSession, learn_quality(docs, labels, may_learn, sample))

    def run(batches):
        model, hasher = fitted(), SpanHasher()
        for rows, data, offsets in text_chunks(batches):
            score = model(statistics(data, offsets, hasher)) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, typed(docs, "doc_id") + ", score double"))
