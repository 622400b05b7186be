"""The language of a text, by a string kernel against a few landmark texts.

Two texts are alike as far as they share strings of one to three characters,
however often each occurs. Every text is compared with landmark texts of each
language only; those similarities, made orthogonal by the Nyström method, are
the features of one ridge regression per language against all others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.texts import byte_set, shipped, text_bytes, text_chunks, typed

#: Of each language at most so many texts are learned from.
SAMPLE = 400
LANDMARKS = 32
RIDGE = 0.1
UNKNOWN = "und"

#: Bytes fall into 64 classes: small letters, everything else in ASCII, and groups of non-ASCII bytes.
CLASSES = np.zeros(256, np.int32)
CLASSES[97:123] = CLASSES[65:91] = np.arange(1, 27)
CLASSES[128:] = 27 + np.arange(128) % 37
STRINGS = 64 + 64 ** 2 + 64 ** 3
ASCII_LETTERS = byte_set((65, 90), (97, 122))


def present(data: np.ndarray, offsets: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """Which strings stand in each text: a truth table of texts by columns.

    ``column`` gives each possible string its column; those that don't count have the last.
    """
    out = np.zeros((len(offsets) - 1, width), bool)
    codes = CLASSES[data]
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) * width, np.diff(offsets))
    flat, code, first = out.reshape(-1), codes, 0
    for size in (1, 2, 3):
        if size > 1:
            code = code[:-1] * 64 + codes[size - 1:]
            first += 64 ** (size - 1)
        at = row[:len(code)]
        inside = at == row[size - 1:]
        flat[(at + column[first + code])[inside]] = True
    out[:, -1] = False
    return out


def strings_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The strings that stand in a single text, by number."""
    return np.flatnonzero(present(data, offsets, np.arange(STRINGS), STRINGS + 1)[0, :-1]).astype(np.int32)


@dataclass
class LanguageModel:
    """Landmark texts as strings by column, and what their similarities say for each language."""

    languages: list[str]
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def similarities(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Shared strings over the geometric mean of both texts' strings; ``landmarks`` are scaled already."""
        texts = texts.astype(np.float32)
        return texts @ landmarks / np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        return cls.of_strings([strings_of(*text_bytes(pa.array([t]))) for t in texts], languages)

    @classmethod
    def of_strings(cls, texts: list[np.ndarray], languages: list[str]) -> LanguageModel:
        """Learn from the strings that each text holds."""
        names = sorted(set(languages))
        label = np.searchsorted(names, languages)
        chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS] for k in range(len(names))])
        known = np.unique(np.concatenate([texts[i] for i in chosen]))
        column = np.full(STRINGS, len(known), np.int32)
        column[known] = np.arange(len(known))
        seen = np.zeros((len(texts), len(known) + 1), bool)
        for row, strings in zip(seen, texts):
            row[column[strings]] = True
        seen[:, -1] = False
        marks = seen[chosen].astype(np.float32)
        marks = (marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T
        value, vector = np.linalg.eigh(cls.similarities(seen[chosen], marks).astype(np.float64))
        good = value > 1e-6 * value.max()
        root = vector[:, good] / np.sqrt(value[good])
        features = cls.similarities(seen, marks) @ root
        centre = features.mean(axis=0)
        target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
        shifted = features - centre
        fitted = np.linalg.solve(shifted.T @ shifted + RIDGE * np.eye(len(root.T)), shifted.T @ (target - target.mean(axis=0)))
        return cls(names, column, marks, (root @ fitted).astype(np.float32), target.mean(axis=0) - centre @ fitted)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each text by number, and a score from 0 to 1."""
        seen = present(data, offsets, self.column, len(self.landmarks) + 1)
        says = self.similarities(seen[:, :-1], self.landmarks[:]) @ self.weights + self.bias
        best = says.argmax(axis=1)
        return best, np.clip((says[np.arange(len(best)), best] + 1) / 2, 0, 1)


def learn_languages(docs: DataFrame, may_learn: Column, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most ``sample`` labelled texts of each language, those with the smallest hash of ``doc_id``.

    Of each text only the strings that it holds are gathered, which are few
    however long it is.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
           .select("doc_id").distinct())

    def read(batches):
        for rows, data, offsets in text_chunks(batches):
            strings = [strings_of(data[a:b], np.array([0, b - a])) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("lang"), pa.array(strings, pa.list_(pa.int32()))],
                                             ["doc_id", "lang", "strings"])

    rows = (labelled.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(ids), "doc_id").mapInArrow(read, typed(docs, "doc_id") + ", lang string, strings array<int>")
            .orderBy("doc_id", "strings").collect())
    return LanguageModel.of_strings([np.array(r.strings, np.int32) for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, may_learn: Column, sample: int = SAMPLE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Learns from ``text`` and ``lang`` of the rows where ``may_learn`` holds, and
    judges by the text alone. A text that is NULL or has no letter gets ``und``
    and score 0, as all do if there is nothing to learn from.
    """
    fitted = shipped(docs.sparkSession, learn_languages(docs, may_learn, sample))

    def run(batches):
        model = fitted()
        names = np.array([*(model.languages if model else []), UNKNOWN], object)
        for rows, data, offsets in text_chunks(batches, size=1 << 18):
            letters = np.concatenate(([0], np.cumsum(ASCII_LETTERS[data])))[offsets]
            spoken = np.diff(letters) > 0
            for i in np.flatnonzero(~spoken & (np.diff(offsets) > 0)):
                spoken[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
            best, score = np.full(len(rows), -1), np.zeros(len(rows))
            if model:
                best, score = model.predict(data, offsets)
            best, score = np.where(spoken, best, -1), np.where(spoken, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)],
                [*keep, "lang_pred", "score"])

    return (docs.select(*(c for c in keep if c != "text"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, typed(docs, *keep) + ", lang_pred string, score double"))
