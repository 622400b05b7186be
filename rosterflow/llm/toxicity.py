"""A toxicity score that also recognises insults with gaps, inserted characters or new endings.

The kernel compares two words by the subsequences of four letters that they
share, each weighed down by the places it skips. Nyström landmarks turn it into
features for a support vector machine, trained on labelled sentences. As both
are linear in the subsequences, the machine folds into one weight for each, so
that scoring a word is a few table look-ups per letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import SPACED_WORDS, find_words, shipped, text_bytes, text_chunks, typed
from rosterflow.session import materialize

#: Of each label, at most so many documents and sentences of them are learned from.
SAMPLE_DOCUMENTS, SAMPLE_SENTENCES = 3_000, 15_000
LANDMARKS = 160
#: Four letters lie within REACH + 1 places; each place skipped weighs them down by DECAY.
REACH, DECAY = 5, 0.6
STEPS = [(b, c, d, DECAY ** (d - 3)) for d in range(3, REACH + 1) for c in range(2, d) for b in range(1, c)]
PENALTY, ROUNDS = 20.0, 4
#: How often the worst words of clean documents are added to what is known as clean.
MINING = 4

#: Letters are 1 to 26, in either case; continuation bytes share 27 to 31. The rest, 0, only fills places.
LETTERS = np.zeros(256, np.int32)
LETTERS[65:91] = LETTERS[97:123] = np.arange(1, 27)
LETTERS[128:192] = 27 + np.arange(64) % 5
SUBSEQUENCES = 32 ** 4


@dataclass
class Words:
    """Words of many texts: letters with the number of their word, word offsets by text, and where each word stands."""

    letters: np.ndarray
    word: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words end at white space, but single letters in a row, as in ``s t o p``, are one word."""
        starts, ends, words = find_words(data, offsets, SPACED_WORDS)
        single = (ends - starts == 1) & (LETTERS[data[starts]] > 0)
        opens = np.ones(len(starts), bool)
        opens[1:] = ~(single[1:] & single[:-1] & (starts[1:] == ends[:-1] + 1))
        opens[words[:-1][np.diff(words) > 0]] = True
        number = np.cumsum(opens) - 1
        first = np.flatnonzero(opens)
        closing = np.append(first[1:], len(starts))[:len(first)] - 1
        inside = SPACED_WORDS[data]
        kept, word = data[inside], np.repeat(number, ends - starts)
        whole = kept < 0xC0  # of a longer character only the continuation bytes count
        return cls(LETTERS[kept[whole]], word[whole], np.concatenate(([0], np.cumsum(opens)))[words], starts[first], ends[closing])

    def sizes(self) -> np.ndarray:
        """By how much each word's similarities are divided: the root of its number of letters."""
        return np.sqrt(np.maximum(np.bincount(self.word, self.letters > 0, len(self.starts)), 1))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(word, subsequence, weight) of all that hold four letters, in portions."""
        for b, c, d, weight in STEPS:
            n = max(len(self.letters) - d, 0)
            parts = [self.letters[k:k + n] for k in (0, b, c, d)]
            at = np.flatnonzero((self.word[:n] == self.word[d:]) & np.all([p > 0 for p in parts], axis=0))
            yield self.word[at], sum(p[at] << shift for p, shift in zip(parts, (15, 10, 5, 0))), weight

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each word the weights of its subsequences, added up; those with a 0 must weigh nothing."""
        total = np.zeros(len(self.letters), np.float32)
        first, second, third = (self.letters << shift for shift in (15, 10, 5))
        for reach in range(3, min(REACH, len(total) - 1) + 1):
            n = len(total) - reach
            ends, part = first[:n] + self.letters[reach:], np.zeros(n, np.float32)
            for b, c, d, _ in STEPS:
                if d == reach:
                    part += weights[ends + second[b:b + n] + third[c:c + n]]
            total[:n] += part * (self.word[:n] == self.word[reach:]) * np.float32(DECAY ** (reach - 3))
        return np.bincount(self.word, total, len(self.starts))


def count_words(texts: list[str]) -> Counter:
    """How often each word stands in these texts, in small letters."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    found, raw = Words.of(data, offsets), data.tobytes().lower()
    return Counter(raw[a:b] for a, b in zip(found.starts.tolist(), found.ends.tolist()))


def word_list(words: list[bytes]) -> Words:
    data, offsets = np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)
    keep = SPACED_WORDS[data]
    return Words(LETTERS[data] * keep, np.repeat(np.arange(len(words)), np.diff(offsets)), np.arange(len(words) + 1), offsets[:-1], offsets[1:])


class Landmarks:
    """Words to compare others with: ``spectra`` has a column for each, and ``row`` the row of each subsequence they hold."""

    def __init__(self, words: list[bytes]):
        found = word_list(words)
        parts = list(found.subsequences())
        self.known = np.unique(np.concatenate([s for _, s, _ in parts]))
        self.row = np.full(SUBSEQUENCES, -1, np.int32)
        self.row[self.known] = np.arange(len(self.known))
        self.spectra = np.zeros((len(self.known), len(words)), np.float32)
        for word, subsequence, weight in parts:
            np.add.at(self.spectra, (self.row[subsequence], word), np.float32(weight))
        self.spectra /= found.sizes()

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """How alike each word and each landmark are."""
        out = np.zeros((len(words), self.spectra.shape[1]), np.float32)
        for first in range(0, len(words), 1000):
            block = word_list(words[first:first + 1000])
            for word, subsequence, weight in block.subsequences():
                row = self.row[subsequence]
                word, row = word[row >= 0], row[row >= 0]
                if len(word):
                    at = np.flatnonzero(np.diff(word, prepend=-1))
                    out[first + word[at]] += np.add.reduceat(self.spectra[row], at, axis=0) * np.float32(weight)
            out[first:first + 1000] /= block.sizes()[:, None]
        return out


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights, the last one a constant, that minimise the squared hinge loss, by Newton steps over the rows within the margin."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype))).astype(np.float64)
    v, active = np.zeros(x.shape[1]), None
    for _ in range(30):
        within = y * (x @ v) < 1
        if active is not None and np.array_equal(within, active):
            break
        active = within
        part = x[active] * weight[active, None]
        v = np.linalg.solve(part.T @ x[active] + np.eye(x.shape[1]) / PENALTY, part.T @ y[active])
    return v


@dataclass
class InsultModel:
    """``weights`` of subsequences and a constant judge a word; ``slope`` and ``middle`` turn a text's worst word into a probability."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    middle: float = 0.0

    @classmethod
    def fit(cls, clean: Counter, toxic: Counter) -> InsultModel | None:
        """Learn from how often each word stands in sentences of clean and of toxic documents.

        All words of clean sentences are clean. Of a toxic document few words
        are insults, so only words stay toxic that the last round found more
        alarming than nearly all clean ones; the first round compares how often
        their subsequences occur.
        """
        tame, suspects = sorted(clean), sorted(toxic.keys() - clean.keys())
        if not tame or not suspects:
            return None
        often = np.array([toxic[w] for w in suspects], np.float64)

        def rates(words, times):
            found = word_list(words)
            total = 1 + sum(np.bincount(s, times[w] * weight, SUBSEQUENCES) for w, s, weight in found.subsequences())
            return total / total.sum()

        ratio = np.log(rates(suspects, often) / rates(tame, np.array([clean[w] for w in tame], np.float64)))
        alarm, calm = (found.sums(ratio.astype(np.float32)) / found.sizes() for found in map(word_list, (suspects, tame)))
        top = np.argsort(-alarm * np.log1p(often), kind="stable")[:LANDMARKS // 2]
        rest = np.linspace(0, len(tame) - 1, min(len(tame), LANDMARKS // 2)).astype(int)
        marks = Landmarks([*(suspects[i] for i in top), *(tame[i] for i in rest)])
        value, vector = np.linalg.eigh((marks.spectra.T @ marks.spectra).astype(np.float64))
        good = value > 1e-5 * value.max()
        root = vector[:, good] / np.sqrt(value[good])
        x_tame, x_toxic = marks.kernel(tame) @ root, marks.kernel(suspects) @ root
        for _ in range(ROUNDS):
            chosen = alarm > np.quantile(calm, 0.999)
            if not chosen.any():
                chosen = alarm == alarm.max()
            weight = np.concatenate((np.full(len(tame), 1 / len(tame)), often[chosen] / often[chosen].sum())) * 1000
            v = support_vectors(np.vstack((x_tame, x_toxic[chosen])), np.repeat([-1.0, 1.0], [len(tame), chosen.sum()]), weight)
            alarm, calm = x_toxic @ v[:-1] + v[-1], x_tame @ v[:-1] + v[-1]
        weights = np.zeros(SUBSEQUENCES, np.float32)
        weights[marks.known] = marks.spectra @ (root @ v[:-1])
        return cls(weights, float(v[-1]))

    def calibrate(self, worst: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Fit the probability to documents' worst words, each document counting by its weight."""
        x, y, v = np.stack((worst, np.ones(len(worst))), axis=1), toxic.astype(float), np.array([1.0, 0.0])
        weight = weight / weight.sum()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
            pull = x.T @ (weight * (y - p)) - 1e-3 * v * [1, 0]
            v = v + np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag([1e-3, 1e-9]), pull)
        if np.isfinite(v).all() and v[0] > 0:
            self.slope, self.middle = float(v[0]), float(-v[1] / v[0])

    def worst_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[str | None]]:
        """How alarming each text's worst word is, and the first such word; texts without words have the constant and None."""
        found = Words.of(data, offsets)
        score = np.full(len(offsets) - 1, self.constant)
        names: list[str | None] = [None] * len(score)
        full = np.flatnonzero(np.diff(found.offsets) > 0)
        if len(full):
            each = found.sums(self.weights) / found.sizes() + self.constant
            score[full] = np.maximum.reduceat(each, found.offsets[:-1][full])
            top = np.flatnonzero(each == np.repeat(score, np.diff(found.offsets)))
            for i, k in zip(full, top[np.searchsorted(top, found.offsets[:-1][full])]):
                names[i] = data[found.starts[k]:found.ends[k]].tobytes().decode()
        return score, names

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -30, 30)))


def apply_model(docs: DataFrame, model: InsultModel | None, *keep: str) -> DataFrame:
    """The columns ``keep``, ``worst``, ``score`` and ``worst_word`` of every text."""
    fitted = shipped(docs.sparkSession, model)

    def run(batches):
        judge = fitted()
        for rows, data, offsets in text_chunks(batches):
            worst, words = judge.worst_words(data, offsets) if judge else (np.zeros(len(rows)), [None] * len(rows))
            score = judge.probability(worst) if judge else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(worst), pa.array(score), pa.array(words, pa.string())],
                                             [*keep, "worst", "score", "worst_word"])

    return (docs.select(*keep, F.col("text").cast("string").alias("text"))
            .mapInArrow(run, typed(docs, *keep) + ", worst double, score double, worst_word string"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column,
                   documents: int = SAMPLE_DOCUMENTS, sentences: int = SAMPLE_SENTENCES) -> InsultModel | None:
    """Fit on at most ``documents`` documents of each label and ``sentences`` of their sentences, chosen by hash.

    A sentence ends at a full stop, exclamation or question mark or line break,
    or after 200 characters.
    """
    known = (labels.where(may_learn).select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna()
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for label in (False, True)]
    chosen = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                         .join(F.broadcast(some[0].unionAll(some[1])), "doc_id"))
    parts = (chosen.select("toxic", F.explode(F.regexp_extract_all("text", F.lit(r"[^.!?\n]{1,200}"), F.lit(0))).alias("sentence"))
             .distinct())
    clean, toxic = (count_words([r.sentence for r in parts.where(F.col("toxic") == label)
                                 .orderBy(F.xxhash64("sentence"), "sentence").limit(sentences).collect()]) for label in (False, True))
    for _ in range(MINING):
        model = InsultModel.fit(clean, toxic)
        if model is None:
            return None
        seen = apply_model(chosen, model, "toxic").select("toxic", "worst", "worst_word").orderBy("worst", "toxic", "worst_word").collect()
        clean.update(count_words([r.worst_word for r in seen if not r.toxic]))
    label = np.array([r.toxic for r in seen])
    share = np.array([total[kind] / max((label == kind).sum(), 1) for kind in (False, True)])
    model.calibrate(np.array([r.worst for r in seen]), label, share[label.astype(int)])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, **sample: int) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and the ``worst_word`` that it rests on, for every whole text.

    Learns from ``labels`` (``doc_id``, ``toxic``) where ``may_learn``, a
    condition on ``doc_id``, holds; of several labels of one document the highest
    counts. A text is as toxic as its worst word, so that length doesn't dilute
    an insult. NULL, empty and blank texts have no worst word and the score of a
    word that resembles nothing. Repeated rows and ids stay and are scored
    alike. Unless labels of both kinds can be learned from, every score is 0.5.
    """
    return apply_model(docs, learn_toxicity(docs, labels, may_learn, **sample), "doc_id").drop("worst")
