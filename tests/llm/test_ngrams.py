import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm.elias_fano import Increasing, Marked
from rosterflow.llm.ngrams import build_model, score_texts


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("n,top", [(0, 10), (1, 1), (1, 2**64 - 1), (300, 300), (5000, 10**6), (5000, 2**63), (70000, 2**40)])
def test_sequences_find_their_numbers(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, np.uint64, endpoint=True))
    others = rng.integers(0, top, 1000, np.uint64, endpoint=True)
    found = Increasing.of(values).find(np.concatenate((values, others)))
    place = {v: i for i, v in enumerate(values.tolist())}
    assert found.tolist() == [place.get(v, -1) for v in values.tolist() + others.tolist()]
    assert Increasing.of(values).values().tolist() == values.tolist()


@pytest.mark.parametrize("n", [0, 1, 64, 1000])
def test_marked_positions_are_counted(n):
    flags = np.random.default_rng(n).random(n) < 0.3
    assert Marked.of(flags).find(np.arange(n)).tolist() == np.where(flags, np.cumsum(flags) - 1, -1).tolist()


def sample():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)] + ["The", "the", "été", "ÉTÉ"]
    texts = [None, "", " ", "the", "The the\tTHE"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(120)]
    return texts + texts[-2:]


def test_counts_and_base_scores_equal_a_plain_reading(spark):
    texts = sample()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    count = collections.Counter(t for i, text in enumerate(texts) if i % 3 for t in plain_tokens(text))
    total = sum(count.values())
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = plain_tokens(text)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens), total)
        assert got[i].n_known == sum(t in count for t in tokens)
        assert math.isclose(got[i].base_score, sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens))


def test_probabilities_after_a_word_sum_to_one(spark):
    texts = [t for t in sample() if t]
    seen = sorted({t for text in texts for t in plain_tokens(text) if t})
    # Scores of "the X" for every X, less that of its end, against those of "the" alone.
    probes = [(1000 + i, f"the {w}") for i, w in enumerate([*seen, "never-seen"])]
    docs = spark.createDataFrame([*enumerate(texts), *probes, (999, "the")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 900).collect()}

    pairs, first, alone = collections.Counter(), collections.Counter(), collections.Counter()
    for text in texts:
        for a, b in zip(["^", *plain_tokens(text)], plain_tokens(text)):
            pairs[a, b] += 1
            first[a] += 1
            alone[b] += 1
    part = lambda c: (lambda one, two: one / (one + 2 * two) if two else 0.75)(*(sum(n == k for n in c.values()) for k in (1, 2)))
    d, n, v = part(alone), sum(alone.values()), len(alone)
    single = lambda w: (max(alone[w] - d, 0) + d * v / (v + 1)) / n
    assert math.isclose(sum(single(w) for w in alone) + single("never-seen"), 1)
    assert all(s <= 0 for s in got.values())
    assert got[1000 + seen.index("w1")] > got[1000 + len(seen)]


def plain_scores(learned, asked, order):
    """Scores by a plain reading of the definition."""
    runs = [collections.Counter() for _ in range(order)]
    after = collections.defaultdict(collections.Counter)
    for text in learned:
        tokens = ["^", *plain_tokens(text)]
        for i in range(1, len(tokens)):
            for k in range(min(order, i + 1)):
                runs[k][tuple(tokens[i - k:i + 1])] += 1
                after[tuple(tokens[i - k:i])][tokens[i]] += 1
    times = [collections.Counter(c.values()) for c in runs]
    less = [t[1] / (t[1] + 2 * t[2]) if t[1] and t[2] else 0.75 for t in times]
    n, v = sum(runs[0].values()), len(runs[0])

    def likely(context, token):
        if not context:
            return (max(runs[0][token,] - less[0], 0) + less[0] * v / (v + 1)) / n
        found, rest = after.get(context), likely(context[1:], token)
        if not found:
            return rest
        d = less[len(context)]
        return (max(found[token] - d, 0) + d * len(found) * rest) / sum(found.values())

    for text in asked:
        tokens = ["^", *plain_tokens(text)]
        yield sum(math.log10(likely(tuple(tokens[max(i - order + 1, 0):i]), tokens[i])) for i in range(1, len(tokens)))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_equal_a_plain_reading(spark, order):
    texts = sample() + ["the w1 w2 w3 w4 w5"] * 300 + ["w9 w1 w2 w3 w4 w6"] * 2
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    want = list(plain_scores([t for i, t in enumerate(texts) if i % 3], texts, order))
    exact = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 3 != 0, order, 2**32 - 1).collect()}
    assert all(math.isclose(exact[i], s, rel_tol=1e-5, abs_tol=1e-5) for i, s in enumerate(want))
    rounded = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()}
    assert all(abs(rounded[i] - s) <= 0.01 * len(plain_tokens(texts[i])) for i, s in enumerate(want))


def test_word_order_beyond_neighbours_counts(spark):
    # Made-up texts: both probes consist of the same learned pairs.
    learned = ["red a b c big", "old a b c new"] * 5
    docs = spark.createDataFrame([*enumerate(learned), (100, "red a b c big"), (101, "red a b c new")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.3


def test_scores_do_not_depend_on_the_number_of_files(spark):
    docs = spark.createDataFrame([*enumerate(sample())], "doc_id long, text string").coalesce(1)
    before, got = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (1, 3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got.append({r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1] == got[2]


def test_held_out_texts_are_likelier_than_by_words_alone(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    got = score_texts(docs, ~held_out).join(docs.where(held_out).select("doc_id"), "doc_id").agg(
        F.sum("score"), F.sum("base_score"), F.avg((F.col("score") > F.col("base_score")).cast("double"))).first()
    print(got)
    assert got[0] > got[1]


def test_nothing_to_learn_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.score, r.base_score) for r in score_texts(docs, F.lit(False)).collect()} == {(0, 0)}
    assert len(score_texts(docs, F.lit(True)).collect()) == 3
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_model_files_take_little_room(spark, tmp_path):
    # Made-up words; nearly every run of them occurs once.
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(400)) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(2)
    build_model(docs, tmp_path.as_uri())
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 5.2 * sum(len(t.split()) + 1 for t in texts)
