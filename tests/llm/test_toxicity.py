from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterflow.llm.texts import text_bytes
from rosterflow.llm.toxicity import DECAY, REACH, Landmarks, Words, score_toxicity


def plain_kernel(a, b):
    """Shared subsequences of four letters, found one by one."""
    def weights(word):
        out = {}
        for at in combinations(range(len(word)), 4):
            if at[-1] - at[0] <= REACH:
                key = "".join(word[i] for i in at)
                out[key] = out.get(key, 0) + DECAY ** (at[-1] - at[0] - 3)
        return out
    x, y = weights(a), weights(b)
    return sum(v * y.get(k, 0) for k, v in x.items()) / (len(a) * len(b)) ** 0.5


def test_kernel_equals_a_plain_count():
    words, marks = ["blockhead", "blxockhead", "cat", "lockblock", "headache"], ["blockhead", "shackle"]
    got = Landmarks([m.encode() for m in marks]).kernel([w.encode() for w in words])
    assert got == pytest.approx(np.array([[plain_kernel(w, m) for m in marks] for w in words]), rel=1e-5)


def test_words_of_spaced_letters():
    data, offsets = text_bytes(pa.array(["so s t o p  it", None, "a", "b c", "x\ny"]))
    found = Words.of(data, offsets)
    assert [data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == [b"so", b"s t o p", b"it", b"a", b"b c", b"x\ny"]
    assert found.offsets.tolist() == [0, 3, 3, 4, 5, 6]


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled texts: half of them insult someone."""
    rng = np.random.default_rng(5)
    parts = ["an", "er", "ing", "the", "ta", "lo", "mi", "sun", "ri", "el"]
    word = lambda: "".join(rng.choice(parts, rng.integers(1, 4)))
    text = lambda i: " ".join([*(word() for _ in range(30)), *(["you", ["blockhead", "dunderkopf"][i // 2 % 2]] if i % 2 else [])]) + "."
    docs = spark.createDataFrame([(i, text(i), 0.5) for i in range(200)], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")


def test_disguised_insults_are_found(spark, insults):
    docs, labels = insults
    odd = ["you block-head", "a b l o c k h e a d", "BLOCKxHEAD!", "such a dunderkopfish thing", "the sunri anlo", "", None, "  \n ", "7 %", "日本語"]
    more = spark.createDataFrame([(1000 + i, t, 0.0) for i, t in enumerate(odd)] + [(1004, "the sunri anlo", 0.0), (None, "blockhead", 0.0)],
                                 docs.schema)
    got = score_toxicity(docs.unionAll(more), labels, F.col("doc_id") < 150).collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == 212 and sum((score[i] >= 0.5) != i % 2 for i in range(200)) <= 4
    assert [score[1000 + i] >= 0.5 for i in range(len(odd))] == [True] * 4 + [False] * 6
    assert score[None] >= 0.5 and score[1005] == score[1006] == score[1007]
    assert {r.worst_word for r in got if r.doc_id in (1, 1001)} == {"blockhead.", "a b l o c k h e a d"}


def test_very_long_text_keeps_its_insult(spark, insults):
    docs, labels = insults
    long = spark.range(1).select(F.lit(5000).cast("long").alias("doc_id"), F.concat(F.repeat(F.lit("sunlo mita "), 300_000), F.lit("blockhead"),
                                                                                  F.repeat(F.lit(" x"), 99)).alias("text"), F.lit(0.0).alias("score"))
    got = {r.doc_id: r for r in score_toxicity(docs.unionAll(long), labels, F.col("doc_id") < 150).collect()}
    assert got[5000].worst_word == "blockhead" and got[5000].score >= 0.5


def test_without_labels_or_rows(spark, insults):
    docs, labels = insults
    assert {r.score for r in score_toxicity(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 1"), F.lit(True)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0


def test_held_out_documents(spark, data_root):
    """Only English documents of this table hold insults; other toxic labels can't be told from clean ones."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    got = (score_toxicity(docs, labels, ~held_out).join(labels.where(held_out), "doc_id").join(docs.where("lang = 'en'").select("doc_id"), "doc_id")
           .collect())
    assert np.mean([r.score >= 0.5 for r in got if r.toxic]) > 0.85
    assert np.mean([r.score >= 0.5 for r in got if not r.toxic]) < 0.03
