import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rosterflow.llm.language import LanguageModel, identify_languages
from rosterflow.llm.quality_model import BoostedTrees, score_quality, statistics
from rosterflow.llm.texts import SpanHasher, text_bytes

def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = identify_languages(docs, ~held_out).join(docs.where(held_out), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_and_missing_rows(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(
        [("the cat and the hat", "en"), ("le chat et la mer", "fr"), ("il est la avec le chat", "fr"), ("the dog of the man", "en"),
         (None, "en"), ("", "fr"), ("12 34 !!", "en"), ("日本語", None), ("…", None), ("the the the", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert [got[i] for i in (0, 1, 4, 5, 6, 8, 9)] == ["en", "fr", "und", "und", "und", "und", "en"] and got[7] in ("en", "fr")
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_similarity_counts_shared_strings_once():
    model = LanguageModel.fit(["abab", "abc", "xyz"], ["a", "a", "b"])
    marks = model.landmarks > 0
    # Of 1 to 3 characters: a b ab ba aba bab, and a b c ab bc abc.
    assert marks[:, 0].sum() == 6 and marks[:, 1].sum() == 6 and (marks[:, 0] & marks[:, 1]).sum() == 3


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = score_quality(docs, labels, ~held_out).join(labels.where(held_out), "doc_id").collect()
    low, high = ([r.score for r in got if r.quality == q] for q in (0, 1))
    assert np.mean([a < b for a in low for b in high[:300]]) > 0.97
    assert np.mean([(r.score >= 0.5) == r.quality for r in got]) > 0.95


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()] == [0.5] * 4
    assert all(0 < r.score < 1 for r in score_quality(docs, labels, F.lit(True)).collect())
    assert score_quality(docs.limit(0), labels, F.lit(True)).count() == 0


def test_trees_learn_a_rule_of_two_columns():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = BoostedTrees(x[:3000], y[:3000])
    assert ((model(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["buy now buy now buy now buy now", "one two", "", "and other words follow here"]
    alone = [statistics(*text_bytes(pa.array([t])), SpanHasher())[0] for t in texts]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [0, 3, 0]):
        together = statistics(*text_bytes(pa.array([texts[i] for i in order])), SpanHasher())
        assert np.array_equal(together, [alone[i] for i in order])
    assert alone[0][-1] == 2 / 5
