"""Tasks bring their code along, and long stretches keep their own ids."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

from rosterflow.llm import texts
from rosterflow.llm.language import LanguageModel
from rosterflow.llm.pieces import encode_pieces
from rosterflow.llm.texts import SpanHasher, text_bytes, window_minima

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from rosterflow.llm.language import identify_languages
from rosterflow.llm.pieces import decode_pieces, encode_pieces
from rosterflow.llm.quality_model import score_quality
from rosterflow.llm.toxicity import score_toxicity
from rosterflow.session import build_session
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
def visible(_):
    try:
        import rosterflow
        return [1]
    except ImportError:
        return [0]
assert spark.sparkContext.parallelize([0], 1).flatMap(visible).collect() == [0]
docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate([("the cat and you", "en"), ("le chat est la", "fr")] * 5)], "doc_id long, text string, lang string")
labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic")
model = sys.argv[2]
assert identify_languages(docs, F.lit(True)).count() == 10
assert score_quality(docs, labels, F.lit(True)).count() == 10
assert score_toxicity(docs, labels, F.lit(True)).count() == 10
assert [r.text for r in decode_pieces(encode_pieces(docs, model), model).collect()] == [r.text for r in docs.collect()]
"""


def test_workers_need_no_copy_of_the_package(tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(__file__).parents[2]), model], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]


def patterned(n, letters):
    """Words whose polynomial hashes are equal when the letters change places."""
    return "".join(letters[i.bit_count() % 2] for i in range(n))


def test_patterned_words_differ(spark):
    from sentencepiece import SentencePieceProcessor

    words = [patterned(n, letters) for n in (256, 512, 1024, 4096) for letters in ("ab", "ba")]
    data, offsets = text_bytes(pa.array(words))
    assert len(set(SpanHasher().words(data, offsets[:-1], offsets[1:]).tolist())) == len(words)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id long, text string").coalesce(1)
    for r in encode_pieces(docs, model).collect():
        assert r.tokens[:-1] == library.encode(words[r.doc_id])


def test_minima_of_long_arrays_are_found_in_parts(monkeypatch):
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**63, 5000, np.uint64)
    whole = window_minima(hashes, 9)
    monkeypatch.setattr(texts, "POSITIONS", 64)
    assert np.array_equal(window_minima(hashes, 9), whole)


def test_long_texts_are_learned_from(spark):
    from pyspark.sql import functions as F
    from rosterflow.llm.language import identify_languages

    docs = spark.createDataFrame([(i, t * 6000, lang) for i, (t, lang) in enumerate([("the cat and you ", "en"), ("le chat est la ", "fr")] * 3)],
                                 "doc_id long, text string, lang string")
    assert {(r.doc_id % 2, r.lang_pred) for r in identify_languages(docs, F.lit(True)).collect()} == {(0, "en"), (1, "fr")}
    assert LanguageModel.fit(["ab", "cd"], ["x", "y"]).languages == ["x", "y"]
