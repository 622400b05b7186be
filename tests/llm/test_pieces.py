import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.pieces import decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample():
    rng = random.Random(3)
    words = ["the", "Unbelievable", "ciónmente", "naïve", "über", "日本語", "🙂", "▁", "x\ny", "\t", "a b", "0x3F", "=====",
             "thththth", "<s>", "</s>", "<0x0A>", "don't", "aaaaaaa", "\x00", "é", "…"]
    texts = [None, "", " ", "  ", "▁", " a", "  a  b ", "\n", "a" * 500, "=" * 131, " " * 77 + "x", "abc" * 90, "�", "x ▁ y"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 40)):
            parts.append(rng.choice(words) if rng.random() < 0.4 else "".join(
                rng.choice("etaoinshrdluETAOIN.,-") for _ in range(rng.randrange(1, 12))))
            parts.append(rng.choice([" ", " ", " ", "", "  ", "\n", "   "]))
        texts.append("".join(parts))
    return texts + texts[-2:]


def test_ids_and_texts_equal_the_library(spark):
    texts = sample()
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    encoded = encode_pieces(docs, MODEL)
    got = {r.doc_id: r for r in decode_pieces(encoded, MODEL).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_eos=True)
        assert got[i].tokens == ids, repr(t)
        assert got[i].text == library.decode(ids), repr(t)


def test_stored_texts_keep_their_ids(spark, data_root):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = encode_pieces(docs, MODEL).join(docs, "doc_id").collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.tokens == library.encode(r.text, add_eos=True)


def test_ids_that_make_no_text(spark):
    rows = [(1, [3 + 0xC3, 2]), (2, []), (3, None), (4, [3 + 0xC3, 3 + 0xA9, 5000])]
    frame = spark.createDataFrame(rows, "doc_id long, tokens array<int>")
    library = SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r.text for r in decode_pieces(frame, MODEL).collect()}
    assert got == {i: library.decode(t or []) for i, t in rows}
    assert encode_pieces(frame.selectExpr("doc_id", "'' text").limit(0), MODEL).count() == 0


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(open(MODEL, "rb").read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    from rosterflow.llm.pieces import PieceModel

    with pytest.raises(ValueError):
        PieceModel(str(tmp_path / "other.model"))
