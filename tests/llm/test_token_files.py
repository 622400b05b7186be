import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterflow.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sample():
    rng = random.Random(8)
    words = ["the", "don't", "I'LL", "x's", "naïve", "日本", "🙂", " ", "　a", "12ab", "a_b", "...", "---", "<|endoftext|>",
             "é.", "b\n", "\t", "\r\n", "'", "~{x}", "\x1c", "<|", "|>"]
    texts = [None, "", " ", "  ", "\n\n", " a", "a ", "a  b", "a \n b", "\n b", "x" * 3000]
    for _ in range(400):
        parts = []
        for _ in range(rng.randrange(1, 30)):
            parts.append(rng.choice(words) if rng.random() < 0.5 else "".join(
                rng.choice("etaoinETA.,-'9") for _ in range(rng.randrange(1, 9))))
            parts.append(rng.choice([" ", " ", " ", "", "  ", "\n", " \n", "\n "]))
        texts.append("".join(parts))
    return texts + texts[-2:]


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    texts = sample()
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    write_token_files(docs.repartition(5), TOKENIZER, str(tmp_path / "out"))
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "out")).collect()}
    start = 0
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids + [0]
        row = got.pop(3 * i)
        assert np.frombuffer(row.tokens, "<u4").tolist() == want, repr(t)
        assert (row.start, row.n_tokens) == (start, len(want))
        start += len(want)
    assert not got


def test_stored_texts(spark, data_root, tmp_path):
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    write_token_files(docs, TOKENIZER, str(tmp_path / "out"))
    rows = read_token_files(spark, str(tmp_path / "out")).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(r.text, add_special_tokens=False).ids + [0]


def test_missing_repeated_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (2, "b"), (2, "b")], "doc_id long, text string")
    write_token_files(docs, TOKENIZER, str(tmp_path / "a"))
    rows = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (2, 2), (2, 4)]
    write_token_files(docs.limit(0), TOKENIZER, str(tmp_path / "b"))
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_single_documents_and_damage():
    import zstandard

    file = io.BytesIO()
    writer = TokenFileWriter(file, 4)
    for i in range(50):
        writer.add(i * 10 or None, np.arange(i))
    writer.close()
    read = TokenFile(file)
    assert read.docs[:3] == [None, 10, 20] and read.read(49).tolist() == list(range(49))
    # Any Zstandard reader can unpack the first frame by itself.
    assert zstandard.ZstdDecompressor().decompressobj().decompress(file.getvalue()[read.starts[7]:]) == np.arange(7, dtype="<u4").tobytes()
    broken = bytearray(file.getvalue())
    broken[read.starts[30] + 12] ^= 1
    damaged = TokenFile(io.BytesIO(bytes(broken)))
    assert damaged.read(29).tolist() == list(range(29))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.read(30)
