import random

import numpy as np
import pytest

from rosterflow.llm.repeats import earlier_windows, remove_repeats, sort_windows


def plain_removal(docs, length):
    """Mark every byte of a string that was seen before, reading documents in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        spans, i = [], 0
        while i < len(gone):
            j = i
            while j < len(gone) and gone[j]:
                j += 1
            if j > i:
                spans.append((i, j))
            i = max(j, i + 1)
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def sample(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "é", "of", "tree ", "über", "\n"]) + rng.choice("abcdefgh") * rng.randint(0, 3)
    passages = [" ".join(word() for _ in range(n)) for n in (12, 25, 30, 60, 120)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 120, passages[4], passages[4], passages[4][7:]]
    for _ in range(50):
        parts = [" ".join(word() for _ in range(rng.randrange(30)))]
        for p in rng.sample(passages, 2):
            cut = rng.randrange(len(p))
            parts += [p[cut // 4:], word()]
        texts.append("".join(parts))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed,length", [(1, 100), (2, 100), (3, 33)])
def test_removed_bytes_equal_a_plain_reading(spark, seed, length):
    docs = sample(seed)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept))
           for r in remove_repeats(frame, length).collect()}
    want = plain_removal(docs, length)
    assert got == want
    assert sum(w[1] for w in want.values()) > 1000


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    frame = spark.createDataFrame([(4, text), (4, text), (None, text), (None, text + "!")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(frame).collect())
    assert got == [("4", 0), ("4", 0), ("None", len(text)), ("None", len(text))]
    assert remove_repeats(frame.limit(0)).count() == 0


def test_buckets_are_equal_strings_in_order():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    data[200:320] = data[30:150]
    for length in (5, 8, 21, 100):
        bucket = sort_windows(data, length)[:len(data) - length + 1]
        strings = [data[i:i + length].tobytes() for i in range(len(bucket))]
        assert np.array_equal(np.argsort(bucket, kind="stable"), sorted(range(len(strings)), key=strings.__getitem__))
        assert len(set(bucket.tolist())) == len(set(strings))
    low, high = earlier_windows(data, np.array([0, 180, 400]), 100)
    again = [i for i in range(180, 301) if strings.index(strings[i]) < i]
    assert [i for a, b in zip(low, high) for i in range(a, b + 1)] == again and len(again) > 20
