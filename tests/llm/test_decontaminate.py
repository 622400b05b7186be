import random
import re

import pytest

from rosterflow.llm.decontaminate import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        w = words_of(passage)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for p in range(len(words) - size + 1):
                if words[p:p + size] == w[i:i + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def sample(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "été", "Two2", "x", "über", "naïve"] + [f"w{i}" for i in range(40)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(n) for n in (1, 3, 5, 8, 12, 13, 14, 20, 40)] + [["the"] * 20]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(10, ""), (11, None), (12, " ".join(passages[7]))]
    texts = [None, "", "...", "the " * 30, " ".join(passages[8]), "\n".join(passages[7][2:16]), "--".join(passages[7][2:14])]
    for _ in range(40):
        body = some(rng.randrange(60))
        for p in rng.sample(passages, 2):
            cut = rng.randrange(len(p))
            at = rng.randrange(len(body) + 1)
            body[at:at] = p[cut // 3:]
        texts.append(" ".join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in body))
    return texts + texts[-2:], items


@pytest.mark.parametrize("seed", [1, 2])
def test_hits_equal_a_plain_search(spark, seed):
    texts, items = sample(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in benchmark_overlap(docs, benchmark).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "a b c"), (None, "b c")], "item_id long, text string")
    assert [r.n_hit for r in benchmark_overlap(docs, benchmark).collect()] == [3, 3, 3]
    assert [r.n_hit for r in benchmark_overlap(docs, benchmark.limit(0)).collect()] == [0, 0, 0]
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0
