import random
import re

import numpy as np
import pytest
import xxhash

from rosterflow.llm import simhash
from rosterflow.llm.components import connected_components
from rosterflow.llm.simhash import Sets, anchors, link_at_anchors, near_duplicates


def plain_fingerprint(text, shingle=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", lower) if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def odd_texts():
    rng = random.Random(5)
    words = ["The", "été", "a", "tree", "of\tmany", "Leaves", "über", "x" * 50]
    texts = [None, "", " \n ", "One", "one two", "ONE  two", "a  b\n\nc d", "a b c d"]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(3):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    return texts + texts[-2:]


def test_fingerprints_and_components_equal_a_plain_reading(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    want = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_components(want)
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(texts) - 5


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "x y z q")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [2048, 3])
def test_every_pair_within_three_bits_meets(monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    for _ in range(300):
        value = rng.getrandbits(64)
        other = value
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            other ^= 1 << bit
        noise = [value ^ rng.getrandbits(64) for _ in range(3)]
        values = np.array([value, other, *noise], np.uint64)
        keys = anchors(values)
        here = keys >= 0
        a, b = link_at_anchors(keys[here], np.repeat(values, here.sum(axis=1)), 3)
        assert {int(a[0]), int(b[0])} == {value, other} and len(a) == 1


def test_sets_join_in_any_order():
    sets = Sets(8)
    sets.join(np.array([5, 1, 6]), np.array([6, 5, 7]))
    sets.join(np.array([0]), np.array([2]))
    assert sets.roots(np.arange(8)).tolist() == [0, 1, 0, 3, 4, 1, 1, 1]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 30)]
    links = spark.createDataFrame(chain[::-1] + star + [(1, 1), (None, 2), (160, 50)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 50 for i in range(100, 161)}, **{i: 7 for i in range(8, 30)}}
    assert connected_components(links.limit(0)).count() == 0
