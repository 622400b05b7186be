"""Near-duplicate documents by SimHash fingerprints that meet at anchor points.

Each document gets a 64-bit fingerprint; two fingerprints link if they differ in
at most three bits. Then one half of the fingerprint differs in at most one
bit. The first 31 bits of a half are compared through anchors: the words of a
perfect code, of which every 31-bit value has one within a single bit. A
fingerprint is sent to every anchor within covering radius plus threshold, two
bits, so any linked pair meets at an anchor, where the whole fingerprints are
compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.texts import LOWER, SPACED_WORDS, find_words, spread, text_chunks, typed
from rosterflow.session import materialize

HASH_SEED = 42
MAX_BITS = 3
CODE_BITS = 31
#: Above this many fingerprints at one anchor, they are first split by parts of the other half.
CROWDED = 2048


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` lower-cased words, joined by a space, and their offsets by document.

    A document of fewer words gives one hash, of all its words; one without words gives none.
    """
    from xxhash import xxh64_intdigest

    starts, ends, words = find_words(data, offsets, SPACED_WORDS)
    n = np.diff(words)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    at = np.concatenate(([0], np.cumsum(count)))
    first = np.repeat(words[:-1] - at[:-1], count) + np.arange(at[-1])
    last = first + np.repeat(np.minimum(n, size), count) - 1
    table = np.where(SPACED_WORDS, LOWER, 32).astype(np.uint8)
    text = table[data].tobytes()
    letters = np.concatenate(([0], np.cumsum(ends - starts)))
    s, e = starts[first], ends[last]
    spaced_once = (e - s) == letters[last + 1] - letters[first] + last - first
    hashes = np.fromiter((xxh64_intdigest(text[i:j], HASH_SEED) for i, j in zip(s.tolist(), e.tolist())),
                         np.uint64, len(s))
    for i in np.flatnonzero(~spaced_once):
        hashes[i] = xxh64_intdigest(b" ".join(text[s[i]:e[i]].split()), HASH_SEED)
    return hashes, at


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each document, the 64 bits that are set in over half of its hashes."""
    n = np.diff(offsets)
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    # Eight one-byte counters share a 64-bit sum, so a block has 255 hashes at most.
    blocks = -(-n[full] // 255)
    at = np.concatenate(([0], np.cumsum(blocks)))
    starts = np.repeat(offsets[full], blocks) + 255 * (np.arange(at[-1]) - np.repeat(at[:-1], blocks))
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums.astype(np.int64), at[:-1], axis=0)
        for byte in range(8):
            bit = np.uint64(8 * byte + shift)
            out[full] |= (2 * counts[:, byte] > n[full]).astype(np.uint64) << bit
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit SimHash as a long; a text without words, or NULL, has 0."""
    schema = typed(docs, "doc_id") + ", fingerprint long"

    def run(batches):
        for rows, data, offsets in text_chunks(batches):
            bits = majority_bits(*shingle_hashes(data, offsets, shingle))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def anchors(fingerprint: np.ndarray) -> np.ndarray:
    """All anchors within two bits of either half: 32 a fingerprint, as rows of distinct keys or -1.

    The anchors are the words of the Hamming code of 31 bits: those whose set
    positions, counted from 1, have XOR zero. A value whose positions have XOR
    s reaches an anchor by flipping bit s, or two bits i and j with i ^ j = s.
    """
    flips = np.full((CODE_BITS + 1, 16), -1, np.int64)
    flips[0, 0] = 0
    for s in range(1, CODE_BITS + 1):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, CODE_BITS + 1) if i < i ^ s]
        flips[s] = [1 << (s - 1), *pairs]
    out = []
    for half in (0, 1):
        value = ((fingerprint >> np.uint64(32 * half)) & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        syndrome = np.zeros(len(value), np.int64)
        for i in range(1, CODE_BITS + 1):
            syndrome ^= i * ((value >> (i - 1)) & 1)
        flip = flips[syndrome]
        out.append(np.where(flip < 0, -1, (value[:, None] ^ flip) | (half << CODE_BITS)))
    return np.concatenate(out, axis=1)


class Sets:
    """Disjoint sets of 0 to n - 1, joined by arrays of pairs."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, i: np.ndarray) -> np.ndarray:
        i = self.parent[i]
        while not np.array_equal(up := self.parent[i], i):
            i = up
        return i

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.roots(i), self.roots(j)
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_within(keys: np.ndarray, node: np.ndarray, value: np.ndarray, sets: Sets, max_bits: int) -> None:
    """Join the nodes of equal key whose values differ in ``max_bits`` bits at most.

    Compares entries at distance 1, 2, ... in key order, so memory stays in
    proportion to the entries whatever the size of a group.
    """
    order = np.argsort(keys, kind="stable")
    keys, node = keys[order], node[order]
    value = value[node]
    end = np.searchsorted(keys, keys, "right")
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < end[at]]):
        near = np.bitwise_count(value[at] ^ value[at + step]) <= max_bits
        sets.join(node[at[near]], node[at[near] + step])
        step += 1


def link_at_anchors(anchor: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together all fingerprints near each other at some anchor, at most one a fingerprint."""
    values, node = np.unique(value, return_inverse=True)
    sets = Sets(len(values))
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    crowded = size[group] > CROWDED
    link_within(group[~crowded], node[~crowded], values, sets, max_bits)
    if crowded.any():
        group, node = group[crowded], node[crowded]
        # Of the other half's four bytes one agrees at least, as three bits differ at most.
        other = np.where(anchor[crowded] >> CODE_BITS, 0, 32).astype(np.uint64)
        for part in range(max_bits + 1):
            byte = (values[node] >> (other + np.uint64(8 * part))) & np.uint64(255)
            link_within(group * 256 + byte.astype(np.int64), node, values, sets, max_bits)
    root = sets.roots(np.arange(len(values)))
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` among distinct fingerprints that join all pairs within ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover up to 3 differing bits")

    def replicate(batches):
        for batch in batches:
            value = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys = anchors(value)
            here = keys >= 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[here]), pa.array(np.repeat(value, here.sum(axis=1)).view(np.int64))], ["anchor", "value"])

    def compare(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            a, b = link_at_anchors(table.column("anchor").to_numpy(),
                                   table.column("value").to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    replicas = values.mapInArrow(replicate, "anchor long, value long")
    return spread(replicas, "anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    NULL if all of them are NULL. Equal fingerprints, those of empty or NULL
    texts (0) included, are compared once however many documents share them.
    Only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(firsts.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(placed.select("fingerprint", "root").join(ids, "root").drop("root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
