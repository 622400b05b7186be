"""Benchmark passages in documents, found by winnowed fingerprints.

From every window of 13 words both sides keep the smallest hash of five words
in a row. A passage of 13 words that a document shares with a benchmark item
therefore has the same kept hash at the same place on both sides; the two are
joined on it and each hit is confirmed and extended word by word. An item of
fewer words is one window, for which both sides are winnowed again at that
length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import (LOWER, PLAIN_WORDS, SpanHasher, find_words, gather, list_column, runs, text_chunks,
                                  typed, window_minima)
from rosterflow.session import materialize

WINDOW = 13
GRAM = 5
#: Size of the bit map of benchmark hashes that each task gets: 4 MB, whatever the size of the benchmark.
FILTER_BITS = 25


def select_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, hasher: SpanHasher,
                  size: int, wanted: np.ndarray | None = None):
    """Kept hashes of all windows of ``size`` words: (document, hash, first window, last window, place of the hash).

    Windows in a row that keep the same hash give one row; word numbers count over all documents.
    """
    gram = min(GRAM, size)
    word_hash = hasher.words(data, starts, ends)
    hashes = hasher.every(hasher.sums(word_hash), gram)
    at = window_minima(hashes, size - gram + 1)
    # Windows that would reach over the end of a document are no windows.
    doc = np.repeat(np.arange(len(words) - 1), np.diff(words))[:len(at)]
    fits = np.flatnonzero(np.arange(len(at)) + size <= words[doc + 1]) if len(at) else np.zeros(0, np.int64)
    low, high = runs(at[fits])
    low, high = fits[low], fits[high]
    doc, at = doc[low], at[low]
    hashes = hashes[at]
    if wanted is not None:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        keep = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        doc, hashes, low, high, at = doc[keep], hashes[keep], low[keep], high[keep], at[keep]
    return doc, hashes, low, high, at


def word_lists(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.ListArray:
    """``count`` words from each ``first`` on, as lists of strings."""
    index = gather(np.arange(len(starts)), first, count)
    length = ends[index] - starts[index]
    letters = gather(data, starts[index], length)
    offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
    text = pa.StringArray.from_buffers(len(index), pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes()))
    return list_column(np.concatenate(([0], np.cumsum(count))), text)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each window of each item with its kept hash: item_id, print, size, offset, words."""
    schema = typed(benchmark, "item_id") + ", print long, size int, offset int, words array<string>"

    def run(batches):
        hasher = SpanHasher()
        for rows, data, offsets in text_chunks(batches):
            data = LOWER[data]
            starts, ends, words = find_words(data, offsets, PLAIN_WORDS)
            sizes = np.minimum(np.diff(words), WINDOW)
            for size in np.unique(sizes[sizes > 0]).tolist():
                doc, prints, low, high, at = select_prints(data, starts, ends, words, hasher, size)
                own = sizes[doc] == size
                doc, prints, low, high, at = doc[own], prints[own], low[own], high[own], at[own]
                n = high - low + 1
                first = gather(np.arange(len(starts) + 1), low, n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("item_id").take(pa.array(np.repeat(doc, n))), pa.array(np.repeat(prints, n).view(np.int64)),
                     pa.array(np.full(len(first), size, np.int32)),
                     pa.array((np.repeat(at, n) - first).astype(np.int32)),
                     word_lists(data, starts, ends, first, np.full(len(first), size))],
                    ["item_id", "print", "size", "offset", "words"])

    return benchmark.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def print_filter(windows: DataFrame) -> bytes:
    """A bit map of the upper bits of all benchmark hashes; at most 2**25 numbers reach this process."""
    top = windows.select(F.shiftrightunsigned("print", 64 - FILTER_BITS).alias("bit")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[top.column("bit").to_numpy()] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What each document shares with a benchmark: the columns ``keep``, ``n_words``, ``n_hit``, ``items``, ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, A to Z
    lower-cased. ``n_hit`` counts the words inside any occurrence of a window of
    13 words of an item; ``items`` lists the items with such windows, sorted as
    text. A document is contaminated if at least a twentieth of its words are
    hit. Repeated documents each get a row; NULL and empty texts have no words
    and no hits; items without words or id hit nothing.
    """
    windows = materialize(benchmark_windows(benchmark).where("item_id IS NOT NULL"))
    sizes = [r.size for r in windows.select("size").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(print_filter(windows))
    schema = typed(docs, *keep) + (", n_words long, prints array<struct<print: long, size: int, first: int, at: int,"
                                      " words: array<string>>>")

    def run(batches):
        hasher, bits = SpanHasher(), np.frombuffer(wanted.value, np.uint8)
        for rows, data, offsets in text_chunks(batches):
            data = LOWER[data]
            starts, ends, words = find_words(data, offsets, PLAIN_WORDS)
            found = [(size, *select_prints(data, starts, ends, words, hasher, size, bits)) for size in sizes]
            size = np.concatenate([np.zeros(0, np.int64), *(np.full(len(f[1]), f[0]) for f in found)])
            doc, prints, low, high, at = (np.concatenate([np.zeros(0, np.int64), *(f[i].astype(np.int64) for f in found)])
                                          for i in range(1, 6))
            order = np.argsort(doc, kind="stable")
            size, doc, prints, low, high, at = (x[order] for x in (size, doc, prints, low, high, at))
            lists = pa.StructArray.from_arrays(
                [pa.array(prints), pa.array(size.astype(np.int32)), pa.array((low - words[doc]).astype(np.int32)),
                 pa.array((at - low).astype(np.int32)), word_lists(data, starts, ends, low, high - low + size)],
                ["print", "size", "first", "at", "words"])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in keep), pa.array(np.diff(words)),
                 list_column(np.searchsorted(doc, np.arange(len(rows) + 1)), lists)], [*keep, "n_words", "prints"])

    read = docs.select(*(c for c in keep if c != "text"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
    read = materialize(read.withColumn("row", F.monotonically_increasing_id()))
    # Equal windows of many items are compared once.
    distinct = windows.select("print", "size", "offset", "words").distinct()
    start = F.col("at") - F.col("offset")
    hits = (read.where(F.size("prints") > 0).select("row", F.explode("prints").alias("p")).select("row", "p.*")
            .join(distinct.withColumnRenamed("words", "window"), ["print", "size"])
            .where((start >= 0) & (start + F.col("size") <= F.size("words")))
            .where(F.slice("words", start + 1, F.col("size")) == F.col("window"))
            .select("row", (F.col("first") + start).alias("begin"), "size", "window"))
    covered = (hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("begin", "size"))).alias("spans"))
               .select("row", F.aggregate(
                   "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
                   lambda done, s: F.struct(
                       F.greatest(done["end"], s["begin"] + s["size"]).alias("end"),
                       (done["hit"] + F.greatest(F.lit(0), s["begin"] + s["size"] - F.greatest(done["end"], s["begin"])))
                       .alias("hit")),
                   lambda done: done["hit"]).alias("n_hit")))
    items = (hits.select("row", "window").distinct()
             .join(windows.select("item_id", F.col("words").alias("window")).distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (read.drop("prints").join(covered, "row", "left").join(items, "row", "left")
            .select(*keep, "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))

