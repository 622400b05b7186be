"""Long byte strings that occur again anywhere in a corpus, and texts without them.

A string of 100 bytes can only repeat if its anchor does: the 24 bytes within it
whose hash is smallest. Windows in a row that share an anchor form a run. Runs
whose whole text repeats are settled by their hash. The few that share an anchor
but not all of their text go, with that text, to a suffix sort that tells
exactly which of their windows occur earlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import (SpanHasher, gather, list_column, mixed, runs, spread, text_chunks, typed,
                                  window_minima)
from rosterflow.session import materialize

LENGTH = 100
ANCHOR = 24

GROUP_BYTES = 1 << 20
RUN = "anchor long, content long, place long, tag int, begin int, windows int, again boolean"
RUN_COLUMNS = ["anchor", "content", "place", "tag", "begin", "windows", "again"]


def find_runs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, length: int):
    """Windows in a row with one anchor: (document, first window, last window, hash of the anchor, hash of all)."""
    anchor = min(ANCHOR, length)
    sums = hasher.sums(data)
    hashes = hasher.every(sums, anchor)
    at = window_minima(hashes, length - anchor + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= offsets[doc + 1]) if len(at) else np.zeros(0, np.int64)
    low, high = runs(at[inside])
    low, high = inside[low], inside[high]
    shape = mixed(((at[low] - low) * length + high - low).astype(np.uint64))
    return doc[low], low, high, hashes[at[low]], hasher.spans(sums, low, high + length) ^ shape


def mark_repeats(anchor, content, place, tag, begin, again) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order runs by anchor, content and place; (order, occurs earlier, shares its anchor with another content)."""
    order = np.lexsort((begin, tag, place, content, anchor, again))
    a, c, done = anchor[order], content[order], again[order]
    new_anchor = np.concatenate(([True], (a[1:] != a[:-1]) | (done[1:] != done[:-1])))[:len(a)]
    new = new_anchor | np.concatenate(([True], c[1:] != c[:-1]))[:len(a)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(a) else order
    # A repeated row of one document is no earlier occurrence.
    same = (place[order] == place[order][first]) & (tag[order] == tag[order][first]) & (begin[order] == begin[order][first])
    group = np.cumsum(new_anchor) - 1
    contents = np.bincount(group, new) if len(a) else np.zeros(0)
    return order, done | ~same, ~done & same & (contents[group] > 1)


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each of these ordered values, the index of the first equal one."""
    at = np.arange(len(ordered))
    at[1:][ordered[1:] == ordered[:-1]] = 0
    return np.maximum.accumulate(at)


def sort_windows(data: np.ndarray, length: int) -> np.ndarray:
    """A bucket number for the ``length`` bytes from each position; equal strings share one.

    Buckets of eight bytes are refined by sorting their members on the bucket
    numbers of a later position, which doubles the depth each time. A number is
    the place of the bucket in suffix order, so refined numbers serve the next
    round, and positions alone in their bucket are left out of it. Positions
    nearer than ``length`` to the end get some number.
    """
    n, depth = len(data), min(8, length)
    padded = np.concatenate((data, np.zeros(length, np.uint8))).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for i in range(depth):
        first = (first << np.uint64(8)) | padded[i:i + n]
    bucket = np.full(n + length, n, np.int64)
    order = np.argsort(first)
    bucket[order] = _group_starts(first[order])
    active = np.arange(n)
    while depth < length:
        active = active[np.bincount(bucket[active], minlength=1)[bucket[active]] > 1]
        step = min(depth, length - depth)
        keys = bucket[active] * (n + 1) + bucket[active + step]
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        own = keys // (n + 1)
        bucket[active] = own + _group_starts(keys) - _group_starts(own)
        depth += step
    return bucket[:n]


def earlier_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the windows in a row, within one text, that occur at an earlier position too."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + length <= offsets[doc + 1]) if len(data) else doc
    bucket = sort_windows(data, length)[starts]
    at = np.arange(len(starts))
    first = np.full(len(data) + 1, len(starts))
    np.minimum.at(first, bucket, at)
    again = starts[first[bucket] != at]
    low, high = runs(again - np.arange(len(again)) + doc[again] * (len(data) + 1))
    return again[low], again[high]


def _arrays(batches, names):
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return None
    table = pa.Table.from_batches(batches)
    return [table.column(n).to_numpy() for n in names]


def repeated_spans(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans covered by strings of ``length`` bytes that start earlier as well: place, tag, begin, end.

    ``keyed`` has ``place`` (long), the order of documents, ``tag`` (int), which
    tells documents of one place apart, and ``text``. Spans can overlap.
    """
    def scan(batches):
        hasher = SpanHasher()
        for rows, data, offsets in text_chunks(batches):
            doc, low, high, anchor, content = find_runs(data, offsets, hasher, length)
            place, tag = (rows.column(c).to_numpy()[doc] for c in ("place", "tag"))
            begin, windows = (low - offsets[doc]).astype(np.int32), (high - low + 1).astype(np.int32)
            # Copies within the chunk are settled here, so a frequent passage leaves each chunk once.
            order, again, _ = mark_repeats(anchor, content, place, tag, begin, np.zeros(len(low), bool))
            anchor = np.where(again, mixed(content[order] + order.astype(np.uint64)), anchor[order])
            # Anchors only bring runs together, for which 40 bits do; they take less room than 64.
            anchor = (anchor >> np.uint64(24)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content[order].view(np.int64)),
                 *(pa.array(x[order]) for x in (place, tag, begin, windows)), pa.array(again)], RUN_COLUMNS)

    def settle(batches):
        if (columns := _arrays(batches, RUN_COLUMNS)) is not None:
            anchor, content, place, tag, begin, windows, again = columns
            order, again, unsettled = mark_repeats(anchor, content, place, tag, begin, again)
            keep = again | unsettled
            order, again = order[keep], again[keep]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[order]) for x in (anchor, place, tag, begin, windows)), pa.array(again)],
                ["anchor", "place", "tag", "begin", "windows", "again"])

    found = materialize(spread(keyed.mapInArrow(scan, RUN), "anchor").mapInArrow(
        settle, "anchor long, place long, tag int, begin int, windows int, again boolean"))

    def cut(batches):
        for batch, data, offsets in text_chunks(batches, size=GROUP_BYTES):
            wanted = batch.column("wanted")
            doc = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            fields = wanted.flatten()
            begin, windows = (fields.field(n).to_numpy() for n in ("begin", "windows"))
            size = windows + length - 1
            text = gather(data, offsets[doc] + begin, size)
            yield pa.RecordBatch.from_arrays(
                [fields.field("anchor"), *(batch.column(c).take(pa.array(doc)) for c in ("place", "tag")),
                 fields.field("begin"),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                     None, pa.py_buffer(np.concatenate(([0], np.cumsum(size))).astype(np.int64).tobytes()),
                     pa.py_buffer(text.tobytes())]).cast(pa.binary())],
                ["anchor", "place", "tag", "begin", "piece"])

    def compare(batches):
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches)
        anchor, place, tag, begin = (table.column(c).to_numpy() for c in ("anchor", "place", "tag", "begin"))
        order = np.lexsort((begin, tag, place, anchor))
        # A repeated row of one document brings its pieces twice.
        new = np.logical_or.reduce([np.diff(x[order], prepend=~x[order[:1]]) != 0 for x in (anchor, place, tag, begin)])
        order = order[new]
        # Whole groups of one anchor, together about a million bytes, are sorted at a time.
        cuts = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]))
        size = np.cumsum(pc.binary_length(table.column("piece")).to_numpy()[order])[cuts] // GROUP_BYTES
        cuts = cuts[np.flatnonzero(np.diff(size, prepend=-1))].tolist()
        for first, last in zip(cuts, [*cuts[1:], len(order)]):
            yield compare_group(table.take(pa.array(order[first:last])))

    def compare_group(table):
        place, tag, begin = (table.column(c).to_numpy() for c in ("place", "tag", "begin"))
        pieces = table.column("piece").cast(pa.large_binary()).combine_chunks()
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        low, high = earlier_windows(data, offsets, length)
        doc = np.searchsorted(offsets, low, "right") - 1
        start = begin[doc] + low - offsets[doc]
        return pa.RecordBatch.from_arrays(
            [pa.array(place[doc]), pa.array(tag[doc]), pa.array(start.astype(np.int32)),
             pa.array((start + high - low + length).astype(np.int32))], ["place", "tag", "begin", "end"])

    wanted = (found.where("NOT again").groupBy("place", "tag")
              .agg(F.collect_list(F.struct("anchor", "begin", "windows")).alias("wanted")))
    pieces = keyed.join(wanted, ["place", "tag"]).mapInArrow(
        cut, "anchor long, place long, tag int, begin int, piece binary")
    compared = spread(pieces, "anchor").mapInArrow(compare, "place long, tag int, begin int, end int")
    settled = found.where("again").select("place", "tag", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end"))
    return settled.union(compared)


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ("doc_id",),
                   whole_characters: bool = False) -> DataFrame:
    """Texts without the bytes that repeat an earlier string of ``length`` bytes.

    Returns the columns ``keep``, ``n_bytes``, ``n_removed``, ``spans`` (begin and end of
    each removed stretch, in bytes) and ``kept`` (the remaining bytes, which can
    break a character). Earlier means a smaller ``doc_id``, or an earlier start
    in the same document; strings don't reach over documents. Repeated rows
    count as one document, each with its result; documents with one id and
    different texts follow each other in some fixed order; those without an id
    come last. A NULL text is empty. With ``whole_characters`` a character that a
    repeat covers in part goes as a whole, so that ``kept`` is text again.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    keyed = docs.select(*keep, F.coalesce(F.col("doc_id").cast("long"), last).alias("place"), F.hash(text).alias("tag"),
                        text.alias("text"))
    spans = (repeated_spans(keyed, length).groupBy("place", "tag")
             .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))

    def cut(batches):
        for rows, data, offsets in text_chunks(batches):
            lists = rows.column("spans")
            doc = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            fields = lists.flatten()
            depth = np.zeros(len(data) + len(offsets), np.int32)
            # One more place for each document keeps its end apart from the next one's start.
            for name, by in (("begin", 1), ("end", -1)):
                at = offsets[doc] + fields.field(name).to_numpy()
                for _ in range(3 if whole_characters else 0):  # a character has at most three bytes after its first
                    inner = (at < offsets[doc + 1]) & (data[np.minimum(at, len(data) - 1)] & 0xC0 == 0x80)
                    at = at - by * inner
                np.add.at(depth, at + doc, by)
            gone = np.cumsum(depth) > 0
            low, high = np.flatnonzero(gone[1:] & ~gone[:-1]) + 1, np.flatnonzero(gone[:-1] & ~gone[1:]) + 1
            if len(gone) and gone[0]:
                low = np.concatenate(([0], low))
            ends = offsets[1:] + np.arange(1, len(offsets))
            owner = np.searchsorted(ends, low, "right")
            shift = offsets[owner] + owner
            kept = np.ones(len(gone), bool)
            kept[ends - 1] = False
            kept = data[~gone[:-1][kept[:-1]]] if len(data) else data
            removed = np.bincount(owner, high - low, len(rows)).astype(np.int64)
            size = np.diff(offsets)
            left = np.concatenate(([0], np.cumsum(size - removed)))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in keep), pa.array(size), pa.array(removed),
                 list_column(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.StructArray.from_arrays(
                     [pa.array((low - shift).astype(np.int32)), pa.array((high - shift).astype(np.int32))], ["begin", "end"])),
                 pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(left.astype(np.int32).tobytes()),
                                                               pa.py_buffer(kept.tobytes())])],
                [*keep, "n_bytes", "n_removed", "spans", "kept"])

    return keyed.join(spans, ["place", "tag"], "left").mapInArrow(
        cut, typed(docs, *keep) + ", n_bytes long, n_removed long, spans array<struct<begin: int, end: int>>, kept binary")
