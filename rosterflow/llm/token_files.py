"""Token ids in seekable binary files, one compressed frame a document.

A file holds independent Zstandard frames: one for the ids of each document and
one, the last, for the document ids. Behind them stands a seek table in
Zstandard's seekable format, itself a frame that other readers skip: the sizes
of every frame and a checksum of its content. A reader therefore fetches and
unpacks only the documents it wants.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.spans import SpanCodes
from rosterflow.llm.texts import byte_set, gather, spread, text_chunks

#: Bytes of text whose ids share a file.
FILE_BYTES = 64 << 20
#: Start of a frame to skip, and the end of a seek table, in Zstandard's formats.
SKIPPED, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


class TokenFileWriter:
    """Appends frames to an open binary file and closes with the seek table."""

    def __init__(self, file, width: int):
        import xxhash
        import zstandard

        self.file, self.kind = file, np.dtype(f"<u{width}")
        self.pack, self.sum = zstandard.ZstdCompressor(level=1).compress, xxhash.xxh64_intdigest
        self.table, self.docs = [], []

    def _frame(self, content: bytes) -> None:
        packed = self.pack(content)
        self.table.append((len(packed), len(content), self.sum(content) & 0xFFFFFFFF))
        self.file.write(packed)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self._frame(ids.astype(self.kind).tobytes())

    def close(self) -> None:
        missing = np.array([d is None for d in self.docs], np.uint8)
        ids = np.array([d or 0 for d in self.docs], "<i8")
        self._frame(bytes([self.kind.itemsize]) + ids.tobytes() + missing.tobytes())
        entries = b"".join(struct.pack("<III", *e) for e in self.table)
        self.file.write(struct.pack("<II", SKIPPED, len(entries) + 9) + entries
                        + struct.pack("<IBI", len(self.table), CHECKSUMS, SEEKABLE))


class TokenFile:
    """Reads single documents of a token file: ``docs`` has their ids, ``read(i)`` the tokens of the i-th."""

    def __init__(self, file):
        import xxhash
        import zstandard

        self.file, self.unpack, self.sum = file, zstandard.ZstdDecompressor().decompress, xxhash.xxh64_intdigest
        size = file.seek(0, 2)
        file.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("no seek table with checksums")
        file.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(file.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        head = self._frame(frames - 1)
        self.kind = np.dtype(f"<u{head[0]}")
        ids, missing = np.frombuffer(head[1:8 * frames - 7], "<i8"), head[8 * frames - 7:]
        self.docs = [None if m else d for d, m in zip(ids.tolist(), missing)]

    def _frame(self, i: int) -> bytes:
        packed, size, checksum = self.table[i]
        self.file.seek(int(self.starts[i]))
        content = self.unpack(self.file.read(int(packed)), max_output_size=int(size))
        if len(content) != size or self.sum(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return content

    def read(self, i: int) -> np.ndarray:
        return np.frombuffer(self._frame(i), self.kind).astype("<u4")


class TextTokenizer:
    """A byte-level tokenizer of the tokenizers library that encodes each distinct stretch of text once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError("only byte-level tokenizers that take texts as they are are supported")
        self.library = Tokenizer.from_str(definition)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.codes = SpanCodes(self._encode)
        self.letter = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
        self.sign = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3D, 0x3D), (0x3F, 0x40), (0x5B, 0x60), (0x7D, 0x7D))
        self.after_space = byte_set((0x21, 0x7E), (0xC3, 0xDF))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches with a space in front are encoded many at a time, and told apart by their lengths."""
        text, size = data.tobytes(), np.diff(offsets)
        second = data[np.minimum(offsets[:-1] + 1, len(data) - 1)]
        spaced = (data[offsets[:-1]] == 32) & (size > 1) & self.after_space[second]
        count, parts = np.zeros(len(size), np.int64), []
        order = np.concatenate((np.flatnonzero(spaced), np.flatnonzero(~spaced)))
        spans = [text[a:b] for a, b in zip(offsets[order].tolist(), offsets[order + 1].tolist())]
        many = int(spaced.sum())
        for i in range(0, many, 1000):
            j = min(i + 1000, many)
            ids = np.array(self._ids([b"".join(spans[i:j]).decode()])[0])
            ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum(size[order[i:j]])) + 1
            count[order[i:j]] = np.diff(ends, prepend=0)
            parts.append(ids)
        single = self._ids([s.decode() for s in spans[many:]])
        count[order[many:]] = [len(s) for s in single]
        ids = np.concatenate([np.zeros(0, np.int64), *parts, *(np.array(s, np.int64) for s in single)])
        # Back to the order in which they were given.
        first = np.empty(len(size), np.int64)
        first[order] = np.cumsum(count[order]) - count[order]
        return gather(ids, first, count), count

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of these texts, and n + 1 offsets by text.

        A text is cut where the tokenizer's own word pattern always ends a word:
        before a space and a visible character, between a letter or digit and a
        sign, and around a single line end.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        before, after = np.roll(data, 1), np.roll(data, -1)
        visible = byte_set((0x21, 0x7E))
        start = (((data == 32) & self.after_space[after]) | (self.sign[data] & self.letter[before])
                 | ((data == 10) & visible[before]) | (self.letter[data] & (before == 10) & visible[np.roll(data, 2)]))
        start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(start)
        ids, count = self.codes(data, starts, np.append(starts[1:], len(data)))
        return ids, np.concatenate(([0], np.cumsum(count)))[np.searchsorted(starts, offsets)]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of all whole texts, each with ``end_id`` behind, in ascending ``doc_id`` order.

    ``folder`` must be one that all executors reach. Its table ``files`` lists
    the files in order; an interrupted task leaves at most a file that isn't
    listed. Documents without an id come first; equal ids are ordered by their
    texts' hash. A NULL or empty text has the end id only.
    """
    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_path, encoding="utf-8").read())

    def run(batches):
        from pyarrow.fs import FileSystem

        tokenizer = TextTokenizer(definition.value)
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name, tokens = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = TokenFileWriter(file, 2 if max(len(tokenizer.size), end_id) <= 1 << 16 else 4)
            for rows, data, offsets in text_chunks(batches, size=1 << 20):
                ids, at = tokenizer(data, offsets)
                for doc_id, i, j in zip(rows.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    writer.add(doc_id, np.append(ids[i:j], end_id))
                tokens += len(ids) + len(rows)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "tokens": [tokens]})

    (text.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, "part long, name string, tokens long").write.parquet(f"{folder}/files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row a file: the only table here that is read in one piece.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", "name", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{path}/{name}") as opened:
                    file = TokenFile(opened)
                    for first in range(0, len(file.docs), 1000):
                        docs = file.docs[first:first + 1000]
                        tokens = [file.read(i) for i in range(first, first + len(docs))]
                        count = np.array([len(t) for t in tokens])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs, pa.int64()), pa.array(start + np.cumsum(count) - count), pa.array(count),
                             pa.array([t.tobytes() for t in tokens], pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])
                        start += int(count.sum())

    return spread(files, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
