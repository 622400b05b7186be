"""SentencePiece encoding of merge-type models by a prefix table, and decoding.

For every prefix of a text, the encoding of that prefix ends in one certain
token. Of the tokens that end there (found by a walk through a tree of all
pieces), it is the only one that can stand after the last token of the text
before it: two tokens can be neighbours if no merge across their border comes
before the merges that made them. The ids then follow backwards from the end.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.spans import SpanCodes
from rosterflow.llm.texts import gather, list_column, row_groups, shipped, text_chunks, typed

SPACE = "▁"
#: Stretches of more characters, and those with several spaces, are merged one pair at a time.
LONG = 64
UNKNOWN = -1


class Lookup:
    """Values by pairs of small numbers, as a hash table that answers whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.fromiter((a << 32 | b for a, b in pairs), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        self.mask = (1 << max(4, (4 * len(pairs)).bit_length())) - 1
        self.keys, self.values = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, -1, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(self.mask)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The value of each pair, or -1."""
        keys = (a.astype(np.int64) << 32) | b
        slot = self._slot(keys)
        out = self.values[slot]
        other = np.flatnonzero((self.keys[slot] != keys))
        out[other] = -1
        other = other[self.keys[slot[other]] >= 0]
        while len(other):
            slot[other] = (slot[other] + 1) & self.mask
            held = self.keys[slot[other]]
            hit = held == keys[other]
            out[other[hit]] = self.values[slot[other[hit]]]
            other = other[~hit & (held >= 0)]
        return out


class PieceModel:
    """The pieces of a merge-type SentencePiece model without text normalisation."""

    def __init__(self, path: str, encodes: bool = True):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.proto = open(path, "rb").read()
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.proto)
        normal, rules = model.normalizer_spec, model.trainer_spec
        if (rules.model_type != rules.BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces
                or not normal.add_dummy_prefix or not rules.byte_fallback):
            raise ValueError("only merge-type models with byte fallback and plain text are supported")
        kind = model.SentencePiece
        library = SentencePieceProcessor(model_proto=self.proto)
        self.end_id = library.eos_id()
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece reaches over a space")
        self.score = {p: model.pieces[i].score for p, i in self.ids.items()}
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [b""] * len(model.pieces)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.surface[i] = bytes([b])
        if encodes:
            self._build()

    def merge(self, text: str) -> list[str]:
        """Merge the best pair of neighbours, leftmost first, until none is left."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(parts) and (joined := parts[i] + parts[j]) in self.score:
                heapq.heappush(heap, (-self.score[joined], i, j, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, joined = heapq.heappop(heap)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def _build(self) -> None:
        """The tree of pieces, and how each piece came about: its last merge and the rank of that."""
        n = len(self.surface)
        self.rank = np.full(n, -1, np.int64)
        ranked = sorted((p for p in self.ids if len(p) > 1), key=lambda p: (-self.score[p], self.ids[p]))
        for r, p in enumerate(ranked):
            self.rank[self.ids[p]] = r
        self.left, self.right = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
        joins, reachable = {}, {p for p in self.ids if len(p) == 1}
        for p in sorted(ranked, key=len):
            halves = [(p[:i], p[i:]) for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids]
            joins |= {(self.ids[a], self.ids[b]): self.ids[p] for a, b in halves}
            if self.merge(p) == [p]:
                reachable.add(p)
                # The last merge of a piece joins what is there without the piece itself.
                score = self.score.pop(p)
                a, b = self.merge(p)
                self.score[p] = score
                self.left[self.ids[p]], self.right[self.ids[p]] = self.ids[a], self.ids[b]
        self.joins = Lookup(joins)
        nodes, steps = {"": 0}, {}
        for p in sorted(reachable):
            for i in range(1, len(p) + 1):
                if p[:i] not in nodes:
                    nodes[p[:i]] = len(nodes)
                    steps[nodes[p[:i - 1]], ord(p[i - 1])] = nodes[p[:i]]
        self.steps = Lookup(steps)
        self.node_piece = np.full(len(nodes), -1, np.int32)
        for p in reachable:
            self.node_piece[nodes[p]] = self.ids[p]

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoding of both texts together is just these two tokens.

        Undoes the merges inside both tokens, latest first. At each border that
        stood there at some time, a merge across it must not have come first.
        """
        fits = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[at].astype(np.int64), b[at].astype(np.int64)
        never = np.iinfo(np.int64).max
        # Rank of the next merge on either side of the border; the left one wins a tie against the border, the right one loses.
        limit, from_left = np.full(len(at), never), np.zeros(len(at), bool)
        while len(at):
            across = self.joins(a, b)
            rank = np.where(across >= 0, self.rank[across], never)
            bad = (across >= 0) & ((rank < limit) | ((rank == limit) & ~from_left))
            fits[at[bad]] = False
            left, right = self.rank[a], self.rank[b]
            go = ~bad & ((left >= 0) | (right >= 0))
            at, a, b, left, right = at[go], a[go], b[go], left[go], right[go]
            from_left = left > right
            limit = np.maximum(left, right)
            a, b = np.where(from_left, self.right[a], a), np.where(from_left, b, self.left[b])
        return fits

    def encode_spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches that start with a space or can't merge with what stands before."""
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[codes == 32] = ord(SPACE)
        lead = (data & 0xC0) != 0x80
        at = np.concatenate(([0], np.cumsum(lead)))[offsets]
        size = np.diff(at)
        place = np.arange(len(codes)) - np.repeat(at[:-1], size)
        word = np.repeat(np.arange(len(size)), size)
        spaces = np.bincount(word[codes == ord(SPACE)], minlength=len(size)) if len(codes) else np.zeros(len(size))
        plain = ((size <= LONG) & (spaces <= 1))[word] if len(codes) else np.zeros(0, bool)

        # Every piece that stands somewhere, by the place in its stretch where it ends.
        start = np.flatnonzero(plain)
        node, found, length = np.zeros(len(start), np.int64), [], 0
        last = np.full(len(codes), UNKNOWN, np.int64)
        room = at[1:][word]
        while len(start):
            node = self.steps(node, codes[start + length])
            length += 1
            start, node = start[node >= 0], node[node >= 0]
            piece = self.node_piece[node]
            whole = piece >= 0
            found.append((start[whole], np.full(whole.sum(), length), piece[whole]))
            more = start + length < room[start]
            start, node = start[more], node[more].astype(np.int64)
        long = np.ones(len(codes), np.int64)
        if found:
            start, length, piece = (np.concatenate(x) for x in zip(*found))
            end = place[start] + length
            order = np.argsort(end.astype(np.uint8), kind="stable")
            start, length, piece, end = start[order], length[order], piece[order], end[order]
            cuts = np.flatnonzero(np.diff(end, prepend=0, append=LONG + 1))
            for i, j in zip(cuts[:-1], cuts[1:]):
                s, n, p = start[i:j], length[i:j], piece[i:j]
                before = np.where(place[s] > 0, last[s - 1], UNKNOWN)
                fits = self.neighbours(before, p)
                last[s[fits] + n[fits] - 1], long[s[fits] + n[fits] - 1] = p[fits], n[fits]

        # Back from the end of each stretch.
        used = np.zeros(len(codes), bool)
        here = at[1:][(size > 0)] - 1
        here = here[plain[here]] if len(codes) else here
        while len(here):
            used[here] = True
            before = here - long[here]
            here = before[place[here] >= long[here]]
        for w in np.flatnonzero((size > LONG) | (spaces > 1)):
            i = at[w]
            for part in self.merge("".join(map(chr, codes[at[w]:at[w + 1]]))):
                i += len(part)
                used[i - 1], last[i - 1] = True, self.ids.get(part, UNKNOWN)

        # A character without a piece gives the ids of its bytes.
        where = np.flatnonzero(used)
        token = last[where]
        first_byte = np.flatnonzero(lead)
        width = np.diff(first_byte, append=len(data))
        count = np.where(token < 0, width[where], 1)
        ids = np.repeat(token, count)
        lost = token < 0
        ids[ids < 0] = self.byte_ids[gather(data, first_byte[where[lost]], width[where[lost]])]
        return ids, np.bincount(word[where], count, len(size)).astype(np.int64)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``tokens``: the ids of each whole text, then the end id.

    The ids equal those of the sentencepiece library without sampling. A NULL or
    empty text has the end id only. Other columns are ignored, and repeated rows
    each give one.
    """
    model = shipped(docs.sparkSession, PieceModel(model_path))

    def run(batches):
        pieces = model()
        codes = SpanCodes(pieces.encode_spans)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        # A character that never follows another in a piece starts a stretch of its own.
        fresh = np.zeros(256, bool)
        inside = {c for p in pieces.ids for c in p[1:]}
        fresh[[b for b in range(128) if chr(b) not in inside and b != 32]] = True

        def spaced(batch):
            text = pc.replace_substring(pc.fill_null(batch.column("text").cast(pa.large_string()), ""), SPACE, " ")
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_join_element_wise(nothing, text, space)],
                                              ["doc_id", "text"])

        for batch in batches:
            # Copies of texts are made for a few rows at a time.
            parts = (batch.slice(i, 200) for i in range(0, batch.num_rows, 200))
            for rows, data, offsets in text_chunks(spaced(p) for p in parts):
                before = np.concatenate(([0], data[:-1]))
                start = ((data == 32) & (before != 32)) | fresh[data]
                start[offsets[:-1]] = True
                starts = np.flatnonzero(start)
                ids, count = codes(data, starts, np.append(starts[1:], len(data)))
                # Each text was given a space in front; an empty one has nothing else.
                empty = np.diff(offsets) == 1
                at = np.concatenate(([0], np.cumsum(count)))[np.searchsorted(starts, offsets)]
                keep = np.repeat(~empty, np.diff(at))
                size = np.where(empty, 0, np.diff(at)) + 1
                ends = np.cumsum(size)
                out = np.full(ends[-1], pieces.end_id, np.int32)
                body = np.ones(len(out), bool)
                body[ends - 1] = False
                out[body] = ids[keep]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), list_column(np.concatenate(([0], ends)), pa.array(out))], ["doc_id", "tokens"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, typed(docs, "doc_id") + ", tokens array<int>"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, the text that the ids in ``tokens`` stand for, as the sentencepiece library decodes it."""
    model = shipped(encoded.sparkSession, PieceModel(model_path, encodes=False))

    def run(batches):
        from sentencepiece import SentencePieceProcessor

        pieces = model()
        library, surface = SentencePieceProcessor(model_proto=pieces.proto), pieces.surface
        flat = np.frombuffer(b"".join(surface), np.uint8)
        size = np.array([len(s) for s in surface])
        first = np.cumsum(size) - size
        for batch in batches:
            tokens = batch.column("tokens")
            length = np.nan_to_num(tokens.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for i, j in row_groups(np.concatenate(([0], np.cumsum(length))), 1 << 17):
                part = tokens.slice(i, j - i)
                ids = part.flatten().to_numpy()
                data = gather(flat, first[ids], size[ids])
                ends = np.concatenate(([0], np.cumsum(size[ids])))[np.concatenate(([0], np.cumsum(length[i:j])))]
                # The space that encoding put in front goes again.
                full = ends[:-1] < ends[1:]
                front = ends[:-1][full]
                front = front[data[front] == 32]
                keep = np.ones(len(data), bool)
                keep[front] = False
                ends = np.concatenate(([0], np.cumsum(keep)))[ends]
                data = data[keep]
                text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends.astype(np.int64).tobytes()),
                                                        pa.py_buffer(data.tobytes()))
                try:
                    text.validate(full=True)
                except pa.ArrowInvalid:  # bytes that make no character
                    text = pa.array([library.decode(t or []) for t in part.to_pylist()], pa.large_string())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in batch.columns), text.cast(pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, typed(encoded, *encoded.columns) + ", text string")
