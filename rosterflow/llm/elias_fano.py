"""Increasing numbers in little room, searched without unpacking them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def search(first: np.ndarray, last: np.ndarray, wanted: np.ndarray, held_at: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Where each wanted value stands between its ``first`` and ``last``, or -1; values there are in order."""
    out, at = np.full(len(wanted), -1, np.int64), np.arange(len(wanted))
    while len(at := at[(more := first < last)]):
        first, last, wanted = first[more], last[more], wanted[more]
        middle = (first + last) >> 1
        held = held_at(middle)
        same = held == wanted
        out[at[same]] = middle[same]
        first = np.where(held < wanted, middle + 1, first)
        last = np.where(held > wanted, middle, np.where(same, first, last))
    return out


class Pointers:
    """For each node the range of its children, which stand in the order of their parents.

    The numbers of the parents never fall, so they are written in unary: bit
    ``parent + i`` is set for the i-th child, and the children of a node lie
    between two neighbouring zeros. ``zeros`` counts the zeros before each 64
    bits and serves as the index of a search; it follows from the bits, so only
    they need to be stored.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        zeros = np.zeros(len(bits) + 1, np.uint32 if len(bits) < 1 << 26 else np.int64)
        np.cumsum(64 - np.bitwise_count(bits), out=zeros[1:])
        self.zeros = zeros

    @classmethod
    def of(cls, parents: np.ndarray, nodes: int) -> Pointers:
        length = nodes + len(parents) + 1
        flags = np.zeros(-(-length // 64) * 64, np.uint8)
        flags[parents + np.arange(len(parents))] = 1
        return cls(np.packbits(flags, bitorder="little").view("<u8"))

    def sizes(self, nodes: int) -> np.ndarray:
        """How many children each of the first ``nodes`` nodes has."""
        ends = np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little") == 0)[:nodes]
        return np.diff(ends, prepend=-1) - 1

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """The position of the k-th zero, counted from 0; there must be one."""
        word = np.searchsorted(self.zeros, k.astype(self.zeros.dtype), "right") - 1
        left = (k - self.zeros[word]).astype(np.int64)
        holes = ~self.bits[word]
        at = np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(holes & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = left >= count
            left -= np.where(beyond, count, 0)
            at += np.where(beyond, step, 0)
            holes = np.where(beyond, holes >> np.uint64(step), holes)
        return 64 * word + at

    def range(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first child of each node, and the one after its last."""
        start = np.where(nodes > 0, self._zero(np.maximum(nodes - 1, 0)) + 1, 0)
        # The children end at the next zero, mostly within the same 64 bits.
        shift = start & 63
        ones = self.bits[start >> 6] >> shift.astype(np.uint64)
        size = np.bitwise_count(ones & ~(ones + np.uint64(1))).astype(np.int64)
        beyond = np.flatnonzero(size + shift == 64)
        size[beyond] = self._zero(nodes[beyond]) - start[beyond]
        return start - nodes, start - nodes + size


class Marked:
    """Some positions of a sequence, a bit for each, and how many are marked before each 64 of them."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.before = np.zeros(len(bits) + 1, np.uint32 if len(bits) < 1 << 26 else np.int64)
        np.cumsum(np.bitwise_count(bits), out=self.before[1:])

    @classmethod
    def of(cls, flags: np.ndarray) -> Marked:
        return cls(np.packbits(np.append(flags, np.zeros(-len(flags) % 64, bool)), bitorder="little").view("<u8"))

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether these positions are marked, and how many marked ones stand before each."""
        word, bit = self.bits[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
        return (word & bit) != 0, self.before[at >> 6].astype(np.int64) + np.bitwise_count(word & (bit - np.uint64(1)))

    def find(self, at: np.ndarray) -> np.ndarray:
        """How many marked positions stand before each of these, or -1 for those that aren't marked."""
        marked, before = self.place(at)
        return np.where(marked, before, -1)


class Increasing(Pointers):
    """A strictly increasing sequence of 64-bit numbers in Elias-Fano form.

    The low bytes of each number are stored as they are; the rest of it is the
    node that it belongs to.
    """

    def __init__(self, low: np.ndarray, bits: np.ndarray):
        super().__init__(bits)
        self.low, self.shift = low, np.uint64(8 * low.shape[1])

    @classmethod
    def of(cls, values: np.ndarray) -> Increasing:
        n = len(values)
        span = int(values[-1]) + 1 if n else 1
        size = min(7, max(0, -(-(span // max(n, 1)).bit_length() // 8)))
        low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :size])
        rest = (values >> np.uint64(8 * size)).astype(np.int64)
        tree = Pointers.of(rest, int(rest[-1]) + 1 if n else 0)
        return cls(low, tree.bits)

    def values(self) -> np.ndarray:
        """All numbers, in order."""
        ones = np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little"))
        return (ones - np.arange(len(ones))).astype(np.uint64) << self.shift | self._low(np.arange(len(ones)))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1."""
        out = np.full(len(values), -1, np.int64)
        rest = values >> self.shift
        if not len(self.low):
            return out
        at = np.flatnonzero(rest < np.uint64(self.zeros[-1]))
        low = values[at] & ((np.uint64(1) << self.shift) - np.uint64(1))
        out[at] = search(*self.range(rest[at].astype(np.int64)), low, self._low)
        return out

    def _low(self, index: np.ndarray) -> np.ndarray:
        parts = np.zeros((len(index), 8), np.uint8)
        parts[:, :self.low.shape[1]] = self.low[index]
        return parts.view("<u8").reshape(-1)
