"""Token ids of many texts, with each distinct stretch of text encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rosterflow.llm.texts import SpanHasher, gather

#: Stretches remembered within a task; beyond it the memory starts afresh.
REMEMBERED = 2_000_000


class SpanCodes:
    """Remembers the ids of byte stretches that a tokenizer treats independently of their surroundings.

    ``encode`` takes stretches as one byte array with n + 1 offsets and returns
    all ids and the number of ids of each stretch.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode, self.hasher = encode, SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all these stretches in order, and how many each has."""
        if len(self.known) > REMEMBERED:
            self._forget()
        hashes, where, back = np.unique(self.hasher.words(data, starts, ends),
                                        return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            where = where[new]
            size = ends[where] - starts[where]
            ids, count = self.encode(gather(data, starts[where], size), np.concatenate(([0], np.cumsum(size))))
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.first, self.count = np.insert(self.first, at[new], first), np.insert(self.count, at[new], count)
            at = np.searchsorted(self.known, hashes)
        at = at[back]
        return gather(self.ids, self.first[at], self.count[at]), self.count[at]
