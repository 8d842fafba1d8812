"""A binary fuse filter: a fixed set of 64-bit keys in nine bits each.

Every key has three slots in neighbouring segments of one array, and the three
bytes there combine to the key's own mark.  So a key of the set is always found,
and another one about once in 256 times.
"""

from __future__ import annotations

import numpy as np

from tidewire.llm.words import mix


class FuseFilter:
    def __init__(self, seed: int, segment: int, marks: np.ndarray):
        self.seed, self.segment, self.marks = seed, segment, marks

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots and the mark of each key."""
        h = mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))
        begins = np.uint64(len(self.marks) - 2 * self.segment)
        low, segment = np.uint64(self.segment - 1), np.uint64(self.segment)
        first = (h >> np.uint64(32)) * begins >> np.uint64(32)
        slots = np.stack([first, first + segment ^ h >> np.uint64(18) & low, first + segment + segment ^ h & low])
        return slots.astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may belong to the set; all that do are among them."""
        slots, mark = self._places(keys)
        return np.bitwise_xor.reduce(self.marks[slots], axis=0) == mark

    def _fill(self, keys: np.ndarray) -> bool:
        """Find for every key a slot that no later one needs, if that works out."""
        slots, mark = self._places(keys)
        users = np.bincount(slots.ravel(), minlength=len(self.marks))
        owner = np.zeros(len(self.marks), np.int64)  # of a slot with one user
        for s in slots:
            np.bitwise_xor.at(owner, s, np.arange(len(keys)))
        free, order, left = np.flatnonzero(users == 1), [], len(keys)
        while len(free):
            own, at = np.unique(owner[free], return_index=True)
            order.append((own, free[at]))
            left -= len(own)
            for s in slots[:, own]:
                np.subtract.at(users, s, 1)
                np.bitwise_xor.at(owner, s, own)
            touched = np.unique(slots[:, own])
            free = touched[users[touched] == 1]
        for own, slot in reversed(order):
            self.marks[slot] = mark[own] ^ np.bitwise_xor.reduce(self.marks[slots[:, own]], axis=0)
        return not left


def fuse_filter(keys: np.ndarray) -> FuseFilter:
    """A filter of different keys."""
    n = max(2, len(keys))
    segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
    slots = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    size = (max(1, int(np.ceil(slots / segment)) - 2) + 2) * segment
    seed = 0
    while True:
        seed += 1
        made = FuseFilter(seed, segment, np.zeros(size, np.uint8))
        if made._fill(keys):
            return made
