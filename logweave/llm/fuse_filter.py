"""Static binary-fuse filters over 64-bit keys: about 9 bits a key, no false negatives, 0.4 % false positives."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from logweave.llm.words import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    table: np.ndarray

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots, in neighbouring segments, and the fingerprint of each key."""
        h = mix(keys.astype(np.uint64) + np.uint64(self.seed))
        low, mask = mix(h), np.uint64(self.segment - 1)
        first = (h >> np.uint64(32)) * np.uint64(len(self.table) - 2 * self.segment) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ (low & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (low >> np.uint64(24) & mask)
        return np.stack([first, second, third]).astype(np.int64), (low >> np.uint64(56)).astype(np.uint8)

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """True for every stored key, and rarely for another."""
        if not self.segment:
            return np.zeros(len(keys), bool)
        slots, prints = self._slots(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=0) == prints


def build(keys: np.ndarray) -> FuseFilter:
    """A filter over the distinct ``keys``.

    Keys that are alone in one of their slots are peeled off, all at once, until none
    is left; in reverse, each sets that slot so that its three slots give its fingerprint.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 0, np.zeros(0, np.uint8))
    segment = 1 << min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / segment)) - 2) + 2
    for seed in range(1, 1000):
        made = FuseFilter(seed, segment, np.zeros(segments * segment, np.uint8))
        slots, prints = made._slots(keys)
        times = np.bincount(slots.ravel(), minlength=len(made.table))
        which = np.zeros(len(made.table), np.int64)
        np.bitwise_xor.at(which, slots.ravel(), np.tile(np.arange(n), 3))
        layers, free, left = [], np.flatnonzero(times == 1), n
        while len(free):
            found, at = np.unique(which[free], return_index=True)
            layers.append((found, free[at]))
            left -= len(found)
            touched = slots[:, found].ravel()
            np.subtract.at(times, touched, 1)
            np.bitwise_xor.at(which, touched, np.tile(found, 3))
            touched = np.unique(touched)
            free = touched[times[touched] == 1]
        if not left:
            for found, at in reversed(layers):
                made.table[at] = 0
                made.table[at] = prints[found] ^ np.bitwise_xor.reduce(made.table[slots[:, found]], axis=0)
            return made
    raise RuntimeError("no seed spreads these keys")
