"""Wavelet matrix: a token sequence as bit-planes that answer access, count and lookup.

Tokens become codes by falling frequency, so high planes are nearly empty and
compress well.  Plane by plane, from the highest bit, codes with a 0 move in front
of those with a 1; ones are counted ahead of every ``BLOCK`` bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512


class Wavelet(NamedTuple):
    """``planes[k]`` holds packed bits, ``ranks[k]`` the ones before each block, ``zeros[k]`` the number of 0 bits."""

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray
    zeros: np.ndarray

    def ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Number of 1 bits before each position of a plane."""
        at = np.asarray(at, np.int64)
        block = at // BLOCK
        span = (block * BLOCK // 8)[..., None] + np.arange(BLOCK // 8)
        bits = np.unpackbits(self.planes[plane][span], axis=-1)
        return self.ranks[plane][block] + (bits * (np.arange(BLOCK) < (at % BLOCK)[..., None])).sum(-1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given positions."""
        at, code = np.asarray(at, np.int64), np.zeros(np.shape(at), np.int64)
        for k in range(len(self.planes)):
            bit = (self.planes[k][at // 8] >> (7 - at % 8).astype(np.uint8)) & 1
            ones = self.ones(k, at)
            at = np.where(bit, self.zeros[k] + ones, at - ones)
            code = code << 1 | bit
        return self.alphabet[code]

    def _range(self, token: int) -> tuple[int, int, int] | None:
        found = np.flatnonzero(self.alphabet == token)
        if not len(found) or not self.length:
            return None
        code, low, high = int(found[0]), 0, self.length
        for k in range(len(self.planes)):
            below, above = self.ones(k, np.array([low, high]))
            if code >> (len(self.planes) - 1 - k) & 1:
                low, high = int(self.zeros[k] + below), int(self.zeros[k] + above)
            else:
                low, high = int(low - below), int(high - above)
        return code, low, high

    def count(self, token: int) -> int:
        """How often the token occurs."""
        found = self._range(token)
        return found[2] - found[1] if found else 0

    def locate(self, token: int) -> np.ndarray:
        """Every position of the token, ascending: its run in the last order, traced back up by select."""
        found = self._range(token)
        if not found:
            return np.zeros(0, np.int64)
        code, low, high = found
        at = np.arange(low, high)
        for k in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[k], count=self.length)
            one = code >> (len(self.planes) - 1 - k) & 1
            at = np.flatnonzero(bits == one)[at - (self.zeros[k] if one else 0)]
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing one plane's reordering after the other."""
        code = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[k], count=self.length).view(bool)
            above = np.empty_like(code)
            above[~bits] = code[:self.zeros[k]]
            above[bits] = code[self.zeros[k]:] | code.dtype.type(1 << (len(self.planes) - 1 - k))
            code = above
        return self.alphabet[code] if self.length else np.zeros(0, self.alphabet.dtype)


def build(tokens: np.ndarray) -> Wavelet:
    """The wavelet matrix of a sequence of token ids."""
    times = np.bincount(tokens)
    alphabet = np.argsort(-times, kind="stable")[:np.count_nonzero(times)].astype(np.uint32)
    depth = max(1, int(len(alphabet) - 1).bit_length()) if len(alphabet) else 1
    code_of = np.zeros(len(times), np.uint16 if depth <= 16 else np.uint32)
    code_of[alphabet] = np.arange(len(alphabet))
    code = code_of[tokens] if len(tokens) else np.zeros(0, np.uint16)
    blocks = len(tokens) // BLOCK + 1
    planes, ranks, zeros = np.zeros((depth, blocks * BLOCK // 8), np.uint8), np.zeros((depth, blocks), np.uint32), []
    for k in range(depth):
        bits = (code >> (depth - 1 - k) & 1).astype(bool)
        packed = np.packbits(bits)
        planes[k, :len(packed)] = packed
        ranks[k, 1:] = np.cumsum(np.bitwise_count(planes[k]).reshape(blocks, -1).sum(1, dtype=np.int64))[:-1]
        code = np.concatenate([code[~bits], code[bits]])
        zeros.append(len(bits) - int(np.count_nonzero(bits)))
    return Wavelet(len(tokens), alphabet, planes, ranks, np.array(zeros, np.int64))


def pack(w: Wavelet) -> dict[str, bytes]:
    """The arrays as little-endian bytes, by column of a stored shard."""
    return {"alphabet": w.alphabet.astype("<u4").tobytes(), "planes": w.planes.tobytes(),
            "ranks": w.ranks.astype("<u4").tobytes(), "zeros": w.zeros.astype("<i8").tobytes()}


def unpack(length: int, alphabet: bytes, planes: bytes, ranks: bytes, zeros: bytes) -> Wavelet:
    depth = len(zeros) // 8
    return Wavelet(length, np.frombuffer(alphabet, "<u4"), np.frombuffer(planes, np.uint8).reshape(depth, -1),
                   np.frombuffer(ranks, "<u4").reshape(depth, -1), np.frombuffer(zeros, "<i8"))
