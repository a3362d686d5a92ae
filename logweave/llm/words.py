"""Splitting Arrow batches of texts into words with numpy, without a Python object per word.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Texts are handled in slices of about this many bytes, so a task's memory does not follow the batch size.
SLICE_BYTES = 2 << 20
# Word counts leave a task once for each slice, so larger ones shuffle less.
COUNT_BYTES = 16 << 20


class Words(NamedTuple):
    """The words of several texts: ``vocabulary[codes[ptr[i]:ptr[i + 1]]]`` are those of text ``i``."""

    codes: np.ndarray
    vocabulary: pa.Array
    ptr: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset at which each text starts (and the last ends)."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string array over adjacent spans of ``data``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(WHITE[data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    starts = np.flatnonzero(first[:-1])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` first turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    starts, ends, ptr = word_bounds(data, offsets)
    kept = data[~WHITE[data]]
    spans = np.concatenate([[0], np.cumsum(ends - starts)])
    encoded = as_strings(LOWER[kept] if lower else kept, spans).dictionary_encode()
    return Words(encoded.indices.to_numpy(), encoded.dictionary, ptr)


def slices(batches: Iterator[pa.RecordBatch], texts=lambda batch: batch.column("text"),
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``texts`` hold about ``size`` bytes; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()  # idle workers keep their memory otherwise


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each input bit reaches all output bits (a bijection)."""
    x = np.asarray(x).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Odd multipliers that give each place of a word window its own weight.
PLACES = mix(np.arange(1, 65)) | np.uint64(1)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` adjacent word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total += words[j:j + n] * PLACES[j]
    return mix(total)


def owners(ptr: np.ndarray) -> np.ndarray:
    """For every word, the index of the text it belongs to."""
    return np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))
