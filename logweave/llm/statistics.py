"""Statistics of whole documents that quality rules and classifiers work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.llm.words import (as_strings, mix, owners, slices, split_words, text_bytes, window_hashes, word_bounds)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["mean_word_length", "symbol_share", "upper_share", "digit_share", "punctuation_share", "exclamation_share",
          "bar_share", "dup_line_share", "repeat_share", "distinct_share", "top_word_share", "words_per_line",
          "white_share", "stop_share", "longest_word"]
SYMBOLS = "#*$%&|<>"
SCHEMA = ", ".join([*(f"{c} bigint" for c in COUNTS), *(f"{c} double" for c in RATIOS)])


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


CLASSES = {
    "symbol": _marks(SYMBOLS), "upper": _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digit": _marks("0123456789"),
    "punctuation": _marks(".,;:!?'\"()-"), "exclamation": _marks("!"), "bar": _marks("|"), "white": _marks(" \t\n\v\f\r"),
    "point": ~((np.arange(256) & 0xC0) == 0x80), "stop": _marks(".?!"),
}


def _sums(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true values between adjacent offsets; none for an empty range."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(hits, offsets[:-1][full], dtype=np.int64)
    return out


def _distinct(owner: np.ndarray, code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per owner, the number of distinct codes and the count of the most frequent one."""
    if not len(code):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    keys = np.sort(owner.astype(np.int64) << 32 | code.astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    runs, of = np.diff(np.append(first, len(keys))), keys[first] >> 32
    top = np.zeros(n, np.int64)
    np.maximum.at(top, of, runs)
    return np.bincount(of, minlength=n), top


def repeated_words(codes: np.ndarray, ptr: np.ndarray, width: int = 5) -> np.ndarray:
    """Per text, the words that lie in a ``width``-word window found at least twice in that text."""
    n = len(ptr) - 1
    of = owners(ptr)
    windows = window_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), width)
    if not len(windows):
        return np.zeros(n, np.int64)
    at = np.flatnonzero(of[:len(windows)] == of[width - 1:])
    keys = mix(windows[at] + mix(of[at] + 1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    steps = np.zeros(len(codes) + 1, np.int32)
    steps[found] += 1
    np.subtract.at(steps, found + width, 1)
    return _sums(np.cumsum(steps[:-1]) > 0, ptr)


def duplicate_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word and how many of those equal an earlier one."""
    n = len(offsets) - 1
    breaks = data == 10
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(breaks) + 1]))
    lengths = np.diff(cuts) - breaks[cuts[1:] - 1] if len(cuts) > 1 else np.zeros(0, np.int64)
    codes = as_strings(data[~breaks], np.concatenate([[0], np.cumsum(lengths)])).dictionary_encode().indices.to_numpy()
    at = np.searchsorted(starts, cuts)
    full = np.diff(at) > 0
    of = (np.searchsorted(offsets, cuts[:-1], "right") - 1)[full]
    lines = np.bincount(of, minlength=n)
    return lines, lines - _distinct(of, codes[full], n)[0]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every statistic of ``COUNTS`` and ``RATIOS`` for each text; all are 0 for an empty one."""
    data, offsets = text_bytes(texts)
    starts, ends, _ = word_bounds(data, offsets)
    words = split_words(texts)
    n, ptr = len(offsets) - 1, words.ptr
    counts = {name: _sums(table[data], offsets) for name, table in CLASSES.items()}
    lines, dup_lines = duplicate_lines(data, offsets, starts)
    distinct, top = _distinct(owners(ptr), words.codes, n)
    n_words, repeats = np.diff(ptr), repeated_words(words.codes, ptr)
    chars = counts["point"] - counts["white"]
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owners(ptr), ends - starts)
    per_word, per_char = np.maximum(n_words, 1), np.maximum(chars, 1)
    shares = {f"{k}_share": counts[k] / per_char for k in ("symbol", "upper", "digit", "punctuation", "exclamation", "bar", "white")}
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": counts["symbol"], "n_dup_lines": dup_lines,
        "n_repeat_words": repeats, "mean_word_length": chars / per_word, **shares,
        "dup_line_share": dup_lines / np.maximum(lines, 1), "repeat_share": repeats / per_word,
        "distinct_share": distinct / per_word, "top_word_share": top / per_word,
        "words_per_line": n_words / np.maximum(lines, 1), "stop_share": counts["stop"] / per_word,
        "longest_word": longest.astype(float),
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row per document with ``doc_id`` and the statistics of its whole text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{c: found[c] for c in [*COUNTS, *RATIOS]}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, {SCHEMA}")


def measured_documents(docs: DataFrame) -> DataFrame:
    """Every document as the struct ``row``, with the statistics of its text beside it, whatever its columns are called."""

    def text(batch: pa.RecordBatch) -> pa.Array:
        return batch.column("row").field("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure(text(batch))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), **{c: found[c] for c in [*COUNTS, *RATIOS]}})

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(task, StructType([rows.schema["row"], *StructType.fromDDL(SCHEMA)]))
