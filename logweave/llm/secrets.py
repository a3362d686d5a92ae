"""Secret scans: fixed patterns, and a battery of randomness tests for keys without a known form.

Long unbroken strings are tested in their inferred encoding: chi-squared for an
even use of the alphabet, runs above and below its middle, and correlation of
neighbours.  A string that passes is weighed against ordinary text: its p-value is
its likelihood under the letter pairs of the corpus's words over that of a random
string.  Ordinary text gets a ratio of p or less with a probability of at most p,
so each string has a p-value of its own, however few there are; the share of false
finds is then held below a level over the whole corpus.  A null text is empty and
has no spans.  Repeated rows are scanned one by one and get the same spans.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.words import COUNT_BYTES, slices, text_bytes, word_bounds

ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")  # "=" only as padding, so a value is tested without its name

# Alphabets by encoding, in the order in which they are tried.
ENCODINGS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
CELLS = 9
LONG = 20
# Random strings score higher than this about once in 10,000.
MOST_SCORE = 27.9
MOST_CELL = 700  # p-values are kept as whole negative logarithms
SPAN = "kind string, start int, end int"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal strings, by start."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: s[1])


def randomness(string: str) -> float:
    """Fisher's combination of the three tests: low if the string looks random in its encoding."""
    body = string.rstrip("=")
    alphabet = next((a for a in ENCODINGS.values() if set(body) <= set(a)), None)
    if alphabet is None or len(body) < 8:
        return 999.0
    n, size = len(body), len(alphabet)
    values = np.array([alphabet.index(c) for c in body])
    expected = np.bincount(np.arange(size) * CELLS // size, minlength=CELLS) * n / size
    half = ((np.bincount(values * CELLS // size, minlength=CELLS) - expected) ** 2 / expected).sum() / 2
    even = math.exp(-half) * sum(half**k / math.factorial(k) for k in range((CELLS - 1) // 2))
    high = values >= size / 2
    up, down = int(high.sum()), int(n - high.sum())
    if not up or not down:
        return 999.0
    runs, mean = 1 + np.count_nonzero(high[1:] != high[:-1]), 1 + 2 * up * down / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = values - (size - 1) / 2
    serial = (centred[1:] * centred[:-1]).sum() / ((size**2 - 1) / 12 * math.sqrt(n - 1))
    tails = [even, math.erfc(abs(runs - mean) / spread / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2))]
    return -2 * sum(math.log(max(p, 1e-12)) for p in tails)


def count_pairs(docs: DataFrame) -> np.ndarray:
    """How often each ASCII character follows each in words; long ones with a digit may be keys and are left out."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, _ = word_bounds(data, offsets)
            digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
            kept = (ends - starts < LONG) | (digits[ends] == digits[starts])
            follows = np.zeros(len(data) + 1, np.int8)  # whether a character and the one before it are in one kept word
            np.add.at(follows, starts[kept] + 1, 1)
            np.add.at(follows, ends[kept], -1)
            at = np.flatnonzero(np.cumsum(follows[:-1], dtype=np.int8))
            at = at[(data[at] < 128) & (data[at - 1] < 128)]
            n = np.bincount(data[at - 1].astype(np.int64) * 128 + data[at], minlength=128 * 128)
            pairs = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int32()), "n": pa.array(n[pairs], pa.int64())})

    found = docs.select("text").mapInArrow(task, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most 128 * 128
    counts = np.zeros(128 * 128)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(128, 128)


def text_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character after each; single characters stand in where pairs are few, and none is impossible."""
    seen = counts.sum(1, keepdims=True)
    single = (counts.sum(0) + 1) / (counts.sum() + 128)
    share = 0.9 * seen / (seen + 500)
    return np.log(share * counts / np.maximum(seen, 1) + (0.98 - share) * single + 0.02 / 128)


def evidence(string: str, model: np.ndarray) -> int:
    """The negative logarithm of the string's p-value, rounded down; 0 if it does not look random."""
    if randomness(string) > MOST_SCORE:
        return 0
    body = string.rstrip("=")
    size = next(len(a) for a in ENCODINGS.values() if set(body) <= set(a))
    codes = np.frombuffer(body.encode(), np.uint8)
    ratio = -model[codes[:-1], codes[1:]].sum() - (len(body) - 1) * math.log(size) - math.log(len(ENCODINGS))
    return int(min(max(ratio, 0), MOST_CELL))


def scan(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Per document its known spans, and the further candidates with their evidence as ``cell``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    known_type = pa.list_(pa.struct(span))
    open_type = pa.list_(pa.struct([*span, ("cell", pa.int32())]))

    def unknown(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
        starts, reach = [s for _, s, _ in known], [0, *accumulate((e for _, _, e in known), max)]
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            if reach[bisect_left(starts, end)] <= start:
                yield {"kind": "random", "start": start, "end": end, "cell": evidence(m[0], model)}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, further = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = known_spans(text)
                known.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
                further.append(list(unknown(text, spans)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "known": pa.array(known, known_type),
                                              "further": pa.array(further, open_type)})

    return docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, known array<struct<kind string, start int, end int>>, "
              "further array<struct<kind string, start int, end int, cell int>>")


def least_evidence(scanned: DataFrame, level: float = 0.05) -> int:
    """The lowest cell that counts as random: Benjamini-Hochberg over all candidates."""
    cells = {r["cell"]: r["count"] for r in scanned.select(F.explode("further.cell").alias("cell")).groupBy("cell").count().collect()}
    total, seen, limit = sum(cells.values()), 0, MOST_CELL + 1
    for cell in sorted(cells, reverse=True):
        seen += cells[cell]
        if math.exp(-cell) <= level * seen / total:
            limit = cell
    return max(limit, 1)


def find_secrets(docs: DataFrame, level: float = 0.05) -> DataFrame:
    """``(doc_id, known, random)``: the spans of fixed patterns and those of random strings, as code points."""
    scanned = stored(scan(docs, text_model(count_pairs(docs))), "candidates")
    limit = least_evidence(scanned, level)
    random = F.filter("further", lambda s: s["cell"] >= limit)
    plain = F.transform(random, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select("doc_id", "known", plain.alias("random"))
