"""SentencePiece BPE encoding and decoding of whole texts with numpy merge rounds.

Texts are cut where no piece can span, the distinct parts of a batch are encoded
together, and each document gathers the ids of its parts.  A round finds every
part's best pair, merges all its occurrences from the left and drops finished
parts, until no pair is left.  Parts in which equal scores compete, or in which a
merge opens a better pair, are merged one pair at a time by a priority queue.

Supports BPE models with byte fallback, identity normalisation and a leading
blank; others are refused.  A null text counts as empty and has only the end id.
Repeated rows are encoded one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweave.llm.words import SLICE_BYTES, as_strings, slices, text_bytes

BLANK = "▁"
NEVER = np.int64(1 << 40)


class PieceModel:
    """Pieces, scores and merge table of a model, in arrays that tasks can share."""

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], byte_ids: list[int], end_id: int):
        self.pieces, self.byte_ids, self.end_id = pieces, np.array(byte_ids, np.int32), end_id
        self.ids = {p: i for i, p in enumerate(pieces) if normal[i]}
        if any(c not in self.ids for p in self.ids for c in p) or any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("every character of a piece must be a piece, and blanks may only lead a piece")
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in self.ids.values()}, reverse=True))}
        self.rank = np.array([order.get(s, len(order)) for s in scores], np.int64)
        merges = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        ranks, times = np.unique(self.rank[np.unique(self.merged)], return_counts=True)
        self.shared_ranks = ranks[times > 1]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file on the driver; tasks get the arrays."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256 or model.decode(model.encode(" a  b ")) != " a  b ":
            raise ValueError("only models with byte fallback that keep all blanks are supported")
        normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], normal, byte_ids, model.eos_id())

    @cached_property
    def characters(self) -> np.ndarray:
        """Piece id by code point; code points without a piece get an id beyond the pieces."""
        table = np.arange(0x110000, dtype=np.int64) + len(self.pieces)
        single = [(ord(p), i) for p, i in self.ids.items() if len(p) == 1]
        table[[c for c, _ in single]] = [i for _, i in single]
        return table

    @cached_property
    def surfaces(self) -> pa.Array:
        """The bytes that each id stands for in decoded text."""
        texts = [p.replace(BLANK, " ").encode() if p in self.ids else b"" for p in self.pieces]
        for value, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([value])
        return pa.array(texts, pa.large_binary())

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the piece that two neighbours make, or ``NEVER``; and its id."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = self.pairs[at] == keys
        piece = np.where(known, self.merged[at], 0)
        return np.where(known, self.rank[piece], NEVER), piece


def merge_one_by_one(model: PieceModel, symbols: list[int]) -> list[int]:
    """Merge the best pair, leftmost first among equals, until none is left."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    table = dict(zip(model.pairs.tolist(), model.merged.tolist(), strict=True))
    queue: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(symbols) and (piece := table.get(symbols[i] << 32 | symbols[after[i]])) is not None:
            heapq.heappush(queue, (int(model.rank[piece]), i, symbols[i], symbols[after[i]]))

    for i in range(len(symbols)):
        offer(i)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = table[left << 32 | right], -1, after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [s for s in symbols if s >= 0]


def _points(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all parts with blanks as the blank symbol, and each part's start."""
    data, offsets = text_bytes(parts)
    leads = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(leads)])[offsets]
    points[points == 32] = ord(BLANK)
    return points, starts


def encode_parts(model: PieceModel, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all (non-empty) parts in a row, and the start of each part's ids."""
    points, starts = _points(parts)
    symbols = model.characters[points]
    of = np.repeat(np.arange(len(parts)), np.diff(starts))
    first_symbols, first_starts = symbols, starts
    done_symbols, done_of, single = [], [], np.zeros(len(parts), bool)
    rank, piece = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int64)
    inner = np.flatnonzero(of[:-1] == of[1:])
    rank[inner], piece[inner] = model.pair(symbols[inner], symbols[inner + 1])
    while len(symbols):
        heads = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        lengths = np.diff(np.append(heads, len(of)))
        least = np.minimum.reduceat(rank, heads)
        single[of[heads[np.isin(least, model.shared_ranks)]]] = True
        active = np.repeat((least < NEVER) & ~single[of[heads]], lengths)
        done_symbols.append(symbols[~active])
        done_of.append(of[~active])
        best = np.repeat(least, lengths)[active]
        symbols, of, rank, piece = symbols[active], of[active], rank[active], piece[active]
        hit = np.flatnonzero(rank == best)
        if not len(hit):
            break
        # Of overlapping occurrences, such as in "aaaa", every other one from the left is merged.
        run = np.maximum.accumulate(np.where(np.concatenate([[True], np.diff(hit) != 1]), np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
        symbols[hit] = piece[hit]
        stays = np.ones(len(symbols), bool)
        stays[hit + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[hit] = True
        symbols, of, rank, piece, best, changed = (x[stays] for x in (symbols, of, rank, piece, best, changed))
        again = changed.copy()
        again[:-1] |= changed[1:]
        again = np.flatnonzero(again)
        rank[again] = NEVER
        inner = again[again < len(of) - 1]
        inner = inner[of[inner] == of[inner + 1]]
        rank[inner], piece[inner] = model.pair(symbols[inner], symbols[inner + 1])
        single[of[inner[rank[inner] < best[inner]]]] = True
    symbols, of = np.concatenate([np.zeros(0, np.int64), *done_symbols]), np.concatenate([np.zeros(0, np.int64), *done_of])
    if single.any():
        keep = ~single[of]
        symbols, of = [symbols[keep]], [of[keep]]
        for i in np.flatnonzero(single):
            found = merge_one_by_one(model, first_symbols[first_starts[i]:first_starts[i + 1]].tolist())
            symbols.append(np.array(found, np.int64))
            of.append(np.full(len(found), i))
        symbols, of = np.concatenate(symbols), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    symbols, of = _spell_out(model, symbols[order], of[order])
    return symbols, np.searchsorted(of, np.arange(len(parts) + 1))


def _spell_out(model: PieceModel, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the ids of their UTF-8 bytes."""
    odd = np.flatnonzero(symbols >= len(model.pieces))
    if not len(odd):
        return symbols.astype(np.int32), of
    spelled = [chr(c).encode() for c in (symbols[odd] - len(model.pieces)).tolist()]
    width = np.ones(len(symbols), np.int64)
    width[odd] = [len(s) for s in spelled]
    out = np.repeat(symbols, width)
    out[np.repeat(symbols >= len(model.pieces), width)] = model.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return out.astype(np.int32), np.repeat(of, width)


def cut_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Spans that no piece crosses, and the index of each text's first span.

    Spans start at a blank after a non-blank, and at and after line breaks, which
    have no piece with other characters.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lead = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
    texts = pc.binary_join_element_wise(lead, pc.replace_substring(texts, BLANK, " "), pa.scalar("", pa.large_string()))
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    blank, line = data == 32, data == 10
    begins[1:-1] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    return as_strings(data, starts if len(data) else np.zeros(1, np.int64)), np.searchsorted(starts, offsets)


def gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[starts[c]:starts[c + 1]]`` for every code in a row, and where each begins."""
    lengths = np.diff(starts)[codes]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts[codes] - begins[:-1], lengths) + np.arange(begins[-1])], begins


def encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Ids of every text, closed by the end id."""
    parts, ptr = cut_parts(texts)
    if len(parts):
        coded = parts.dictionary_encode()
        ids, begins = gather(*encode_parts(model, coded.dictionary), coded.indices.to_numpy())
    else:
        ids, begins = np.zeros(0, np.int32), np.zeros(1, np.int64)
    ends = begins[ptr]
    ids = np.insert(ids, ends[1:], model.end_id)
    return pa.ListArray.from_arrays(pa.array((ends + np.arange(len(ends))).astype(np.int32)), pa.array(ids, pa.int32()))


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The text of every id list: control ids vanish, as does the blank that encoding puts first."""
    flat = model.surfaces.take(ids.flatten())
    spans = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    offsets = spans[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.copy()), flat.buffers()[2]])
    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
    return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, ids)`` for the whole text of every document, with the end id last."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": encode(model, batch.column("text"))})

    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, ids, decoded)``: the text that the ids of each row stand for."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = max(1, int(whole.num_rows * SLICE_BYTES / max(whole.nbytes, 1)))
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                ids = batch.column("ids")
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids, "decoded": decode(model, ids)})

    return encoded.select("doc_id", "ids").mapInArrow(task, f"doc_id {kind}, ids array<int>, decoded string")


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of every whole text and the text decoded from them, in one pass."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encode(model, batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids, "decoded": decode(model, ids)})

    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, ids array<int>, decoded string")
