"""Token-id files: documents in ascending order of ``doc_id``, stored as wavelet matrices.

A file set is a Parquet folder with one row per shard.  A shard holds whole
documents with about ``SHARD_TOKENS`` ids in all, their ids and lengths, and the
compressed bit-planes, from which ids can be read, counted and looked up.
Spark's writer commits the files, so lost tasks leave none behind.

Rows with the same ``doc_id`` follow each other in order of their text; null ids
come first.  A null or empty text has only the end id.  Without documents there are no shards.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import wavelet
from logweave.llm.pieces import gather
from logweave.llm.words import WHITE, as_strings, slices, text_bytes

SHARD_TOKENS = 1 << 20
RUN_BYTES = 1 << 14
SLICE_BYTES = 16 << 20  # the more text at once, the fewer distinct words are encoded again
KNOWN_SPANS = 1 << 19  # how many encoded spans a worker process remembers
STOP, LETTER = np.zeros(256, bool), np.zeros(256, bool)
STOP[list(b".,;:!?")] = True
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
SHARD = """part int, first bigint, length bigint, doc_ids array<bigint>, lengths array<bigint>,
    alphabet binary, planes binary, ranks binary, zeros binary"""
_SHARD_TYPE = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("length", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("lengths", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("alphabet", "planes", "ranks", "zeros"))])


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Spans that the split pattern of byte-level BPE never joins, and the index of each text's first span.

    White space after a visible character always begins a new token, and so does
    a visible character after a single line break, or a stop after a letter.  Only characters that are surely
    visible count: printable ASCII and the letters encoded with the lead byte C3.
    """
    data, offsets = text_bytes(texts)
    seen = ((data > 32) & (data < 127)) | (data == 0xC3)
    shown = seen.copy()
    shown[1:] |= data[:-1] == 0xC3
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = WHITE[data[1:]] & shown[:-1]
    begins[2:-1] |= seen[2:] & (data[1:-1] == 10) & shown[:-2]
    letter = LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # all of C3 but the signs × and ÷
    begins[1:-1] |= STOP[data[1:]] & letter[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    return as_strings(data, starts if len(data) else np.zeros(1, np.int64)), np.searchsorted(starts, offsets)


class Encoder:
    """A byte-level BPE tokenizer of the ``tokenizers`` library that remembers the ids of the first ``KNOWN_SPANS`` distinct spans."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])  # a letter for each byte
        self.known, self.ids, self.starts = pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(1, np.int64)

    @classmethod
    def of_process(cls, definition: str) -> Encoder:
        """The encoder of this worker process, which later tasks with the same tokenizer use too."""
        kept = sys.modules.setdefault("logweave_encoders", ModuleType("logweave_encoders")).__dict__
        if kept.get("definition") != definition:
            kept.update(definition=definition, encoder=cls(definition))
        return kept["encoder"]

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spans(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all (non-empty) spans in a row, and where each span's ids start.

        Spans of a blank and visible characters are the bulk.  In a row they split where they
        meet, so long runs of them are encoded at once and told apart by the width of their tokens.
        """
        data, offsets = text_bytes(spans)
        seen, first = (data > 32) & (data < 127), offsets[:-1]
        blanks = np.add.reduceat(~seen & (data < 0xC3) | (data > 0xC3), first) if len(spans) else first
        inner = np.minimum(first + 1, len(data) - 1)
        plain = (data[first] == 32) & (np.diff(offsets) > 1) & (seen[inner] | (data[inner] == 0xC3))
        # Besides printable ASCII only letters of the lead byte C3 may occur: their second byte is counted too.
        plain &= blanks == 1 + (np.add.reduceat(data == 0xC3, first) if len(spans) else 0)
        rows, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        lengths = np.diff(offsets)
        joined, ends = data[np.repeat(plain, lengths)], np.cumsum(lengths[rows])
        cuts = np.unique(np.concatenate([[0], ends[np.searchsorted(ends, np.arange(RUN_BYTES, len(joined), RUN_BYTES))], [len(joined)]]))
        runs = self._encode_all([joined[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array(r, np.int64) for r in runs)])
        reached = np.cumsum(self.widths[ids])
        last = np.searchsorted(reached, ends)
        if len(ends) and not np.array_equal(reached[last], ends):
            raise ValueError("the tokenizer does not split texts before blanks")
        single = self._encode_all(spans.take(pa.array(others)).to_pylist())
        counts = np.zeros(len(spans), np.int64)
        counts[rows] = np.diff(np.append(-1, last))
        counts[others] = [len(x) for x in single]
        starts = np.concatenate([[0], np.cumsum(counts)])
        flat = np.zeros(starts[-1], np.int64)
        of_plain = np.repeat(plain, counts)
        flat[of_plain] = ids
        flat[~of_plain] = np.fromiter((i for x in single for i in x), np.int64)
        return flat, starts

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and the number of ids of each text."""
        parts, ptr = cut_words(texts)
        coded = parts.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        new = coded.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        new_ids, new_starts = self.spans(new)
        every, starts = np.concatenate([self.ids, new_ids]), np.concatenate([self.starts, self.starts[-1] + new_starts[1:]])
        if len(self.known) + len(new) <= KNOWN_SPANS:
            self.known, self.ids, self.starts = pa.concat_arrays([self.known, new]), every, starts
        ids, begins = gather(every, starts, place[coded.indices.to_numpy()])
        ends = begins[ptr]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text with a byte-level BPE of the ``tokenizers`` library and store all ids under ``path``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = Encoder.of_process(definition), TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths = [], [], []

        def shard() -> pa.RecordBatch:
            packed = wavelet.pack(wavelet.build(np.concatenate(ids)))
            row = {"part": part, "first": first, "length": sum(map(len, ids)), "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
                   "lengths": np.concatenate(lengths).tolist(), **packed}
            return pa.RecordBatch.from_pylist([row], _SHARD_TYPE)

        for batch in slices(batches, size=SLICE_BYTES):
            found, sizes = encoder.texts(batch.column("text"), end_id)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = 0
            while at < len(sizes):
                room = shard_tokens - sum(map(len, ids))
                end = max(at + 1, int(np.searchsorted(ends, ends[at] + room, "right")) - 1)
                ids.append(found[ends[at]:ends[end]])
                doc_ids.append(batch.column("doc_id").slice(at, end - at))
                lengths.append(sizes[at:end])
                at = end
                if at < len(sizes) or sum(map(len, ids)) >= shard_tokens:
                    yield shard()
                    first += sum(map(len, ids))
                    ids, doc_ids, lengths = [], [], []
        if ids:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(task, SHARD).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, as training code maps them into memory.
    """
    shards = spark.read.schema(SHARD).parquet(path)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {c: batch.column(c)[row] for c in batch.schema.names}
                matrix = wavelet.unpack(*(value[c].as_py() for c in ("length", "alphabet", "planes", "ranks", "zeros")))
                lengths = value["lengths"].values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * ends), pa.py_buffer(matrix.tokens().astype("<u4"))])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.repeat(value["part"], len(lengths)), "doc_id": value["doc_ids"].values,
                    "start": value["first"].as_py() + ends[:-1], "n_tokens": lengths, "ids": ids.cast(pa.binary())})

    docs = shards.mapInArrow(task, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # One row per partition that was written: few enough for one task and to broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (shards.groupBy("part").agg(F.sum("length").alias("length"))
               .select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
    return docs.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _shard_values(batch: pa.RecordBatch) -> Iterator[wavelet.Wavelet]:
    for row in batch.select(["length", "alphabet", "planes", "ranks", "zeros"]).to_pylist():
        yield wavelet.unpack(**row)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(doc_id, occurrences)`` of the stored documents that hold a token, looked up without decoding the rest."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix in enumerate(_shard_values(batch)):
                ends = np.cumsum(batch.column("lengths")[row].values.to_numpy())
                of, times = np.unique(np.searchsorted(ends, matrix.locate(token), "right"), return_counts=True)
                ids = batch.column("doc_ids")[row].values.take(pa.array(of))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "occurrences": pc.cast(pa.array(times), pa.int64())})

    return spark.read.schema(SHARD).parquet(path).mapInArrow(task, "doc_id bigint, occurrences bigint")
