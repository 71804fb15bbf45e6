"""Pack tokenized documents into fixed-length training sequences with almost no padding.

Harmonic packing: a piece of length n belongs to the class k = capacity // n,
and a sequence of class k takes exactly k pieces of that class. A class never
has to look at what another one holds, so every task fills its own sequences
while it reads its documents, and nothing is shuffled, sorted or counted first.

Documents may be cut. Full sequences are cut off first; the rest is kept whole
where it nearly fills its share of a sequence, or else gives up the longest
part that fits one more time (see :func:`share_lengths`), which leaves a
harmonic packing that wastes well under one per cent. What a task's last,
incomplete sequences hold is joined and cut anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.tokens import token_packer
from sessionflow.sources.tables import load

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
_ID_BYTES = 4
# Sequence numbers of one task; the task's number stands above these bits.
_TASK_SHIFT = 36
_ROWS_PER_BATCH = 4096


def share_lengths(rest: int, capacity: int) -> list[int]:
    """Lengths into which the last ``rest`` < ``capacity`` tokens of a document are cut.

    A piece stays whole if k of its kind leave at most 1/64 of a sequence
    empty, or if it is at most 1/16 of one: short pieces waste little, and a
    cut would cost more than it saves.
    """
    lengths = []
    while rest:
        k = capacity // rest
        if capacity - k * rest <= capacity // 64 or rest <= capacity // 16:
            lengths.append(rest)
            break
        part = capacity // (k + 1)
        lengths.append(part)
        rest -= part
    return lengths


class _Sequences:
    """Open sequences of one task, at most one for each class."""

    def __init__(self, capacity: int, first: int):
        self.capacity = capacity
        self.next = first
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Number a sequence and give each piece its offset there."""
        at = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.next, at
            at += len(ids) // _ID_BYTES
        self.next += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // _ID_BYTES
        full = total // self.capacity
        for n in range(full):
            start = n * self.capacity
            yield from self.close([(doc, start, ids[start * _ID_BYTES : (start + self.capacity) * _ID_BYTES], total)])
        start = full * self.capacity
        for length in share_lengths(total - start, self.capacity):
            k = self.capacity // length
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[start * _ID_BYTES : (start + length) * _ID_BYTES], total))
            start += length
            if len(pieces) == k:
                yield from self.close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Join what the open sequences hold; the end is cut to powers of two, which need no padding."""
        left = [p for k in sorted(self.open) for p in self.open[k]]
        self.open = {}
        size = sum(len(ids) for _, _, ids, _ in left) // _ID_BYTES
        pieces = iter(left)
        doc = start = ids = total = None
        while size:
            room = self.capacity if size >= self.capacity else 1 << (size.bit_length() - 1)
            size -= room
            sequence = []
            while room:
                if not ids:
                    doc, start, ids, total = next(pieces)
                taken = ids[: room * _ID_BYTES]
                sequence.append((doc, start, taken, total))
                n = len(taken) // _ID_BYTES
                ids, start, room = ids[len(taken) :], start + n, room - n
            yield from self.close(sequence)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``id_col``; ``start``, the document's tokens before the piece;
    ``ids``, the piece's token ids as unsigned little-endian 32-bit integers;
    ``doc_tokens``, the document's tokens with ``end_id``, which closes each
    document; ``sequence_id`` and ``offset``, the piece's place. A sequence
    holds up to ``capacity`` (a power of two) tokens without gaps; pad it to
    that length unless it has a power of two already.

    A NULL or empty text is the single token ``end_id``. Repeated rows and rows
    without an id are packed like any others. No rows give no sequences. Memory
    holds one batch of texts and one incomplete sequence per class.
    ``tokenizer_file`` must be readable on the executors.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    end = end_id.to_bytes(_ID_BYTES, "little")
    id_type = documents.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_packer(tokenizer_file)
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << _TASK_SHIFT)
        id_arrow = None
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = zip(*rows, strict=True)
            rows.clear()
            longs = [pa.array(x, pa.int64()) for x in (start, total, sequence, offset)]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, id_arrow), longs[0], pa.array(ids, pa.binary()), *longs[1:]], names=schema.names
            )

        for b in batches:
            id_arrow = b.column(0).type
            for doc, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                for row in sequences.add(doc, encode(text.as_py() or "") + end):
                    rows.append(row)
                    if len(rows) >= _ROWS_PER_BATCH:
                        yield batch()
        for row in sequences.finish():
            rows.append(row)
        if rows:
            yield batch()

    return documents.select(id_col, text_col).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place, its length and a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
