"""Packing documents into training sequences of balanced attention cost.

Each task packs what it reads, some hundred sequences at a time, so nothing is
shuffled.  Documents go in descending length to the cheapest sequence with room;
what no longer fits whole is cut to fill the room that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from arrivalake.llm.common import read_table
from arrivalake.llm.tokens import Encoder, vocabulary

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
#: Sequences that a task fills at once; it holds about as many tokens in memory, or one document.
SEQUENCES_AT_ONCE = 256
#: Cost of a token's linear layers, in units of one attended token pair.
LINEAR_COST = 6000.0

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_tokens", pa.int64())]
)
PIECES_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
)

#: A stretch of a document's ids: (doc_id, all ids, start, end).
Stretch = tuple[int, np.ndarray, int, int]


def attention_cost(tokens: int) -> float:
    """Linear plus quadratic cost of a stretch that attends only to itself."""
    return LINEAR_COST * tokens + float(tokens) ** 2


def fill(stretches: list[Stretch], capacity: int, count: int) -> tuple[list[list[Stretch]], list[Stretch]]:
    """Fill ``count`` sequences to the last token; returns them and what is left over."""
    if not count:
        return [], stretches
    room, cost = np.full(count, capacity), np.zeros(count)
    sequences: list[list[Stretch]] = [[] for _ in range(count)]

    def put(at: int, doc: int, ids: np.ndarray, start: int, end: int) -> None:
        sequences[at].append((doc, ids, start, end))
        room[at] -= end - start
        cost[at] += attention_cost(end - start)

    unplaced = []
    for doc, ids, start, end in sorted(stretches, key=lambda s: s[2] - s[3]):
        at = int(np.argmin(np.where(room >= end - start, cost, np.inf)))
        if room[at] >= end - start:
            put(at, doc, ids, start, end)
        else:
            unplaced.append((doc, ids, start, end))
    left = []
    for doc, ids, start, end in unplaced:
        while start < end and room.any():
            at = int(np.argmin(np.where(room > 0, cost, np.inf)))
            cut = min(end, start + int(room[at]))
            put(at, doc, ids, start, cut)
            start = cut
        if start < end:
            left.append((doc, ids, start, end))
    return sequences, left


def _sequences(docs: Iterator[tuple[int, np.ndarray]], capacity: int) -> Iterator[tuple[int, list[Stretch]]]:
    """(tokens, stretches) of each sequence; the task's last few are cut to powers of two, so none needs padding."""
    held: list[Stretch] = []
    tokens = 0
    for doc, ids in docs:
        end, start = len(ids), 0
        while end - start >= capacity:
            yield capacity, [(doc, ids, start, start + capacity)]
            start += capacity
        if start < end:
            held.append((doc, ids, start, end))
            tokens += end - start
        if tokens >= capacity * SEQUENCES_AT_ONCE:
            full, held = fill(held, capacity, tokens // capacity)
            yield from ((capacity, sequence) for sequence in full)
            tokens = sum(end - start for _, _, start, end in held)
    full, held = fill(held, capacity, tokens // capacity)
    yield from ((capacity, sequence) for sequence in full)
    while held:
        size = 1 << sum(end - start for _, _, start, end in held).bit_length() - 1
        (sequence,), held = fill(held, size, 1)
        yield size, sequence


def pack(
    docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document, with its sequence and its place there.

    Every id of every document, ``end_id`` included, lies in exactly one piece.
    Sequences hold ``capacity`` tokens, or at the end of a task a smaller power
    of two (``capacity`` should be one too).  A null or empty text is its end id
    alone.  Repeated rows are packed as often as they come; other columns than
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary_path)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    ids = (np.append(found, encode.dtype.type(end_id)) for found in encode(part.column(1)))
                    yield from zip(part.column(0).to_pylist(), ids)

        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for number, (size, sequence) in enumerate(_sequences(documents(), capacity)):
            offset = 0
            for doc, ids, start, stop in sequence:
                crc = crc32(ids[start:stop].astype("<u4"))
                rows.append((doc, start, stop - start, crc, len(ids), first + number, offset, size))
                offset += stop - start
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=PIECES)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, PIECES_DDL)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary(VOCABULARY))
