"""Token-id files: canonical Huffman codes in independent blocks.

A folder holds ``lengths`` (the code length of every used id, from which the
canonical code follows) and ``blocks`` (whole documents in ascending ``doc_id``
order).  A block keeps the bit offset of every 64th id, so its stretches are
decoded side by side from one table, and any block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.llm.common import materialise, read_table
from arrivalake.llm.tokens import Encoder, vocabulary
from arrivalake.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 20
#: Ids between two kept bit offsets.
STRETCH = 64
#: A block is closed at the end of the document that brings it to this many ids.
BLOCK_IDS = 1 << 16

BLOCKS_DDL = "task int, start_in_task long, doc_ids array<long>, doc_tokens array<long>, offsets binary, bits binary"
_BLOCKS = pa.schema(
    [("task", pa.int32()), ("start_in_task", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("doc_tokens", pa.list_(pa.int64())), ("offsets", pa.binary()), ("bits", pa.binary())]
)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each symbol, of least total size with none over ``limit`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids cannot have distinct codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([coins, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_coin in reversed(levels):
        chosen = int(is_coin[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """The canonical code of ids with given lengths: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = np.int64(1) << (MAX_BITS - self.lengths)
        self.firsts = np.cumsum(spans) - spans  # each code, filled up with zero bits
        self.spans = spans

    @cached_property
    def table(self) -> np.ndarray:
        """The code's place for every run of ``MAX_BITS`` bits."""
        return np.repeat(np.arange(len(self.ids)), self.spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(bits, bit offset of every stretch) of a block."""
        of = np.zeros(int(self.ids.max()) + 1, dtype=np.int64)
        of[self.ids] = np.arange(len(self.ids))
        at = of[ids]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # A code lies in one 32-bit word or two; codes in a word share no bits, so adding joins them.
        shifted = self.firsts[at] << (64 - MAX_BITS - (starts & 31))
        word, n_words = starts >> 5, int(ends[-1] >> 5) + 2
        high = np.bincount(word, weights=(shifted >> 32) & 0xFFFFFFFF, minlength=n_words)
        low = np.bincount(word + 1, weights=shifted & 0xFFFFFFFF, minlength=n_words)
        bits = (high + low).astype(">u4").tobytes()[: int(ends[-1] + 7) // 8]
        return bits, starts[::STRETCH].astype("<u8").tobytes()

    def decode(self, bits: bytes, offsets: bytes, count: int) -> np.ndarray:
        """The ids of a block; all its stretches advance together, one id a step."""
        table = self.table
        data = np.frombuffer(bits + bytes(8), dtype=np.uint8).astype(np.int64)
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = np.frombuffer(offsets, dtype="<u8").astype(np.int64)
        out = np.zeros((len(at), STRETCH), dtype="<u4")
        last = 8 * len(bits)
        for k in range(STRETCH):
            at = np.minimum(at, last)
            code = (windows[at >> 3] >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)
            found = table[np.minimum(code, len(table) - 1)]
            out[:, k] = self.ids[found]
            at = at + self.lengths[found]
        return out.reshape(-1)[:count]


def token_table(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """(doc_id, wide, ids) with the end id; ids are little-endian integers of two bytes, or four where ``wide``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, end = batch.slice(at, 1024), encode.dtype.type(end_id)
                ids = pa.array([np.append(found, end).tobytes() for found in encode(part.column(1))], pa.binary())
                wide = pa.array([encode.dtype.itemsize == 4] * len(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), wide, ids], ["doc_id", "wide", "ids"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(run, "doc_id long, wide boolean, ids binary")


def _ids(data, wide: bool) -> np.ndarray:
    return np.frombuffer(data, dtype="<u4" if wide else "<u2")


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n): how often each id occurs in the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = np.concatenate([_ids(ids, wide) for wide, ids in zip(*[column.to_pylist() for column in part.columns])])
                found = np.bincount(ids, minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])

    return tokens.select("wide", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the folder ``path``, which must not exist.

    The driver holds one count per id of the vocabulary and no text.  A null or
    empty text is its end id alone; rows that repeat a ``doc_id`` are written
    one after the other; other columns are ignored; an empty table writes a
    folder without blocks.
    """
    spark = docs.sparkSession
    tokens = materialise(token_table(docs, vocabulary_path, end_id), "token-ids")
    counts = id_counts(tokens).orderBy("id").toPandas()
    lengths = code_lengths(counts["n"].to_numpy(), MAX_BITS)
    code = Code(counts["id"].to_numpy(), lengths)
    counts["bits"] = lengths
    spark.createDataFrame(counts, "id long, n long, bits int").coalesce(1).write.parquet(f"{path}/lengths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, start = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            bits, offsets = code.encode(np.concatenate(held))
            row = [[task], [start], [docs], [[len(ids) for ids in held]], [offsets], [bits]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        size = 0
        for batch in batches:
            for doc, wide, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                docs.append(doc)
                held.append(_ids(ids.as_py(), wide))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, docs, held = start + size, 0, [], []
        if held:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS_DDL).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the folder; ``start`` counts the ids before it."""
    lengths = spark.read.parquet(f"{path}/lengths").toPandas()
    code = Code(lengths["id"].to_numpy(), lengths["bits"].to_numpy())
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks")
    # One row per writing task: few, so one place can total them and every executor can hold them.
    totals = blocks.groupBy("task").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ids = code.decode(row["bits"], row["offsets"], int(sizes.sum()))
                ends = np.cumsum(sizes)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                first = row["before"] + row["start_in_task"]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(first + ends - sizes), pa.array(sizes), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(starts), "task").drop("task").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back and check-sum each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary(VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
