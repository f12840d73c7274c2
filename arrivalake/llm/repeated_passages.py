"""Exact removal of byte passages that occur more than once in a corpus.

Every window of ``PASSAGE`` bytes is told by the least hash of the short grams in it
and where that gram lies, so equal windows always agree on both.  Neighbouring windows
that share one gram form a run.  Runs whose gram is found nowhere else are done with.
The others are compared as a whole, then in pieces, and only pieces that are still
undecided are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import materialise, read_table

PASSAGE = 400
GRAM = 120
#: Windows of one text that are held in memory at once, and the bits that hold a place among them.
WINDOWS_AT_ONCE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
#: Rows of a record batch.
ROWS_AT_ONCE = 50_000

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: A text, and in it some neighbouring windows (by their starts) and the gram they share.
_WHERE = {"doc": pa.int64(), "text_id": pa.int64(), "at": pa.int32(), "first": pa.int32(), "last": pa.int32()}
#: ``core`` is equal wherever two pieces can hold an equal window, ``whole`` where they hold the same windows.
_PIECES = pa.schema({**_WHERE, "core": pa.int64(), "whole": pa.int64()})
_PIECES_DDL = "doc long, text_id long, at int, first int, last int, core long, whole long"


class Hashes:
    """Hashes of any stretches of a byte string, from running sums of a polynomial modulo 2^64."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        inverses = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.cumprod(inverses)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def windows(self, first: np.ndarray, last: np.ndarray, passage: int) -> np.ndarray:
        """What identifies the windows that start from ``first`` to ``last``."""
        return self.of(first, last + passage) ^ (last - first + 1).astype(np.uint64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """(at, first, last, core, whole) of each run of windows whose least gram is the one at ``at``."""
    hashes = Hashes(data)
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, len(data) + 1))
    # Of equal grams the first one counts: low bits hold the place.
    least = sliding_least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), passage - gram + 1)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.append(first[1:], len(least)) - 1
    at = (least[first] & _PLACE).astype(np.int64)
    return at, first, last, grams[at], hashes.windows(first, last, passage)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _piece_batches(parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches from (doc, text_id, and an array per further column)."""
    held, rows = [], 0

    def batch() -> pa.RecordBatch:
        docs, text_ids, *columns = zip(*held)
        sizes = [len(part) for part in columns[0]]
        columns = [np.repeat(docs, sizes), np.repeat(text_ids, sizes), *map(np.concatenate, columns)]
        columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

    for part in parts:
        held.append(part)
        rows += len(part[2])
        if rows >= ROWS_AT_ONCE:
            yield batch()
            held, rows = [], 0
    if held:
        yield batch()


def run_table(texts: DataFrame, passage: int, gram: int) -> DataFrame:
    """The window runs of every text."""
    at_once = WINDOWS_AT_ONCE

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, text_id, text in _rows(batches):
            data = _bytes(text)
            for start in range(0, len(data) - passage + 1, at_once):
                *places, core, whole = window_runs(data[start : start + at_once + passage - 1], passage, gram)
                yield doc, text_id, *[place + start for place in places], core, whole

    return texts.select("doc", "text_id", "text").mapInArrow(lambda batches: _piece_batches(runs(batches)), _PIECES_DDL)


def excerpts(texts: DataFrame, runs: DataFrame, passage: int) -> DataFrame:
    """The bytes of each run, with ``start``, their place in the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text_id, text, wanted in _rows([batch]):
                data = _bytes(text)
                for run in wanted:
                    found.append((doc, text_id, *run.values(), run["first"], data[run["first"] : run["last"] + passage].tobytes()))
            if found:
                types = [*_WHERE.values(), pa.int32(), pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, [*_WHERE, "start", "data"])

    asked = runs.groupBy("doc", "text_id").agg(F.collect_list(F.struct("at", "first", "last")).alias("runs"))
    chosen = texts.join(materialise(asked, "asked-runs"), ["doc", "text_id"]).select("doc", "text_id", "text", "runs")
    found = chosen.mapInArrow(cut, "doc long, text_id long, at int, first int, last int, start int, data binary")
    # Rows that repeat an id and its text give each excerpt several times.
    return found.dropDuplicates(["doc", "text_id", "first"])


def split_pieces(parts: DataFrame, passage: int, step: int) -> DataFrame:
    """Cut runs or pieces into pieces of at most ``step`` windows, at fixed distances from their gram."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, text_id, at, first, last, start, data in _rows(batches):
            hashes = Hashes(np.frombuffer(data, dtype=np.uint8))
            latest = at - np.arange((at - last) // step, (at - first) // step + 1) * step
            earliest = latest - step + 1
            begin, end = np.maximum(earliest, first), np.minimum(latest, last)
            core = hashes.of(latest - start, earliest + passage - start)
            yield doc, text_id, np.full(len(begin), at), begin, end, core, hashes.windows(begin - start, end - start, passage)

    rows = parts.select(*_WHERE, "start", "data")
    return rows.mapInArrow(lambda batches: _piece_batches(split(batches)), _PIECES_DDL)


def shared_pieces(pieces: DataFrame, name: str) -> DataFrame:
    """Pieces whose core another piece has too; only cores are shuffled to find them."""
    pieces = materialise(pieces, name)
    shared = pieces.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    return materialise(pieces.join(materialise(shared, f"{name}-cores"), "core"), f"{name}-shared")


def compare(pieces: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(pieces that are repeated as a whole, one piece of each kind that may share single windows with another kind)."""
    pieces = shared_pieces(pieces, name)
    kinds = materialise(
        pieces.groupBy("core", "whole").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in _WHERE]), f"{name}-kinds"
    )
    repeated = pieces.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select(*_WHERE)
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated, kinds.join(mixed, "core").select(*_WHERE)


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the key of their stretches; texts without an id are told apart by their hash alone."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("doc"), F.xxhash64("text").alias("text_id"), F.col("text").cast("string")
    )


def repeated_stretches(docs: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """(doc, text_id, stretches): parts [first, end) of each text whose windows also start elsewhere."""
    texts, step = _keyed(docs), max(1, passage // 25)
    repeated, open_runs = compare(run_table(texts, passage, gram), "window-runs")
    runs = materialise(excerpts(texts, open_runs, passage), "run-bytes")
    repeated_parts, open_parts = compare(split_pieces(runs, passage, step), "run-pieces")
    within = runs.select("doc", "text_id", "at", "start", "data", F.col("last").alias("run_last"))
    single = open_parts.join(within, ["doc", "text_id", "at"]).where("first >= start and last <= run_last")
    repeated_windows = shared_pieces(split_pieces(single, passage, 1), "single-windows").select(*_WHERE)
    stretch = F.struct("first", (F.col("last") + passage).alias("end"))
    found = repeated.union(repeated_parts).union(repeated_windows)
    return found.groupBy("doc", "text_id").agg(F.collect_set(stretch).alias("stretches"))


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row; ``kept`` holds the bytes that stay.

    A byte goes if it lies in a string of ``passage`` bytes that starts anywhere
    else too, in the same text or another.  No occurrence is spared.  A null text
    is empty, and texts shorter than ``passage`` stay whole.  Very long texts are
    read in parts and lose the same bytes as if read at once.  Rows that repeat a
    text are copies of each other, so both lose it, with or without an id.  An
    empty table gives an empty result.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, stretches in _rows([batch]):
                data = _bytes(text)
                if not stretches:
                    rows.append((doc, len(data), 0, 0, data.tobytes()))
                    continue
                steps = np.zeros(len(data) + 2, dtype=np.int64)
                for stretch in stretches:
                    steps[stretch["first"] + 1] += 1
                    steps[stretch["end"] + 1] -= 1
                gone = np.cumsum(steps)[:-1] > 0  # one place ahead, so that a span at the start has an edge
                spans = int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, len(data), int(gone.sum()), spans, data[~gone[1:]].tobytes()))
            if rows:
                types = [pa.int64()] * 4 + [pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    stretches = materialise(repeated_stretches(docs, passage, gram), "repeated-stretches")
    joined = _keyed(docs).join(stretches, ["doc", "text_id"], "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that the corpus repeats."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
