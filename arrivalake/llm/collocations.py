"""Phrases whose words occur together far more often than apart.

Each task counts the word sequences of what it reads in acyclic automata: one state per
sequence, reached from the state of all but its last word, with the number of occurrences
as its weight.  The automata are dealt by ranges of their first two words and united,
weights added, so every count is complete in one place.  Phrases that are frequent enough
are then cut in two, and both parts are looked up in the united counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from arrivalake.llm.common import materialise, read_table

PHRASE_WORDS = 3
LEAST_COUNT = 10
TOP_PHRASES = 2000
#: A phrase is dropped for a longer one that has this many hundredths of its occurrences.
COVERED = 50
#: The cohesion of two parts that never occur apart.
FULL_SCORE = 1_000_000
#: Words that a task counts at once.
WORDS_AT_ONCE = 3_000_000
#: Sequences that are united at once when ranges are merged.
STATES_AT_ONCE = 4_000_000

#: Full stop, comma, semicolon, colon, exclamation and question mark, and line ends part a text; all become full stops.
_ENDS = bytes(ord(".") if chr(k) in ".,;:!?\n\v\f\r" else k for k in range(256))
_PIECES = "part int, lang string, symbols binary, parents array<binary>, labels array<binary>, weights array<binary>"


def _merged(parents: np.ndarray, labels: np.ndarray, weights: np.ndarray, symbols: int) -> tuple[np.ndarray, ...]:
    """Arcs sorted, equal ones joined and their weights added; and the new number of each given arc."""
    keys = parents * symbols + labels
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    added = np.add.reduceat(weights[order], first) if len(first) else weights
    return keys[first] // max(symbols, 1), keys[first] % max(symbols, 1), added, number


@dataclass
class CountAutomaton:
    """Level n has a state per sequence of n + 1 words: its state one level up, its last word and its count."""

    symbols: list[bytes]
    parents: list[np.ndarray]
    labels: list[np.ndarray]
    weights: list[np.ndarray]

    @staticmethod
    def count(words: pa.Array, longest: int) -> CountAutomaton:
        """All sequences of up to ``longest`` words; none crosses a full stop."""
        words = words.dictionary_encode()
        symbols, at = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
        stop = symbols.index(b".") if b"." in symbols else -1
        found = CountAutomaton(symbols, [], [], [])
        starts, state = np.flatnonzero(at != stop), np.zeros(len(at), np.int64)
        for length in range(longest):
            starts = starts[starts + length < len(at)]
            starts = starts[at[starts + length] != stop]
            *arcs, number = _merged(state[starts], at[starts + length], np.ones(len(starts), np.int64), len(symbols))
            state[starts] = number
            found._add(*arcs)
        return found

    def _add(self, parents: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        self.parents.append(parents)
        self.labels.append(labels)
        self.weights.append(weights)

    @staticmethod
    def union(given: list[CountAutomaton]) -> CountAutomaton:
        """One automaton with the sum of all weights."""
        if len(given) == 1:
            return given[0]
        words = pa.chunked_array([pa.array(one.symbols, pa.binary()) for one in given]).combine_chunks().dictionary_encode()
        united = CountAutomaton(words.dictionary.to_pylist(), [], [], [])
        ends = np.cumsum([len(one.symbols) for one in given])
        renamed = np.split(words.indices.to_numpy().astype(np.int64), ends[:-1])
        numbers = [np.zeros(1, np.int64)] * len(given)
        for level in range(len(given[0].labels)):
            *arcs, number = _merged(
                np.concatenate([n[one.parents[level]] for n, one in zip(numbers, given)]),
                np.concatenate([names[one.labels[level]] for names, one in zip(renamed, given)]),
                np.concatenate([one.weights[level] for one in given]),
                len(united.symbols),
            )
            numbers = np.split(number, np.cumsum([len(one.labels[level]) for one in given])[:-1])
            united._add(*arcs)
        return united

    @property
    def size(self) -> int:
        return sum(map(len, self.labels))

    def pieces(self, count: int) -> Iterator[tuple[int, CountAutomaton]]:
        """Cut into ``count`` ranges of a hash of the first two words, so that a frequent first word is spread."""
        marks = np.fromiter(map(xxh32_intdigest, self.symbols), dtype=np.uint64, count=len(self.symbols))
        mixed = marks[self.labels[0]] * np.uint64(0x9E3779B97F4A7C15)
        part_of = [mixed, (mixed[self.parents[1]] ^ marks[self.labels[1]]) * np.uint64(0xD6E8FEB86659FD93)]
        part_of = [((key >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64) for key in part_of]
        for parents in self.parents[2:]:
            part_of.append(part_of[-1][parents])
        orders = [np.argsort(parts, kind="stable") for parts in part_of]
        edges = [np.searchsorted(parts[order], np.arange(count + 1)) for parts, order in zip(part_of, orders)]
        for part in range(count):
            own = [order[edge[part] : edge[part + 1]] for order, edge in zip(orders, edges)]
            if not any(map(len, own)):
                continue
            # First words are needed as the way to their pairs; they are counted in their own range only.
            kept = np.union1d(own[0], self.parents[1][own[1]])
            piece = CountAutomaton([], [], [], [])
            piece._add(np.zeros(len(kept), np.int64), self.labels[0][kept], np.where(part_of[0][kept] == part, self.weights[0][kept], 0))
            for level in range(1, len(own)):
                above, kept = kept, own[level]
                piece._add(np.searchsorted(above, self.parents[level][kept]), self.labels[level][kept], self.weights[level][kept])
            used = np.unique(np.concatenate(piece.labels))
            piece.symbols = [self.symbols[k] for k in used]
            piece.labels = [np.searchsorted(used, labels) for labels in piece.labels]
            yield part, piece

    def frequent(self, least: int) -> Iterator[tuple[bytes, int, int]]:
        """(sequence, its words, count) of all that occur ``least`` times."""
        for level, weights in enumerate(self.weights):
            state = chosen = np.flatnonzero(weights >= least)
            words = []
            for up in range(level, -1, -1):
                words.append([self.symbols[k] for k in self.labels[up][state]])
                state = self.parents[up][state]
            for phrase, n in zip(zip(*reversed(words)), weights[chosen].tolist()):
                yield b" ".join(phrase), level + 1, n


def _count_pieces(docs: DataFrame, longest: int, parts: int) -> DataFrame:
    """The automata of what each task reads, cut into ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = defaultdict(list)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                for part, piece in CountAutomaton.count(pa.concat_arrays(words), longest).pieces(parts):
                    # States are sorted by the one above, so steps between parents are small and compress well.
                    steps = [np.diff(p, prepend=0).astype("<i4").tobytes() for p in piece.parents]
                    labels, weights = ([c.astype("<i4").tobytes() for c in level] for level in (piece.labels, piece.weights))
                    row = [[part], [lang], [b" ".join(piece.symbols)], [steps], [labels], [weights]]
                    types = [pa.int32(), pa.string(), pa.binary(), *[pa.list_(pa.binary())] * 3]
                    names = ["part", "lang", "symbols", "parents", "labels", "weights"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], names)
            held.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                texts: dict[str, list[bytes]] = defaultdict(list)
                for lang, text in zip(*[column.to_pylist() for column in batch.slice(at, 1024).columns]):
                    texts[lang].append(text)
                for lang, found in texts.items():
                    words = b"\n".join([*found, b""]).lower().translate(_ENDS).replace(b".", b" . ").split()
                    held[lang].append(pa.array(words, pa.binary()))
                if sum(len(words) for arrays in held.values() for words in arrays) >= WORDS_AT_ONCE:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(run, _PIECES)


def sequence_counts(docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST_COUNT, parts: int | None = None) -> DataFrame:
    """(lang, phrase, words, n) of all sequences that occur ``least`` times; ``words`` 0 has shares of a language's word total.

    One range of sequences is united at a time, so ``parts`` bounds memory; by default there are four for each shuffle partition.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, limit = None, [], STATES_AT_ONCE

        def finished() -> Iterator[pa.RecordBatch]:
            whole = CountAutomaton.union(held)
            rows = [(None, 0, int(whole.weights[0].sum())), *whole.frequent(least)]
            phrases, words, n = zip(*rows)
            columns = [pa.array([now[1]] * len(rows)), pa.array(phrases, pa.binary()), pa.array(words, pa.int32()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if now != (row["part"], row["lang"]):
                    if held:
                        yield from finished()
                    now, held, limit = (row["part"], row["lang"]), [], STATES_AT_ONCE
                parents, labels, weights = ([np.frombuffer(c, "<i4").astype(np.int64) for c in row[name]] for name in ("parents", "labels", "weights"))
                held.append(CountAutomaton(row["symbols"].split(b" "), [np.cumsum(p) for p in parents], labels, weights))
                if sum(one.size for one in held) > limit:
                    held = [CountAutomaton.union(held)]
                    limit = 2 * held[0].size + STATES_AT_ONCE
        if held:
            yield from finished()

    ranges = _count_pieces(texts, longest, parts).repartition("part").sortWithinPartitions("part", "lang")
    united = ranges.mapInArrow(run, "lang string, phrase binary, words int, n long")
    return united.withColumn("phrase", F.col("phrase").cast("string"))


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """``FULL_SCORE`` a² / (left right), rounded down; exact for counts of up to 15 digits."""
    whole = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", F.lit(FULL_SCORE).cast("decimal(7,0)") * (whole(a) * whole(a)), whole(left) * whole(right))


def collocations(
    docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST_COUNT, top: int = TOP_PHRASES, parts: int | None = None
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of highest cohesion.

    ``a`` is how often a phrase of 2 to ``longest`` words occurs, ``l`` and ``r`` how
    often the two parts do at the cut that scores lowest, and ``n`` the language's words.
    Phrases never cross a line or punctuation mark; A-Z count as a-z.  A phrase that
    mostly occurs inside one longer phrase is left out.  Equal scores are ordered by
    ``a``, then by the phrase's bytes.

    A null language is ``und``; null and empty texts have no words; rows that repeat count
    as often as they come; other columns than ``lang`` and ``text`` are ignored; an empty
    table gives no rows.
    """
    counts = materialise(sequence_counts(docs, longest, least, parts), "phrase-counts")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "n")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("w"))

    part = lambda first, size: F.array_join(F.slice("w", first, size), " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.select("lang", "a", F.col("phrase").alias("whole"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cut.select("lang", "whole", "a", F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "whole", "a").agg(F.min("cut").alias("cut"))

    inside = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = inside.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    covered = inside.groupBy("lang", part(F.col("at"), F.col("size")).alias("whole")).agg(F.max("a").alias("longer"))
    left = scored.join(covered, ["lang", "whole"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "whole")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most cohesive phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
