"""Hard negatives for contrastive training: unlike rows that score nearly as high as like ones.

Anchors and candidates are gathered into tiles, and every anchor tile meets every
candidate tile once a pass.  A pair of tiles is scored by one exact integer matrix
product (Strassen's recursion).  The first pass keeps each anchor's best rows of its own
label, the second the best rows of other labels whose score lies in a window under each
of those.  A pair of tiles yields a few rows per anchor; Spark merges these shortlists,
in each task first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.llm.common import materialise

POSITIVES, NEGATIVES = 5, 3
#: A component is multiplied by this and rounded down.
SCALE = 256
#: A negative scores from 50 to 95 hundredths of the positive.
WINDOW = (50, 95)
#: Rows of an anchor tile and of a candidate tile.
ANCHOR_ROWS, CANDIDATE_ROWS = 1024, 4096
#: Matrices with a side of this or less are multiplied directly.
SMALL_SIDE = 16
#: Squared length under which no score times 100 leaves 64 bits.
LONGEST = 2.0**56

_NONE = np.iinfo(np.int64).min
_TILE = "ids binary, labels binary, vectors binary, goals binary, goal_ids binary"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of integers by seven half-size products instead of eight; odd sides are filled up with zeros."""
    if min(*a.shape, b.shape[1]) <= SMALL_SIDE:
        return a @ b
    (n, k), m = a.shape, b.shape[1]
    if n % 2 or k % 2 or m % 2:
        return product(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))))[:n, :m]
    a11, a12, a21, a22 = a[: n // 2, : k // 2], a[: n // 2, k // 2 :], a[n // 2 :, : k // 2], a[n // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : m // 2], b[: k // 2, m // 2 :], b[k // 2 :, : m // 2], b[k // 2 :, m // 2 :]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    out = np.empty((n, m), dtype=np.int64)
    out[: n // 2, : m // 2] = p1 + p4 - p5 + product(a12 - a22, b21 + b22)
    out[: n // 2, m // 2 :] = p3 + p5
    out[n // 2 :, : m // 2] = p2 + p4
    out[n // 2 :, m // 2 :] = p1 - p2 + p3 + product(a21 - a11, b11 + b12)
    return out


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``count`` highest scores of each row, the first column of equal ones; barred scores are ``_NONE``."""
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        value = scores[rows, at]
        scores[rows, at] = _NONE
        found.append(np.stack([rows, at, value])[:, value != _NONE])
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3


def _matrix(lists: pa.ListArray, fill: int = 0) -> np.ndarray:
    """Lists of numbers as rows of one matrix, short ones filled up."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), sizes.max(initial=0)), fill, dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _join_rows(parts: list[np.ndarray], fill: int = 0) -> np.ndarray:
    width = max(part.shape[1] for part in parts)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1])), constant_values=fill) for p in parts])


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Gather each partition's rows into tiles of ``size``, ordered by id; ``rows`` has vec_id, label, v, goals, goal_ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tile() -> pa.RecordBatch:
            ids = np.concatenate([batch["vec_id"].to_numpy() for batch in held])
            order = np.argsort(ids)
            columns = [
                ids, np.concatenate([batch["label"].to_numpy() for batch in held]), _join_rows([_matrix(batch["v"]) for batch in held]),
                _join_rows([_matrix(batch["goals"], _NONE) for batch in held], _NONE), _join_rows([_matrix(batch["goal_ids"]) for batch in held]),
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array([np.ascontiguousarray(c[order]).tobytes()]) for c in columns], ["ids", "labels", "vectors", "goals", "goal_ids"]
            )

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                if sum(b.num_rows for b in held) + part.num_rows > size:
                    yield tile()
                    held = []
                held.append(part)
        if held:
            yield tile()

    return rows.select("vec_id", "label", "v", "goals", "goal_ids").mapInArrow(run, _TILE)


class _Tile:
    """A tile read back; components that shorter vectors lack are zero."""

    def __init__(self, row: dict, prefix: str):
        self.ids, self.labels = (np.frombuffer(row[prefix + name], dtype=np.int64) for name in ("ids", "labels"))
        self.vectors, self.goals, self.goal_ids = (
            np.frombuffer(row[prefix + name], dtype=np.int64).reshape(len(self.ids), -1) for name in ("vectors", "goals", "goal_ids")
        )

    def scores(self, mine: np.ndarray | slice, other: _Tile, theirs: np.ndarray | slice) -> np.ndarray:
        width = min(self.vectors.shape[1], other.vectors.shape[1])
        return product(self.vectors[mine, :width], other.vectors[theirs, :width].T)


def _like(anchors: _Tile, rows: _Tile, count: int) -> list[np.ndarray]:
    """(anchor, row, score) of each anchor's best other rows of its label."""
    found = [np.zeros((3, 0), np.int64)]
    for label in np.intersect1d(anchors.labels, rows.labels):
        mine, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        scores = anchors.scores(mine, rows, theirs)
        scores[anchors.ids[mine][:, None] == rows.ids[theirs]] = _NONE
        a, r, score = best(scores, count)
        found.append(np.stack([anchors.ids[mine[a]], rows.ids[theirs[r]], score]))
    return list(np.concatenate(found, axis=1))


def _unlike(anchors: _Tile, rows: _Tile, count: int, window: tuple[int, int]) -> list[np.ndarray]:
    """(anchor, positive, its score, row, score) of the best rows of other labels in the window under each positive."""
    scores = anchors.scores(slice(None), rows, slice(None))
    scores[anchors.labels[:, None] == rows.labels] = _NONE
    found = [np.zeros((5, 0), np.int64)]
    for goal, goal_ids in zip(anchors.goals.T, anchors.goal_ids.T):
        asked = np.flatnonzero(goal != _NONE)
        low, high = -(-window[0] * goal[asked] // 100), window[1] * goal[asked] // 100
        near = scores[asked]
        near[(near < low[:, None]) | (near > high[:, None])] = _NONE
        a, r, score = best(near, count)
        found.append(np.stack([anchors.ids[asked[a]], goal_ids[asked[a]], goal[asked[a]], rows.ids[r], score]))
    return list(np.concatenate(found, axis=1))


def _meet(anchors: DataFrame, rows: DataFrame, lanes: int, compare: Callable[[_Tile, _Tile], list[np.ndarray]], names: list[str]) -> DataFrame:
    """Compare every anchor tile with every candidate tile: candidates are dealt over lanes, anchors go to each lane."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in compare(_Tile(row, "a_"), _Tile(row, "c_"))], names)

    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), *[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    asked = rows.select(F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"), *[F.col(c).alias(f"c_{c}") for c in rows.columns])
    met = asked.repartition(lanes, "lane").join(asking.repartition(lanes, "lane"), "lane").drop("lane")
    return met.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _first(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` rows of highest score per key with their rank; each task sorts out its own first."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor row.

    A score is the inner product with the anchor after each component is scaled and
    rounded down; higher scores come first, then smaller ids.  Positives are an
    anchor's first other rows of its label; each gets the first rows of other labels
    whose score lies within ``window`` hundredths of its own.  ``vectors`` has
    ``vec_id``, ``embedding`` and ``label``; other columns are ignored.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part, nor do vectors so long (2^28 after scaling) that scores could leave 64 bits.  A
    shorter vector counts as filled up with zeros.  Of rows that repeat an id, the one
    with the greatest label, then vector, takes part.  An anchor without a positive, or
    a positive without a row in its window, gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (length < LONGEST))
    one = (
        usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("v")).alias("row"), is_anchor.alias("asks"))
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"), F.max("asks").alias("asks"))
    )
    none = F.array().cast("array<long>")
    rows = materialise(one.select("vec_id", "row.*", "asks", none.alias("goals"), none.alias("goal_ids")), "scaled-vectors")
    candidates = materialise(_tiles(rows, CANDIDATE_ROWS), "vector-tiles")
    lanes = max(1, min(candidates.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    anchors = rows.where("asks")
    parts = -(-anchors.count() // ANCHOR_ROWS) or 1

    like = _meet(
        _tiles(anchors.repartition(parts), ANCHOR_ROWS), candidates, lanes,
        lambda a, c: _like(a, c, positives), ["anchor_id", "positive_id", "positive_score"],
    )
    goals = (
        _first(like, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("found"))
        .select(F.col("anchor_id").alias("vec_id"), F.col("found.positive_score").alias("goals"), F.col("found.positive_id").alias("goal_ids"))
    )
    asking = materialise(anchors.drop("goals", "goal_ids").join(goals, "vec_id"), "anchors-with-positives")
    unlike = _meet(
        _tiles(asking.repartition(parts), ANCHOR_ROWS), candidates, lanes,
        lambda a, c: _unlike(a, c, negatives, window),
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
    )
    return _first(unlike, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
