"""Approximate nearest neighbours by cosine, through random projections and a kd-tree.

Unit vectors are projected to a few dimensions with Gaussian weights.  For a pair at
distance r, the squared projected distance over r² follows a chi-square distribution,
so once the next projected neighbour lies beyond its quantile times the k-th best
distance, the search may stop.  A kd-tree over the projections deals the rows into
leaves; a query is sent only to leaves that the same test cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.llm.common import materialise, read_table

NEIGHBOURS = 5
DIMENSIONS = 8
SEED = 11
#: Standard normal quantile of the test: a true neighbour is passed over with a chance of about 1 in 100.
CONFIDENCE = 2.33
#: Rows that the tree is fitted on, at most; every row is then dealt to its leaf.
TREE_ROWS = 20_000
#: Rows and queries that one group compares, about; crowded leaves are split into several groups.
GROUP_ROWS, GROUP_QUERIES = 5_000, 20_000
MAX_LEAVES = 4_096


def chi_square_quantile(dimensions: int, normal: float) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + normal * part**0.5) ** 3


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def project(units: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    weights = np.random.default_rng(SEED).standard_normal((units.shape[1], dimensions))
    return np.stack([(units * column).sum(axis=1) for column in weights.T], axis=1)


@dataclass
class Tree:
    """A complete kd-tree: node n splits at ``cuts[n]`` along ``axes[n]`` into nodes 2n+1 and 2n+2."""

    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, depth: int) -> Tree:
        axes, cuts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        held = {0: points}
        for node in range(2**depth - 1):
            inside = held.pop(node)
            if len(inside):
                axes[node] = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
                cuts[node] = np.median(inside[:, axes[node]])
            low = inside[:, axes[node]] < cuts[node]
            held[2 * node + 1], held[2 * node + 2] = inside[low], inside[~low]
        return Tree(axes, cuts)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(len(self.cuts).bit_length()):
            high = points[np.arange(len(points)), self.axes[node]] >= self.cuts[node]
            node = 2 * node + 1 + high
        return node - len(self.cuts)

    def within(self, point: np.ndarray, reach: float) -> list[int]:
        """Leaves whose region comes within squared distance ``reach`` of a point."""
        found, open_nodes = [], [(0, {})]
        while open_nodes:
            node, away = open_nodes.pop()
            if node >= len(self.cuts):
                found.append(node - len(self.cuts))
                continue
            axis, gap = self.axes[node], point[self.axes[node]] - self.cuts[node]
            near, far = (2 * node + 2, 2 * node + 1) if gap >= 0 else (2 * node + 1, 2 * node + 2)
            open_nodes.append((near, away))
            beyond = away | {axis: max(away.get(axis, 0.0), gap * gap)}
            if sum(beyond.values()) <= reach:
                open_nodes.append((far, beyond))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
    """(ids, cosines) of the k best rows, verified in order of projected distance until the test holds."""
    units, points = rows
    gaps = ((points - query[1]) ** 2).sum(axis=1)
    order = np.argsort(gaps, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), 256):
        if len(best) >= k and gaps[order[at]] > stop * (2 - 2 * best[k - 1]) + 1e-9:
            break
        part = order[at : at + 256]
        part = part[ids[part] != own]
        best_ids, best = np.append(best_ids, ids[part]), np.append(best, (units[part] * query[0]).sum(axis=1))
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
    return best_ids, best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest cosine found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero, of another length than the longest, or with a null or
    non-finite component take no part.  A row is never its own neighbour; ties go
    to the smaller id.  With fewer than ``k`` other rows, all are returned.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")
    ).where(usable(F.col("v")))
    n, n_queries, length = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    rows = rows.where(F.size("v") == (length or 0))
    stop = chi_square_quantile(DIMENSIONS, CONFIDENCE)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TREE_ROWS).select("vec_id", "v").toPandas()
    seen = unit(np.stack(sample["v"])) if len(sample) else np.zeros((0, 1))
    seen_ids = sample["vec_id"].to_numpy()
    depth = min(MAX_LEAVES, max(1, n // GROUP_ROWS)).bit_length() - 1
    tree = Tree.fit(project(seen), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf(project(unit(np.stack(batch["v"])))))

    dealt = materialise(rows.mapInPandas(deal, "vec_id long, v array<double>, asks boolean, leaf long"), "dealt-vectors")
    sizes = {r["leaf"]: r["count"] for r in dealt.groupBy("leaf").count().collect()}  # one row per leaf
    groups = {leaf: -(-size // GROUP_ROWS) for leaf, size in sizes.items()}
    query_groups = max(1, -(-n_queries // GROUP_QUERIES))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query, vector in zip(batch["vec_id"], batch["v"]):
                units = unit(np.array([vector]))
                # The k-th best of the sampled rows bounds the k-th best of all.
                scores = np.sort((seen @ units[0])[seen_ids != query])[::-1]
                reach = stop * (2 - 2 * scores[k - 1]) + 1e-9 if len(scores) >= k else np.inf
                leaves = tree.within(project(units)[0], reach)
                out += [(query, vector, leaf, part, query % query_groups) for leaf in leaves for part in range(groups.get(leaf, 0))]
            yield pd.DataFrame(out, columns=["vec_id", "v", "leaf", "part", "queries"])

    routed = dealt.where("asks").select("vec_id", "v").mapInPandas(
        route, "vec_id long, v array<double>, leaf long, part long, queries long"
    )
    parts = F.array(*[F.lit(groups.get(leaf, 1)) for leaf in range(len(tree.cuts) + 1)])
    base = dealt.select(
        "vec_id", "v", "leaf",
        F.pmod(F.xxhash64("vec_id"), F.get(parts, F.col("leaf").cast("int"))).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_groups - 1).cast("long"))).alias("queries"),
    )

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            units, asked = unit(np.stack(rows["v"])), unit(np.stack(queries["v"]))
            both, ids, points = (units, project(units)), rows["vec_id"].to_numpy(), project(asked)
            for query, vector, point in zip(queries["vec_id"], asked, points):
                near, _ = _search(both, ids, (vector, point), query, k, stop)
                found.append(pd.DataFrame({"query_id": query, "vec_id": near}))
            found = [pd.concat(found)]
            place = pd.Series(range(len(rows)), index=ids)
            asks = pd.Series(range(len(queries)), index=queries["vec_id"])
            a = np.stack(rows["v"])[place[~place.index.duplicated()][found[0]["vec_id"]]]
            b = np.stack(queries["v"])[asks[~asks.index.duplicated()][found[0]["query_id"]]]
            found[0]["score"] = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        return found[0] if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["leaf", "part", "queries"]
    near = base.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
