"""Connected components of a link table, found by repeated shuffles of the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.common import materialise


def _with_least(links: DataFrame) -> DataFrame:
    """Each (node, other) row beside the least id among the node and its others.

    The minimum is combined on each executor first, so a node with very many
    links costs one row per task, and the join back can be split by Spark.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _round(links: DataFrame) -> DataFrame:
    """Hang larger neighbours under the least one, then smaller neighbours likewise.

    ``links`` runs from a larger node to a smaller other.  Both steps keep every
    component connected and never lengthen a path to its least node.
    """
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (
        _with_least(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .where("node != other")
        .distinct()
    )
    hung = _with_least(large)
    return (
        hung.where("other != least")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .union(hung.select("node", F.col("least").alias("other")))
        .where("node != other")
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; the component is its least reachable id.

    Rounds go on until the links no longer change: every node then points
    straight at its component.  Each round's links are written to the shared
    folder; the driver sees only a count and a checksum.  Nodes without a link
    to another node are not returned.
    """
    now = materialise(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where("node != other")
        .distinct(),
        "links",
    )
    before, state = None, _state(now)
    while state != before:
        now = materialise(_round(now), "links")
        before, state = state, _state(now)
    roots = now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return now.select("node", F.col("other").alias("component")).union(roots)
