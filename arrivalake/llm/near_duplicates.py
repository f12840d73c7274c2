"""Near-duplicate documents by SimHash.

Fingerprints are cut into blocks.  Two that differ in few bits agree on whole
blocks, so joining on every choice of agreeing blocks finds each close pair;
the exact bit distance then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import free_prefix, materialise, read_table
from arrivalake.llm.components import components
from arrivalake.llm.simhash import simhash

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Blocks beyond the differing bits: more make a join key longer, so fewer chance candidates at larger scale.
SPARE_BLOCKS = 2


def block_masks(max_bits: int, spare: int = SPARE_BLOCKS) -> list[int]:
    """Masks of every choice of ``spare`` blocks out of ``max_bits + spare``, as signed longs."""
    n = max_bits + spare
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) ids of distinct fingerprints within ``max_bits``; ``prints`` has ``id`` and ``fp``."""
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(block_masks(max_bits))])
    keyed = prints.select(F.explode(keys).alias("key"), "id", "fp")
    a, b = keyed.alias("a"), keyed.alias("b")
    return a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_id, fp, root) per row; ``root`` is the least fingerprint of its group, so ids may be null or repeat."""
    marked = materialise(
        docs.select("doc_id", F.xxhash64("text").alias("text_id"), simhash(F.col("text"), shingle_words).alias("fp")),
        "fingerprints",
    )
    prints = marked.select("fp", F.col("fp").alias("id")).distinct()
    found = components(close_pairs(prints, max_bits), "a", "b").withColumnRenamed("node", "fp")
    return marked.join(found, "fp", "left").select("doc_id", "text_id", "fp", F.coalesce("component", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) per row: its SimHash and the least id of its group.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and groups are what links reach.  Equal fingerprints are one row
    before any pair is formed, so copies never multiply.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  Repeated rows
    are returned as often as they come; columns beside ``doc_id`` and ``text``
    are ignored.  A group without any id has a null ``component_id``.
    """
    grouped = _grouped(docs, shingle_words, max_bits)
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group, all columns unchanged.

    A document without an id is kept if its group has no other.  Documents that
    share an id but are no near duplicates all stay.  Rows that repeat the kept id
    and text are reduced to one.
    """
    own = free_prefix(docs)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")
    kept = _grouped(docs, shingle_words, max_bits).groupBy("root").agg(F.min(row).alias("row"))
    kept = kept.select(F.col("row.doc_id").alias(f"{own}kept_doc"), F.col("row.text_id").alias(f"{own}kept_text"))
    marked = docs.withColumn(f"{own}text_id", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(f"{own}kept_doc")) & (F.col(f"{own}text_id") == F.col(f"{own}kept_text"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", f"{own}text_id"]).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
