"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns the packed pieces.  Stages are written to the
shared folder in between, so a later failure repeats no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivalake.llm.common import materialise, read_table
from arrivalake.llm.fuzzy_lines import drop_repeated_lines
from arrivalake.llm.mixing import mix
from arrivalake.llm.near_duplicates import drop_near_duplicates
from arrivalake.llm.packing import VOCABULARY, pack
from arrivalake.llm.tokens import vocabulary
from arrivalake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, judged by what the labelled ones teach."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat across the corpus."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until sources have their weights, in random order."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixture into training sequences."""
    return pack(docs, vocabulary(VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"stage-{name}")
    return docs
