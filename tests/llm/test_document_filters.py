"""Quality rules, near duplicates, line and passage removal against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from arrivalake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from arrivalake.llm.quality_rules import judge
from arrivalake.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, repeats, ties, a long text, and columns named like results."""
    base = prose(1, 120)
    texts = [
        base, base, base.replace(" ", "  ", 3), base + " end", prose(2, 60) + "\n" + prose(2, 60), None, "", " \t\n",
        "one two", "ONE two", "a b c a b c a b c\nsame line\nsame line\n\n", "x\x0by\x1fz   é $5 <b>", prose(3, 30_000), "of the of the of the",
    ]
    rows = [(k, text, "s", k, True) for k, text in enumerate(texts)] + [(0, base, "s", 0, True)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fp long, kept boolean")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(docs):
    found = judge(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row)[1:7] == counts(texts[row["doc_id"]]), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])
    assert judge(docs.limit(0)).collect() == []


def plain_print(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {doc: plain_print(text) for doc, text in rows.items()}
    group = {doc: doc for doc in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in found} == {d: (prints[d], group[d]) for d in rows}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_documents_with_null_or_shared_ids_stay(spark):
    """Made-up rows: two unlike texts without an id, two unlike texts of one id, and a copy without an id."""
    rows = [(None, prose(21, 50)), (None, prose(22, 50)), (7, prose(23, 50)), (7, prose(24, 50)), (None, prose(23, 50))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:4])


@pytest.mark.parametrize("gram", [8, 30])
def test_repeated_passages(spark, gram):
    size, shared = 40, prose(11, 30)
    texts = ["ab" * 60, "a" * 200, None, "", "a" * 39, shared, "é" + shared[10:] + "q", shared[:70] + prose(12, 9) + shared[50:], prose(13, 40)]
    texts += [prose(20 + k, 5) + shared[20:90] + prose(30 + k, 5) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    expected = {}
    for doc, d in enumerate(data):
        gone = {j for i in range(len(d) - size + 1) if seen[d[i : i + size]] > 1 for j in range(i, i + size)}
        spans = sum(1 for j in gone if j - 1 not in gone)
        expected[doc] = (len(d), len(gone), spans, bytes(b for j, b in enumerate(d) if j not in gone))
    found = remove_repeated_passages(docs, passage=size, gram=gram).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_repeated_passages_of_texts_without_an_id(spark):
    text, other = prose(14, 40), prose(15, 40)
    rows = [(None, text), (7, text), (None, other), (None, None), (0, other[:60]), (8, prose(16, 40))]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), passage=40, gram=10).collect()
    lost = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found)
    whole = len(text)
    expected = [(True, 0, whole, whole), (False, 7, whole, whole), (True, 0, len(other), 60), (True, 0, 0, 0)]
    expected += [(False, 0, 60, 60), (False, 8, len(prose(16, 40)), 0)]
    assert lost == sorted(expected)


def test_repeated_passages_of_texts_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr("arrivalake.llm.repeated_passages.WINDOWS_AT_ONCE", 64)
    shared = prose(17, 60)
    texts = [prose(18, 30) + shared + prose(19, 30), shared[5:] + prose(20, 30), "xy" * 150]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), passage=40, gram=10)
    lost = {r["doc_id"]: r["n_removed"] for r in found.collect()}
    assert lost == {0: len(shared) - 5, 1: len(shared) - 5, 2: 300}


def test_corpus_pipeline_keeps_columns_between_stages(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("doc_id") < 150)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.collect(), docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def plain_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
