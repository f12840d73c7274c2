"""Token counts, collocations and hard negatives against plain Python versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrivalake.llm import collocations, hard_negatives
from arrivalake.llm.token_counts import VOCABULARY, TokenCounter, count_tokens
from arrivalake.llm.tokens import vocabulary

TEXTS = [
    "Plain words, repeated words. And more", None, "", " \n\t", "a\x1cb  c", "  x<|endoftext|>y z", "ΟΔΟΣ ΟΔΟΣ. İ ı ß ﷺ ǅ", "don't 's 12½",
    "　a b c\x85d e ́ é", "\x00 a\x00b", "<|ENDOFTEXT|> <|endoftext|", "x" * 5000, "각 각 a﻿b", "word, " * 40_000,
]


def test_token_counts_equal_the_library(spark):
    rows = [(k, text, 7) for k, text in enumerate(TEXTS)] + [(0, TEXTS[0], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(vocabulary(VOCABULARY))
    expected = [(doc, text or "", len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for doc, text, _ in rows]
    found = Counter(map(tuple, count_tokens(docs, vocabulary(VOCABULARY), limit=4999).collect()))
    assert found == Counter((doc, len(text.encode()), n, n > 4999) for doc, text, n in expected)
    assert count_tokens(docs.limit(0), vocabulary(VOCABULARY)).collect() == []


def test_only_strings_that_stay_whole_are_taken_for_tokens():
    counter = TokenCounter(vocabulary(VOCABULARY))
    some = random.Random(3).sample(sorted(word for word in counter.whole if word.isascii() and word.isalpha()), 300)
    assert all(len(counter.tokenizer.encode(word, add_special_tokens=False).ids) == 1 for word in some)
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(vocabulary("byte_bpe_50k.json"))


def plain_collocations(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + s]) for s in range(1, longest + 1) for i in range(len(words) - s + 1))
    out = []
    for lang, found in counts.items():
        longer = Counter()
        for p in (p for p, a in found.items() if a >= least):
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], found[p])
        scored = []
        for p, a in found.items():
            if len(p) > 1 and a >= least and 100 * longer[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations(spark, monkeypatch, longest):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 500)  # several automata a task
    monkeypatch.setattr(collocations, "STATES_AT_ONCE", 300)
    rng = random.Random(5)
    words = ["The", "a", "of", "new", "york", "Été", "ß", "x\x1fy", "\x01", "-", "city", "u v"]
    phrases = ["new york city", "New York", "of the", "a a a a", "Été ß", "x\x1fy \x01"]
    rows = [(None, None), ("en", ""), ("de", " \n "), ("", "a a. a a, a a; a a")]
    for k in range(300):
        lang = rng.choice(["en", "en", "de", None])
        rows.append((lang, "".join(rng.choice([rng.choice(words), rng.choice(phrases)]) + rng.choice([" ", " ", "\t", ". ", "\n"]) for _ in range(15))))
    rows += [rows[-1]] * 20
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string").repartition(3)
    found = collocations.collocations(docs, longest=longest, least=3, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, longest, 3, 40))
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_cohesion_is_exact_beyond_64_bits(spark):
    rows = [(a, a + rng_a, a + rng_b) for a, rng_a, rng_b in [(10**15 - 10, 3, 9), (123_456_789_012, 5, 77_000_000_000), (10, 0, 0)]]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    found = table.select(collocations.cohesion(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert [r["s"] for r in found] == [10**6 * a * a // (left * right) for a, left, right in rows]


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 70), (33, 17, 99), (64, 0, 64)])
def test_matrix_product(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**28), 2**28, shape[:2]), rng.integers(-(2**28), 2**28, shape[1:])
    assert (hard_negatives.product(a, b) == a @ b).all()


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = [(i, label, [floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for i, label, v in usable:
        if i % 5 == 0:
            ranked = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, other, w in usable if j != i)
            for p, j, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
                out |= {(i, j, rank, k, -p, -score) for rank, (score, k, _) in enumerate(near, 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 50)
    rng = np.random.default_rng(2)
    base = rng.normal(size=18)
    rows = [(k, [float(x) for x in np.round(base + rng.normal(size=18), 1)], 0 if k % 3 else k % 4) for k in range(400)]
    rows += [(400 + k, rows[5][1], k % 2) for k in range(20)]  # ties
    rows += [(500, None, 1), (505, [1.0, None], 1), (510, [float("nan")], 1), (515, [float("inf")], 1), (520, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(525, [], 1), (530, [3.0], 0), (535, [0.0] * 18, 77)]
    table = spark.createDataFrame([(*row, "x") for row in rows + rows[:30]], "vec_id long, embedding array<double>, label int, v string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = plain_negatives(rows)
    assert len(found) == len(expected) > 500 and set(map(tuple, found)) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
