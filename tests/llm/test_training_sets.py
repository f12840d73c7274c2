"""Mixing, sharding, packing, token files, nearest vectors and toxicity on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrivalake.llm import packing, token_files
from arrivalake.llm.common import worker_memory
from arrivalake.llm.mixing import mix, poisson_steps
from arrivalake.llm.nearest_vectors import nearest_vectors
from arrivalake.llm.sharding import assign_shards
from arrivalake.llm.tokens import vocabulary
from arrivalake.llm.toxicity import WordTable, choose_landmarks, drop_toxic, train

TEXTS = [
    "Plain words, repeated words. And more", None, "", "  two  spaces \n\n and\ttabs ", "a... b ,c _. x's. y'll, 3.5,6", "É'S ok ñ ΟΔΟΣ",
    "<|endoftext|> is text here", "x\0y .z", "word " * 9000, "x́ ́y 　 z", "!!! | ## |",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 4 == 0 else f"s{k % 3}", 7) for k, text in enumerate(TEXTS)] + [(0, TEXTS[0], None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")


def ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_poisson_steps_invert_the_distribution():
    rng = np.random.default_rng(0)
    for mean in (0.0, 0.3, 2.5, 900.0):
        drawn = np.searchsorted(poisson_steps(mean), rng.random(20_000), side="right")
        assert abs(drawn.mean() - mean) <= 4 * (mean / 20_000) ** 0.5 + 1e-9
        assert abs(drawn.var() - mean) <= 0.1 * mean + 1e-9


def test_mix_reaches_weights_and_repeats_itself(spark, docs):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    out = mix(rows, {"big": 1.0, "small": 1.0})
    share = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(share["big"] - 3000) < 250 and abs(share["small"] - 3000) < 250
    assert out.collect() == mix(rows, {"big": 1.0, "small": 1.0}).collect()
    assert mix(docs).columns == docs.columns
    assert mix(docs, {"absent": 1.0}).count() == 0 and mix(docs.limit(0)).count() == 0


def test_mix_draws_documents_without_an_id_apart(spark):
    docs = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("s").alias("source"))
    copies = Counter(r["text"] for r in mix(docs).collect())
    assert 200 < len(copies) < 300 and 300 < sum(copies.values()) < 500


def test_shards_are_even_and_follow_the_mixture(spark, docs):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") < 900, "b").alias("source"))
    out = assign_shards(rows, shards=4).join(rows, "doc_id").collect()
    slots, sources = defaultdict(list), Counter()
    for r in out:
        slots[r["shard"]].append(r["slot"])
        sources[r["shard"], r["source"]] += 1
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in ("a", "b", None):
        held = [sources[shard, source] for shard in range(4)]
        assert max(held) - min(held) <= 2
    assert assign_shards(docs).count() == docs.count() and assign_shards(docs.limit(0)).count() == 0


def test_packing_covers_every_id_once(docs):
    found = packing.pack(docs, vocabulary(packing.VOCABULARY), capacity=64).collect()
    sequences, pieces = defaultdict(list), Counter()
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_tokens"]))
        pieces[r["doc_id"]] += r["length"]
    for parts in sequences.values():
        end = 0
        for offset, length, size in sorted(parts):
            assert offset == end
            end += length
        assert end == size and size & (size - 1) == 0 and size <= 64
    lengths = {k: len(ids(packing.VOCABULARY, text)) + 1 for k, text in enumerate(TEXTS)}
    assert pieces == lengths | {0: 2 * lengths[0]}
    for r in found:
        known = [*ids(packing.VOCABULARY, TEXTS[r["doc_id"]]), packing.END_ID][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == crc32(np.array(known, dtype="<u4")) and r["doc_tokens"] == lengths[r["doc_id"]]
    assert packing.pack(docs.limit(0), vocabulary(packing.VOCABULARY)).collect() == []


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/files", vocabulary(token_files.VOCABULARY))
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    start = 0
    assert [r["doc_id"] for r in found] == [0, *range(len(TEXTS))]
    for r in found:
        assert r["start"] == start
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*ids(token_files.VOCABULARY, TEXTS[r["doc_id"]]), 0]
        start += r["n_tokens"]
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", vocabulary(token_files.VOCABULARY))
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() <= 8 and abs(sum(2.0**-lengths) - 1) < 1e-12
    free = token_files.code_lengths(np.array([1, 1, 2, 4, 8]), 20)
    assert sorted(free) == [1, 2, 3, 4, 4]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [(k, [float(x) for x in centres[k % 30] + 0.3 * rng.normal(size=16)]) for k in range(1500)]
    odd = [(1501, None), (1502, [0.0] * 16), (1503, [None] + [1.0] * 15), (1504, [float("nan")] * 16), (1505, [1.0]), (1510, vectors[0][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    known = dict(vectors) | {1510: vectors[0][1]}
    names, units = np.array(list(known)), np.array(list(known.values()))
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query in names[names % 10 == 0]:
        scores = units @ units[names == query][0]
        best = [n for n in names[np.lexsort((names, -scores.round(12)))] if n != query][:5]
        hits += len(set(best) & set(found[query]))
    assert set(found) == set(names[names % 10 == 0]) and hits >= 0.9 * 5 * len(found)
    assert nearest_vectors(rows.limit(0), F.lit(True)).collect() == []
    assert nearest_vectors(rows.where("vec_id < 3"), F.lit(True)).count() == 6


def made_up_text(rng: random.Random, toxic: bool) -> str:
    """Invented sentences for this test; the two insults are stand-ins."""
    words = ["".join(rng.choices("aeiorstnl", k=rng.randint(3, 8))) for _ in range(40)]
    if toxic:
        words[rng.randrange(40)] = rng.choice(["blockhead", "dumbwit"])
    return ". ".join(" ".join(words[k : k + 8]) for k in range(0, 40, 8))


def test_toxicity_is_learnt_and_sees_through_inserted_characters(spark):
    rng = random.Random(4)
    texts = [made_up_text(rng, k % 2 == 0) for k in range(300)]
    model = train(texts, np.arange(300) % 2 == 0)
    fresh = [made_up_text(rng, k % 2 == 0) for k in range(200)]
    right = (model.score(fresh) >= 0.7) == (np.arange(200) % 2 == 0)
    assert right.mean() > 0.95
    plain, gapped = model.score(["you sotal neril", "you block-head neril"])
    assert gapped > plain
    disguised = ["block-head", "blockxhead", "bloc.khead", "dumbqwit", "dxumbwit", "b l o c k h e a d"]
    assert plain < 0.7 <= min(model.score([f"you {word} neril" for word in disguised]))
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(300)] + [(7777, 1), (901, None)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in drop_toxic(docs, labels).collect()}
    assert {900, 901} <= kept and len(kept & set(range(0, 300, 2))) < 10 and len(kept & set(range(1, 300, 2))) > 140
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).collect() == []


def test_landmarks_cover_rare_insults_and_those_of_one_stem():
    """Invented insults: two share a stem, and one occurs in only 3 of 203 toxic texts."""
    insults = ["blockhead"] * 100 + ["blockfoot"] * 100 + ["dumbwit"] * 3
    texts = [[f"w{k}", insult] for k, insult in enumerate(insults)] + [[f"w{k}", "plain"] for k in range(200)]
    assert set(choose_landmarks(texts, np.arange(len(texts)) < len(insults), 20)) == {"blockhead", "blockfoot", "dumbwit"}


def test_words_like_no_landmark_take_no_room():
    """Made-up words, one of them a landmark."""
    table = WordTable(["blorfing"])
    vectors, owner = table.sentences([["xyzzy", "quux.", "blorfing"], [], ["quux."]])
    assert vectors[:, 0].round(3).tolist() == [0, 1, 0] and owner.tolist() == [0, 0, 2]
    assert len(table.rows) < 10_000


def test_a_worker_process_keeps_the_memory_of_one_owner():
    first = worker_memory("first")
    first["words"] = 1
    assert worker_memory("first") is first
    assert worker_memory("second") == {} and worker_memory("first") == {}
