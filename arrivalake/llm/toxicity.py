"""Toxicity by a string-kernel support vector machine over sentences.

Words are compared by their common subsequences, with gaps at a discount, so an
insult is still known with characters inserted or with another ending.  A few
landmark words turn the kernel into a short vector (Nyström's method), on which a
linear machine is trained.  A text scores as its worst sentence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import read_table, worker_memory

#: Labelled documents that are learnt from, at most, of each class; a fixed pseudo-random choice.
TRAIN_DOCUMENTS = 1_200
#: Only labelled documents up to this length are learnt from.  Every text is scored whole.
TRAIN_CHARS = 20_000
#: Most landmark words; fewer are taken once every toxic document learnt from holds one.
LANDMARKS = 60
#: Toxic contexts in which a landmark occurs at least, and the similarity from which one landmark stands for another.
LEAST_CONTEXTS, SAME_WORD = 3, 0.5
#: Characters of a subsequence, and the discount for each character it spans.
SUBSEQUENCE, DECAY = 3, 0.5
#: Longer words are cut into overlapping parts of this length.
WORD_CHARS = 24
#: A word this similar to a landmark may be one in disguise, and one this similar is the same word.
DISGUISED, CLOSE = 0.04, 0.9
THRESHOLD = 0.7
#: Log-odds per unit of the machine's margin.
STEEPNESS = 3.0
#: A smaller similarity counts as none.
SLIGHT = 0.01
#: Subsequences of words that are looked up at once.
SUBSEQUENCES_AT_ONCE = 50_000
#: Words remembered per worker process.
MEMORY_WORDS = 600_000

_EDGES = "\"'`.,;:!?()[]{}<>|*_-–—«»“”¿¡…"
_MARKS = re.compile(r"[\W_]+")
_SPELT = re.compile(r"(?<!\S)\w(?:[ .\-_*]\w){3,}(?!\w)")


@lru_cache(maxsize=64)
def _places(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every choice of ``SUBSEQUENCE`` places in a word of that size, and its discount for the characters it spans."""
    places = np.array(list(combinations(range(size), SUBSEQUENCE)), dtype=np.int64).reshape(-1, SUBSEQUENCE)
    return places, DECAY ** (places[:, -1] - places[:, 0] + 1.0)


def _subsequences(words: list[str]) -> np.ndarray:
    """A number for each subsequence of words of one size, one row a word."""
    codes = np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.int64)
    chosen = codes[:, _places(len(words[0]))[0]]
    return (chosen[..., 0] << 42) | (chosen[..., 1] << 21) | chosen[..., 2]


def _norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Kernel of each word with itself: subsequences that occur at several places are added up first."""
    order = np.argsort(keys, axis=1)
    keys, weights = np.take_along_axis(keys, order, axis=1), weights[order]
    new = np.ones(keys.shape, dtype=bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    sums = np.add.reduceat(weights.ravel(), np.flatnonzero(new.ravel()))
    return np.add.reduceat(sums**2, np.concatenate([[0], np.cumsum(new.sum(axis=1))[:-1]]))


class Landmarks:
    """The subsequences of a few words with their discounts, to compare many words with them at once."""

    def __init__(self, words: list[str]):
        found = [np.zeros((3, 0))]
        for k, word in enumerate(words):
            if len(word) >= SUBSEQUENCE:
                keys, weights = _subsequences([word])[0], _places(len(word))[1]
                distinct, at = np.unique(keys, return_inverse=True)
                found.append(np.stack([distinct.view(np.float64), np.full(len(distinct), k), np.bincount(at, weights)]))
        keys, owners, weights = np.concatenate(found, axis=1)
        self.keys, rows = np.unique(np.ascontiguousarray(keys).view(np.int64), return_inverse=True)
        self.scaled = np.zeros((len(self.keys), len(words)), np.float32)
        self.scaled[rows, owners.astype(int)] = weights
        self.scaled /= np.maximum(np.linalg.norm(self.scaled, axis=0), 1e-30)

    def similarity(self, words: list[str]) -> np.ndarray:
        """Normalised kernel of each word with each landmark, from 0 to 1, to the fourth power so that only close matches count; under ``SLIGHT`` it is 0."""
        out = np.zeros((len(words), self.scaled.shape[1]), np.float32)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for size in np.unique(sizes[sizes >= SUBSEQUENCE]) if len(self.keys) else ():
            same, weights = np.flatnonzero(sizes == size), _places(size)[1]
            step = max(1, SUBSEQUENCES_AT_ONCE // len(weights))
            for part in (same[at : at + step] for at in range(0, len(same), step)):
                keys = _subsequences([words[k] for k in part])
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                row, place = np.nonzero(self.keys[at] == keys)
                if len(row):
                    some, row = np.unique(row, return_inverse=True)
                    cells = row * len(self.keys) + at[some[row], place]
                    mine = np.bincount(cells, weights[place], len(some) * len(self.keys)).astype(np.float32)
                    shared = mine.reshape(len(some), -1) @ self.scaled
                    # A word's norm is least when its subsequences are distinct; few words can then still be close.
                    close = np.flatnonzero(shared.max(axis=1) >= SLIGHT**0.25 * np.linalg.norm(weights))
                    if len(close):
                        found = (shared[close] / np.sqrt(_norms(keys[some[close]], weights))[:, None]) ** 4
                        out[part[some[close]]] = np.where(found >= SLIGHT, found, 0)
        return out


def similarity(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word with each landmark; many landmarks are taken some at a time."""
    parts = [Landmarks(landmarks[at : at + LANDMARKS]).similarity(words) for at in range(0, len(landmarks), LANDMARKS)]
    return np.concatenate(parts, axis=1) if parts else np.zeros((len(words), 0), np.float32)


def matches(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word with each landmark, inserted characters seen through.

    A word that is somewhat similar to a landmark is compared again without its marks
    and without each one of its characters; if that gives a landmark, it counts as that word.
    """
    out = similarity(words, landmarks)
    best = out.max(axis=1, initial=0)
    again = np.flatnonzero((best >= DISGUISED) & (best < CLOSE))
    bare = [[_MARKS.sub("", w), *(w[:k] + w[k + 1 :] for k in range(len(w)))] for w in (words[k] for k in again)]
    if bare:
        distinct = {word: k for k, word in enumerate(dict.fromkeys(word for b in bare for word in b))}
        found = similarity(list(distinct), landmarks)
        closest = found.max(axis=1)
        for k, b in zip(again, bare):
            hidden = max((distinct[word] for word in b), key=closest.__getitem__)
            if closest[hidden] >= CLOSE:
                out[k] = found[hidden]
    return out


def parts(token: str) -> list[str]:
    """A token without the marks around it, cut up if it is long."""
    word = token.strip(_EDGES)
    if len(word) <= WORD_CHARS:
        return [word]
    step = WORD_CHARS // 2
    return [word[k : k + WORD_CHARS] for k in range(0, max(1, len(word) - step), step)]


def tokens(text: str | None) -> list[str]:
    """Lower-case tokens in order; a word spelt letter by letter is one token."""
    text = (text or "").lower()
    if _SPELT.search(text):
        text = _SPELT.sub(lambda found: re.sub(r"\W|_", "", found[0]), text)
    return text.split()


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WordTable:
    """Landmark similarities of tokens, each distinct token computed once.

    Most tokens are like no landmark: they share the first row, of zeros.
    """

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.clear()

    def clear(self) -> None:
        #: Twice a token's row, and one more if the token ends a sentence.
        self.place: dict[str, int] = {}
        self.rows, self.used = np.zeros((1024, len(self.landmarks)), np.float32), 1

    def add(self, new: list[str]) -> None:
        cut = [parts(token) for token in new]
        distinct = {part: k for k, part in enumerate(dict.fromkeys(part for c in cut for part in c))}
        found = matches(list(distinct), self.landmarks)[[distinct[part] for c in cut for part in c]]
        sizes = np.array([len(c) for c in cut])
        found = np.maximum.reduceat(found, np.cumsum(sizes) - sizes, axis=0)
        like = found.any(axis=1)
        end = self.used + int(like.sum())
        if end > len(self.rows):
            more = np.zeros((max(end, len(self.rows) * 3 // 2) - len(self.rows), len(self.landmarks)), np.float32)
            self.rows = np.concatenate([self.rows, more])
        self.rows[self.used : end] = found[like]
        rows = np.where(like, self.used + np.cumsum(like) - 1, 0).tolist()
        self.used = end
        self.place.update((token, 2 * row + (token[-1] in ".!?")) for token, row in zip(new, rows))

    def sentences(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(vector, text number) of each sentence: its best match with each landmark.

        A sentence runs to a token with a closing mark, or to the end of its text.
        """
        wanted = set().union(*texts)
        if len(self.place) + len(wanted) > MEMORY_WORDS:
            self.clear()
        new = list(wanted.difference(self.place))
        if new:
            self.add(new)
        at = np.fromiter((self.place[token] for text in texts for token in text), dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        if not len(at):
            return np.zeros((0, len(self.landmarks)), np.float32), owner
        starts = np.concatenate([[0], np.flatnonzero((at[:-1] % 2 == 1) | (owner[1:] != owner[:-1])) + 1])
        return np.maximum.reduceat(self.rows[at // 2], starts, axis=0), owner[starts]


@dataclass
class Model:
    """Weights of the landmarks, and the line that turns a worst sentence into log-odds."""

    landmarks: list[str]
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxic text; a text without words has the value of a sentence that matches nothing."""
        worst = np.full(len(texts), -np.inf)
        if self.landmarks:
            memory = worker_memory(f"toxicity {self.landmarks}")
            if "table" not in memory:
                memory["table"] = WordTable(self.landmarks)
            table = memory["table"]
            vectors, owner = table.sentences([tokens(text) for text in texts])
            np.maximum.at(worst, owner, vectors @ self.weights)
        return _logistic(self.slope * np.where(np.isfinite(worst), worst, 0.0) + self.offset)


def choose_landmarks(texts: list[list[str]], toxic: np.ndarray, count: int) -> list[str]:
    """Words of toxic documents that are rare in others, until each toxic document that has such a word is covered.

    The word that covers most further documents comes next.

    A word counts once for each token that it follows, so one document in many
    copies lends its words no weight.
    """
    pairs, holders = {True: set(), False: set()}, defaultdict(set)
    for k, text in enumerate(texts):
        for before, token in zip(["", *text], text):
            for part in parts(token):
                pairs[bool(toxic[k])].add((before, part))
                if toxic[k]:
                    holders[part].add(k)
    bad, good = (Counter(part for _, part in pairs[label]) for label in (True, False))
    telling = [w for w, n in bad.items() if len(w) > SUBSEQUENCE and n >= LEAST_CONTEXTS and good[w] <= 0.1 * n]
    telling = sorted(telling, key=lambda w: (-bad[w], w))[: 40 * count]
    alike = similarity(telling, telling) > SAME_WORD if telling else np.zeros((0, 0), bool)
    chosen, covered, free = [], set(), np.ones(len(telling), bool)
    while free.any() and len(chosen) < count:
        best = max(np.flatnonzero(free), key=lambda k: (len(holders[telling[k]] - covered), bad[telling[k]]))
        if holders[telling[best]] <= covered:
            break
        chosen.append(telling[best])
        free &= ~alike[best]
        free[best] = False
        covered |= set().union(*(holders[telling[k]] for k in np.flatnonzero(alike[best])))
    return chosen


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss and balanced classes; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost * len(x)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        weighted = x[near] * share[near, None]
        new = np.linalg.solve(weighted.T @ x[near] + np.eye(x.shape[1]), weighted.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn from labelled texts.

    Sentences take their document's label, except those of toxic documents that
    match no landmark well: they are left out.
    """
    toxic = np.asarray(toxic, dtype=bool)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    plain = Model([], np.zeros(0), 0.0, float(np.log(rate / (1 - rate))))
    if not toxic.any() or toxic.all():
        return plain
    found = [tokens(text) for text in texts]
    landmarks = choose_landmarks(found, toxic, LANDMARKS)
    if not landmarks:
        return plain
    sentences, owner = WordTable(landmarks).sentences(found)
    sentences = sentences.astype(np.float64)
    values, vectors = np.linalg.eigh(similarity(landmarks, landmarks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    # Of a toxic document, the sentences that come close to its best match are the toxic ones.
    mapped, match, best = sentences @ root, sentences.max(axis=1), np.zeros(len(texts))
    np.maximum.at(best, owner, match)
    used = ~toxic[owner] | (match >= 0.5 * best[owner])
    weights = _machine(mapped[used], np.where(toxic[owner[used]], 1.0, -1.0))[:-1]
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, mapped @ weights)
    worst[np.isneginf(worst)] = 0.0
    # The threshold is put where documents are best told apart, a share of clean ones lost weighing five times a share of toxic ones missed.
    order = np.argsort(worst)
    value, is_toxic = worst[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(is_toxic)]) / toxic.sum()
    lost = 1 - np.concatenate([[0], np.cumsum(~is_toxic)]) / (~toxic).sum()
    edges = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
    cut = edges[np.argmin(missed + 5 * lost)]
    return Model(landmarks, root @ weights, STEEPNESS, float(np.log(THRESHOLD / (1 - THRESHOLD)) - STEEPNESS * cut))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded choice of the labelled documents; labels of null or of unknown documents are left out."""
    known = labels.where("toxic is not null").select(F.col("doc_id"), F.col("toxic").cast("int").alias("_toxic"))
    chosen = [
        known.where(F.col("_toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
        for label in (0, 1)
    ]
    short = docs.where(F.length("text") <= TRAIN_CHARS).select("doc_id", "text")
    sample = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["_toxic"].to_numpy() == 1)


def toxicity_score(model: Model):
    """A function of a text column that gives the probability of toxic text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [model.score(texts.iloc[k : k + 256].tolist()) for k in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score is under ``threshold``, all columns unchanged.

    Null and empty texts have no toxic sentence and stay.  Repeated rows are
    judged alike.  Without labels of both kinds every text scores the same.
    """
    return docs.where(toxicity_score(train_on(docs, labels))(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the labels, chosen by id, is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_on(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model)(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
