"""How many tokens each text has, without encoding most of it.

Most words of a text are tokens of their own.  Which ones is proved beforehand: every
vocabulary string is put through the merges alone, and those that end as one token
count as one wherever they stand between word boundaries.  Only other words are merged.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import read_table, worker_memory
from arrivalake.llm.tokens import vocabulary

VOCABULARY = "word_bpe_49k.json"
#: Texts over this many tokens do not fit a training sequence whole.
TOKEN_LIMIT = 2048
#: Words remembered per worker process; beyond it the memory is emptied and filled anew.
MEMORY_WORDS = 1_000_000
#: A longer word is rarely seen twice and is not remembered.
MEMORY_CHARS = 40


def whole_tokens(tokenizer) -> frozenset[str]:
    """Vocabulary strings, without their word-end mark, that the merges leave as one token."""
    end = tokenizer.model.end_of_word_suffix or ""
    words = (word.removesuffix(end) for word in tokenizer.get_vocab(with_added_tokens=False) if word.endswith(end))
    return frozenset(word for word in words if word and len(tokenizer.model.tokenize(word)) == 1)


def boundary_pattern(tokenizer) -> regex.Pattern | None:
    """The pattern of a vocabulary that lower-cases texts and keeps what one pattern matches; else None."""
    told = json.loads(tokenizer.to_str())
    steps = (told["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    lowered = any(step["type"] == "Lowercase" for step in (told["normalizer"] or {}).get("normalizers", []))
    if not lowered or (steps[0].get("behavior"), steps[0].get("invert")) != ("Removed", True):
        return None
    return regex.compile(steps[0]["pattern"]["Regex"])


class TokenCounter:
    """Counts tokens word by word, for vocabularies that drop the white space between words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pattern, self.merges = boundary_pattern(self.tokenizer), self.tokenizer.model
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.whole = whole_tokens(self.tokenizer)
        if self.parts("é b") != [*self.parts("é"), "b"]:
            raise ValueError(f"{path} keeps the white space between words, so words cannot be counted apart")
        self.memory: dict[str, int] = {"": 0}

    def parts(self, word: str) -> list[str]:
        """What the merges work on, one by one, in the vocabulary's spelling of bytes."""
        if self.pattern and word.isascii() and word.isprintable():
            return self.pattern.findall(word.lower())
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def word(self, word: str) -> int:
        """Tokens of a stretch without white space."""
        if self.special.search(word):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return sum(1 if part in self.whole else len(self.merges.tokenize(part)) for part in self.parts(word))

    def __call__(self, texts: pa.StringArray) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        if len(self.memory) > MEMORY_WORDS:
            self.memory = {"": 0}
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        counts = np.zeros(len(words.dictionary), dtype=np.int64)
        for k, word in enumerate(words.dictionary.to_pylist()):
            known = self.memory.get(word)
            if known is None:
                known = self.word(word)
                if len(word) <= MEMORY_CHARS:
                    self.memory[word] = known
            counts[k] = known
        upto = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy()])])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return upto[ends[1:]] - upto[ends[:-1]]


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of a text as the vocabulary's library counts them, as a long.

    No begin, end or other special token is added; a special token's string inside
    a text is that token.  Null, empty and blank texts have none.  Texts of any
    length are counted whole.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        kept = worker_memory(f"token counts {vocabulary_path}")
        if not kept:
            kept["counter"] = TokenCounter(vocabulary_path)
        runs = [kept["counter"](texts.slice(at, 2048)) for at in range(0, len(texts), 2048)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *runs]))

    return count(text.cast("string"))


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row; other columns than ``doc_id`` and ``text`` are ignored.

    Rows that repeat are counted as often as they come; ids may be null; an empty table gives no rows.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), vocabulary_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a training sequence."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary(VOCABULARY))
