"""Quality rules: a threshold table compiled into one projection of text ratios.

Every measure is a built-in Spark expression over the text, so a table of any
size is judged in one scan without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import let, read_table, word_array

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "it", "for", "with", "be", "was",
    "der", "die", "das", "und", "zu", "den", "mit", "von", "nicht", "ist", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "dans", "pour", "est",
    "el", "los", "las", "y", "en", "una", "por", "con", "para", "se",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``low <= measure <= high``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: The base rules: long enough to judge, and not mostly repeated phrases.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_ratio", high=0.5),
)

RULES = (
    Rule("mean_word_length", low=2.0, high=12.0),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
    Rule("shout_ratio", high=0.5),
)


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash.  They are sorted with their places,
    so equal windows become neighbours and the cost stays near-linear in the
    length of the text.
    """

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width + 1, F.lit(0)))
        return F.transform(
            starts,
            lambda first, i: F.struct(
                F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, width)]).alias("h"), i.alias("i")
            ),
        )

    def places(found: Column) -> Column:
        same = lambda item, k: F.coalesce(item["h"] == F.get(found, k)["h"], F.lit(False))
        twice = F.filter(found, lambda item, k: same(item, k - 1) | same(item, k + 1))
        return F.sort_array(F.transform(twice, lambda item: item["i"]))

    hashes = F.transform(words, lambda word: F.xxhash64(word))

    covered = F.aggregate(
        let(F.sort_array(let(hashes, windows)), places),
        F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(
            i.alias("last"), (seen["n"] + F.least(F.lit(width), i - seen["last"])).alias("n")
        ),
        lambda seen: seen["n"],
    )
    return covered.cast("long")


def text_measures(text: Column) -> Column:
    """One struct with every count and ratio that rules can name; all zero for a text without words."""
    text = F.coalesce(text, F.lit(""))
    plain = reduce(lambda rest, symbol: F.replace(rest, F.lit(symbol)), SYMBOLS, text)
    calm = F.replace(text, F.lit("!!"))
    stop_words = [form for word in STOP_WORDS for form in (word, word.capitalize())]

    def over(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
            let(
                lines,
                lambda found: F.struct(
                    F.size(found).cast("long").alias("all"),
                    (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup"),
                ),
            ).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(*stop_words))).alias("n_stop"),
            ((F.length(text) - F.length(calm)) / 2).alias("n_shouts"),
        )

    def ratios(m: Column) -> Column:
        share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
        return F.struct(
            *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
            m["lines"]["dup"].alias("n_dup_lines"),
            share(m["n_repeat_words"], m["n_words"]).alias("repeat_ratio"),
            share(m["word_chars"], m["n_words"]).alias("mean_word_length"),
            share(m["n_symbols"], m["n_words"]).alias("symbol_ratio"),
            share(m["n_stop"], m["n_words"]).alias("stop_word_ratio"),
            share(m["lines"]["dup"], m["lines"]["all"]).alias("dup_line_ratio"),
            share(m["n_shouts"], m["n_words"]).alias("shout_ratio"),
        )

    return let(let(word_array(text), over), ratios)


def passes(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether every rule of the table holds."""
    tests = [F.lit(True)]
    for rule in rules:
        if rule.low != float("-inf"):
            tests.append(measures[rule.measure] >= F.lit(rule.low))
        if rule.high != float("inf"):
            tests.append(measures[rule.measure] <= F.lit(rule.high))
    return reduce(lambda a, b: a & b, tests)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Per document: its measures, whether a base rule failed, and whether it is kept.

    Needs ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  A null, empty or blank text has no words and so fails the base
    rules.  Repeated rows are judged one by one; an empty table gives an empty
    result.
    """
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m"))
    m = F.col("m")
    return measured.select(
        "doc_id",
        *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(m, base)).alias("base_failed"),
        (passes(m, base) & passes(m, rules)).alias("kept"),
        *[m[k].alias(k) for k in ("mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "shout_ratio")],
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the standard rules."""
    return judge(read_table(spark, folder, "documents"))
