"""Quality rules as a short-circuit cascade of column expressions.

A document is measured with built-in array and string functions, so nothing leaves the JVM and
nothing is shuffled. Each rule names the measures it reads; before a run every rule is timed and
its share of rejections counted on a bounded sample, and the rules are then tried in the order
of rejections per second. A document that one rule rejects is not measured for the later ones.
The order changes only the speed: the verdict is the same whatever the sample showed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Letters of scripts that put no spaces between words.
UNSPACED_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it inside further lambdas."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def count_repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def count_symbols(text: Column) -> Column:
    """Characters of ``SYMBOLS``; each is one byte long, so byte lengths tell how many were taken out."""
    text = F.coalesce(text, F.lit(""))
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    return (F.octet_length(text) - F.octet_length(bare)).cast("long")


def count_unspaced(text: Column) -> Column:
    """Letters of scripts that put no spaces between words."""
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, UNSPACED_PATTERN, ""))).cast("long")


def count_repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words covered by runs of ``window`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes, each made of the hashes of its word pairs, so that no
    array is copied per run. Most texts repeat none, which a distinct count shows; only the
    others have their hashes sorted with their positions. ``window`` is an even number.
    """
    n_runs = F.size(words) - (window - 1)
    pairs = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashed: F.transform(hashed, lambda h, i: F.xxhash64(h, F.get(hashed, i + 1))),
    )
    hashes = let(
        pairs,
        lambda two: F.transform(
            F.sequence(F.lit(0), n_runs - 1), lambda i: F.xxhash64(*(F.get(two, i + k) for k in range(0, window, 2)))
        ),
    )

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
        )
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"), i.alias("last")
            ),
            lambda acc: acc["n"],
        )

    counted = let(
        hashes,
        lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs)),
    )
    return F.when(n_runs < 2, F.lit(0)).otherwise(counted).cast("long")


#: What can be measured of a document, each from its text and its array of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.char_length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: count_symbols(text),
    "n_dup_lines": lambda text, words: count_repeated_lines(text),
    "n_repeat_words": lambda text, words: count_repeated_words(words),
    "n_unspaced": lambda text, words: count_unspaced(text),
}
#: Those that are reported; the others only help to judge.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` of its measures is true."""

    name: str
    measures: Sequence[str]
    rejects: Callable[..., Column] = field(compare=False)


#: Too short to learn from, or mostly the same runs of words again.
BASE_RULES = (
    Rule("few_words", ("n_words",), lambda n: n < 20),
    Rule("repeated_words", ("n_repeat_words", "n_words"), lambda repeated, n: 100 * repeated > 30 * n),
)
#: Wide limits, meant for markup, encoded data and listings rather than for unusual prose.
SHAPE_RULES = (
    # Without spaces between words, what stands between two spaces is a phrase or a line of any length.
    Rule(
        "word_length",
        ("word_chars", "n_words", "n_unspaced"),
        lambda chars, n, unspaced: (chars < 2 * n) | ((chars > 25 * n) & (2 * unspaced <= chars)),
    ),
    # A table with one short word to a cell has a separator for every four or five characters.
    Rule("symbols", ("n_symbols", "word_chars"), lambda symbols, chars: 4 * symbols > chars),
    Rule("repeated_lines", ("n_dup_lines", "n_words"), lambda lines, n: 5 * lines > n),
)
RULES = BASE_RULES + SHAPE_RULES


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = 500) -> list[Rule]:
    """Rules by rejections per second of work, measured on at most ``sample_rows`` documents.

    The sample decides only in which order rules are tried, never what they reject.
    """
    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    words = sample.select("text", split_words(F.col("text")).alias("words")).cache()
    try:
        n = words.count()
        if not n:
            return list(rules)
        gain = {}
        for rule in rules:
            rejected = rule.rejects(*(MEASURES[m](F.col("text"), F.col("words")) for m in rule.measures))
            start = time.perf_counter()
            hits = words.agg(F.count_if(rejected)).first()[0]
            gain[rule.name] = (hits + 0.5) / (n + 1) / (time.perf_counter() - start)
        return sorted(rules, key=lambda rule: -gain[rule.name])
    finally:
        words.unpersist()


def first_broken_rule(rules: Sequence[Rule], measure: Callable[[str], Column]) -> Column:
    """Name of the first rule in order that rejects the document, NULL if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(*map(measure, rule.measures)), F.lit(rule.name)).otherwise(verdict)
    return verdict


def measure_documents(docs: DataFrame, text_col: str = "text", measures: Sequence[str] = REPORTED) -> DataFrame:
    """``doc_id`` and the named measures of each document. A NULL text has no words."""
    worded = docs.select("doc_id", F.col(text_col).alias("text"), split_words(F.col(text_col)).alias("words"))
    return worded.select("doc_id", *(MEASURES[m](F.col("text"), F.col("words")).alias(m) for m in measures))


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The documents no rule rejects, with their columns unchanged.

    Empty, NULL and blank texts have no words and are rejected by ``few_words``; repeated rows
    and NULL keys are judged like any other row; an empty table stays empty.
    """
    ordered = order_rules(docs, rules, text_col)
    words = split_words(F.col(text_col))
    broken = let(words, lambda w: first_broken_rule(ordered, lambda m: MEASURES[m](F.col(text_col), w)))
    return docs.where(broken.isNull())


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    worded = docs.select("doc_id", "text", split_words(F.col("text")).alias("words"))
    measured = worded.select("doc_id", "text", *(MEASURES[m](F.col("text"), F.col("words")).alias(m) for m in REPORTED))

    def measure(name: str) -> Column:
        """What is reported is there already; anything else is measured only where no earlier rule has decided."""
        return F.col(name) if name in REPORTED else MEASURES[name](F.col("text"), F.lit(None))

    base_failed = first_broken_rule(BASE_RULES, measure).isNotNull()
    broken = first_broken_rule(order_rules(docs), measure)
    return measured.select("doc_id", *REPORTED, base_failed.alias("base_failed"), broken.isNull().alias("kept"))
