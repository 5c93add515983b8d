"""Fingerprints of texts by one-permutation MinHash, as column expressions.

Every run of words is hashed once. The top bits of a hash choose its bin, and each bin keeps its
lowest hash. A bin that got none borrows from another: every bin has a random order of its own in
which it asks the others, so that two texts with the same filled bins borrow alike and the choice is
spread evenly over the filled ones. What a bin holds is hashed with the bin's number, so that borrowed
values differ too, and only the four lowest bits are stored, as one hex digit. Digits of unlike texts
agree by chance once in 16 times, which the likeness is corrected for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.quality_rules import let, split_words

#: Words hashed together.
SHINGLE_WORDS = 5
#: Hex digits of a fingerprint. With so many, likenesses stray by about 0.03 (one standard deviation).
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bins that an empty one asks at random; if all are empty too, it takes the first filled one in an order of its own.
ASKED = 32


def lowest_per_bin(hashes: Column) -> Column:
    """The lowest of ``hashes`` in each of all bins, in order; bins without any hold their highest number."""
    highest = F.array(*(F.lit(((i - BINS // 2 + 1) << (64 - BIN_BITS)) - 1) for i in range(BINS)))

    def firsts(found: Column) -> Column:
        def is_first(value: Column, at: Column) -> Column:
            before = F.get(found, at - 1)
            return before.isNull() | (F.shiftright(value, 64 - BIN_BITS) != F.shiftright(before, 64 - BIN_BITS))

        return F.filter(found, is_first)

    return let(F.sort_array(F.concat(hashes, highest)), firsts)


def fill(bins: Column) -> Column:
    """Hex digit of every bin; empty ones take the value of the first filled bin in their own order."""
    low = (1 << (64 - BIN_BITS)) - 1

    def digits(held: Column) -> Column:
        """``held`` has one entry per bin, NULL if it is empty."""
        def digit(own: Column, at: Column) -> Column:
            asked = (F.get(held, F.pmod(F.xxhash64(at, F.lit(n)), BINS).cast("int")) for n in range(ASKED))

            def in_order(value: Column, other: Column) -> Column:
                return F.when(value.isNotNull(), F.struct(F.xxhash64(other, at), value.alias("value")))

            taken = F.coalesce(own, *asked, F.array_min(F.transform(held, in_order))["value"])
            return F.hex(F.xxhash64(taken, at).bitwiseAND(15))

        return F.transform(held, digit)

    kept = F.transform(bins, lambda value: F.when(value.bitwiseAND(low) != low, value))
    return let(kept, digits)


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text: ``BINS`` hex digits, or an empty string for a text without words.

    Runs of ``shingle_words`` words are compared, A to Z and other capitals made small first; a run
    that would begin before the text is cut there, so that short texts have as many runs as words.
    Equal texts have equal fingerprints. NULL counts as a text without words.
    """
    def hashes(found: Column) -> Column:
        def of_run(word: Column, at: Column) -> Column:
            return F.xxhash64(word, *(F.get(found, at - back) for back in range(1, shingle_words)))

        return F.transform(found, of_run)

    def digits(found: Column) -> Column:
        return F.when(F.size(found) == 0, "").otherwise(F.array_join(fill(lowest_per_bin(hashes(found))), ""))

    text = F.col(text) if isinstance(text, str) else text
    return let(split_words(F.lower(text)), digits)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of word runs that two texts have in common, estimated from their fingerprints (0 to 1).

    Equal fingerprints give 1, those of texts without words too; a text without words is unlike all
    others. NULL if either is NULL.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    agree = F.size(F.array_remove(F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a == b), False))
    corrected = F.greatest((agree / BINS - 1 / 16) / (1 - 1 / 16), F.lit(0.0))
    known = left.isNotNull() & right.isNotNull()
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).when(known, corrected)


def fingerprint_documents(docs: DataFrame, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every text; a column named ``into`` is replaced."""
    return docs.withColumn(into, fingerprint(docs[f"`{text_col}`"]))
