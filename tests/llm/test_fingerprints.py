"""Fingerprints against the true share of word runs, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tablesync.llm import fingerprints
from tablesync.llm.fingerprints import BINS, fingerprint, fingerprint_documents, likeness


def runs(text, size=5):
    words = text.lower().split()
    return {tuple(words[max(0, i - size + 1) : i + 1]) for i in range(len(words))}


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(5)
    rows = []
    for n in (1, 3, 12, 80, 400, 3000):
        for kept in (0.0, 0.5, 0.8, 0.95, 1.0):
            for _ in range(6):
                words = [f"w{rng.randrange(10**6)}" for _ in range(n)]
                other = words[: round(n * kept)] + [f"v{rng.randrange(10**6)}" for _ in range(n - round(n * kept))]
                a, b = runs(" ".join(words)), runs(" ".join(other))
                rows.append((" ".join(words), " \n".join(other), len(a & b) / len(a | b)))
    return rows


def test_likeness_estimates_the_shared_runs(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string, truth double")
    rows = df.select("truth", likeness(fingerprint("a"), fingerprint("b")).alias("found")).collect()
    errors = [r.found - r.truth for r in rows]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors) / len(errors)) < 0.01
    assert all(r.found == 1.0 for r in rows if r.truth == 1)


def test_lowest_hash_of_every_bin(spark):
    rng = random.Random(1)
    hashes = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(300)]
    found = spark.createDataFrame([(hashes,)], "h array<long>").select(fingerprints.lowest_per_bin(F.col("h"))).first()[0]
    low = (1 << 56) - 1
    assert len(found) == BINS
    for at, value in enumerate(found):
        held = [h for h in hashes if (h >> 56) + BINS // 2 == at]
        assert value == min(held) if held else value & low == low


def test_empty_bins_borrow_evenly(spark):
    """Of two filled bins, one differs between two texts: about half of all empty ones feel it."""
    bins = [((i - BINS // 2 + 1) << 56) - 1 for i in range(BINS)]
    bins[10], bins[200] = ((10 - BINS // 2) << 56) + 3, ((200 - BINS // 2) << 56) + 12
    other = bins[:10] + [bins[10] + 1] + bins[11:]
    df = spark.createDataFrame([(bins,), (other,)], "b array<long>").select(fingerprints.fill(F.col("b")))
    a, b = (r[0] for r in df.collect())
    # Of the half that took the changed value, one in 16 has the same digit by chance.
    assert 0.43 < sum(x == y for x, y in zip(a, b)) / BINS < 0.63


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n\x0b\f\r"), (4, "one"), (4, "one"), (None, "ONE"), (6, "漢字 x " * 30_000), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("an older one"))
    found = fingerprint_documents(df)
    assert found.columns == ["doc_id", "text", "fingerprint"]
    got = [r.fingerprint for r in found.collect()]
    assert got[:3] == ["", "", ""] and got[7] == ""
    assert got[3] == got[4] == got[5] and len(got[6]) == BINS
    empty, other = F.lit(""), F.lit(got[3])
    assert df.select(likeness(empty, empty), likeness(empty, other), likeness(other, other), likeness(other, F.lit(None))).first()[:] == (1.0, 0.0, 1.0, None)
    assert fingerprint_documents(df.limit(0)).count() == 0
