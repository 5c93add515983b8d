"""Runs against every period tried at every place, on sequences made up for the test."""

import random

import numpy as np
import pytest

from tablesync.llm.periodic_runs import collapse_runs, lyndon_lengths, runs_within


def plain_runs(words, min_words):
    n, found = len(words), set()
    for p in range(1, n // 2 + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            if end > start:
                length = end + p - start
                if length >= max(2 * p, min_words) and not any(s <= start and start + length <= s + m for s, m, _ in found):
                    found.add((start, length, p))
            start = end + 1
    return found


def plain_lyndon(values):
    n = len(values)
    return [next((j - i for j in range(i + 1, n) if values[j:] < values[i:]), n - i) for i in range(n)]


def sequences():
    rng = random.Random(4)
    yield from ([], [1], [1, 1], [0] * 30, [0, 1] * 15 + [0])
    for _ in range(300):
        size = rng.choice([2, 2, 3, 5])
        yield [rng.randrange(size) for _ in range(rng.randint(2, 60))]
    for _ in range(60):
        root = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
        yield [rng.randrange(3) for _ in range(5)] + root * rng.randint(2, 6) + root[: len(root) // 2] + [rng.randrange(4) for _ in range(9)]
    thue_morse = [0]
    while len(thue_morse) < 1024:
        thue_morse += [1 - x for x in thue_morse]
    yield thue_morse


def test_lyndon_lengths():
    for values in sequences():
        if len(values) < 100:
            assert lyndon_lengths(values) == plain_lyndon(values)


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_of_sequences(min_words):
    for values in sequences():
        if values:
            assert runs_within(np.array(values), min_words) == plain_runs(values, min_words), values


def test_documents(spark):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "one", "la " * 40, "漢字 x\n" * 7, " ".join(f"w{rng.randrange(3000)}" for _ in range(20_000))]
    for _ in range(40):
        line = [f"w{rng.randrange(50)}" for _ in range(rng.randint(1, 12))]
        texts.append("  ".join([f"w{rng.randrange(50)}" for _ in range(30)] + line * rng.randint(1, 5) + ["end"] + line * 2))
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    assert collapse_runs(docs).columns == ["doc_id", "text", "n_words", "runs", "collapsed"] and len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").split()
        expected = sorted(plain_runs(words, 12) if len(words) < 1000 else [], key=lambda run: (run[0], run[2]))
        assert [tuple(run) for run in row.runs] == expected and row.n_words == len(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(docs.limit(0)).count() == 0
