"""Stretches of text that repeat with a period, such as a line copied many times in a row.

A run is a longest stretch of words in which words ``period`` apart are equal, for the smallest such
period. Each run contains a Lyndon word of that length: a word sequence smaller than all its rotations.
So the longest Lyndon word at every position, for an order of the words and for the reverse order, names
all possible runs. The first phase of Baier's suffix sorting yields these lengths directly, as it groups
the suffixes by that very word. Each candidate is then extended to both sides as far as words agree.

Most texts have no run at all. A run of 12 words or more holds some sequence of six words twice, so only
the stretches between two copies of such a sequence are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.repeated_passages import SPACE
from tablesync.llm.word_hashes import RunHashes, hash_words
from tablesync.llm.workers import ship_package

#: Shortest stretch that counts as a run.
MIN_WORDS = 12


def lyndon_lengths(values: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes lie in groups by what is known of that word, at first its first value. From the highest
    group down, each suffix is appended to the word of the nearest suffix before it that lies in a lower
    group. Suffixes of one group that got equally many move to a new group right above their old one.
    """
    n = len(values)
    group, length, members = [0] * n, [], []
    first: dict[int, int] = {}
    for value in sorted(set(values)):
        first[value] = len(length)
        length.append(1)
        members.append([])
    for i, value in enumerate(values):
        group[i] = first[value]
        members[group[i]].append(i)
    size = [len(own) for own in members]
    below = list(range(-1, len(length) - 1))
    above = [*range(1, len(length)), -1]
    # The nearest position before each that may still lie lower; -1 stands for none.
    before = list(range(-1, n - 1))
    done = [False] * n
    at = len(length) - 1
    while at >= 0:
        own = [i for i in members[at] if group[i] == at]
        for i in own:
            done[i] = True
        if len(own) == 1:
            j = before[own[0]]
            while j >= 0 and done[j]:
                j = before[j]
            before[own[0]] = j
            if j < 0 or size[group[j]] == 1:
                if j >= 0:
                    length[group[j]] += length[at]
                at = below[at]
                continue
        grown: dict[int, int] = {}
        for i in own:
            j = before[i]
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            moved.setdefault((times, group[j]), []).append(j)
        # Those that got most are highest, so they are placed first and pushed up by the others.
        for times, old in sorted(moved, reverse=True):
            if len(moved[times, old]) == size[old]:
                length[old] += times * length[at]
                continue
            new = len(length)
            length.append(length[old] + times * length[at])
            members.append(sorted(moved[times, old]))
            size.append(len(members[new]))
            size[old] -= size[new]
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        at = below[at]
    return [length[g] for g in group]


def agreeing(hashes: RunHashes, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words (at most ``most``) agree from ``left`` and ``right`` on, or before them if ``step`` is -1."""
    low, high = np.zeros(len(left), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        a, b = (at if step > 0 else at - half for at in (left, right))
        same = hashes.of(a, a + half) == hashes.of(b, b + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def runs_within(words: np.ndarray, min_words: int) -> set[tuple[int, int, int]]:
    """Start, length and period of all runs in a sequence of word numbers."""
    n = len(words)
    at = np.arange(n)
    both = [np.array(lyndon_lengths(order.tolist())) for order in (words, -words)]
    start, period = np.concatenate([at, at]), np.concatenate(both)
    inside = start + period < n
    start, period = start[inside], period[inside]
    # Only where the next word or the one before agrees can anything repeat.
    agrees = (words[start] == words[start + period]) | ((start > 0) & (words[start - 1] == words[start + period - 1]))
    start, period = start[agrees], period[agrees]
    hashes = RunHashes((words + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    after = agreeing(hashes, start, start + period, n - start - period, 1)
    ahead = agreeing(hashes, start, start + period, start, -1)
    length = after + ahead + period
    enough = length >= np.maximum(2 * period, min_words)
    # One root of each run is enough.
    _, one = np.unique((start - ahead)[enough] * n + period[enough], return_index=True)
    found = set()
    for p, root in zip(period[enough][one].tolist(), start[enough][one].tolist(), strict=True):
        # The words themselves decide where the run begins and ends.
        apart = np.flatnonzero(words[:-p] != words[p:])
        edge = int(np.searchsorted(apart, root))
        begin = int(apart[edge - 1]) + 1 if edge else 0
        end = (int(apart[edge]) if edge < len(apart) else n - p) + p
        if end - begin >= max(2 * p, min_words):
            found.add((begin, end - begin, p))
    return found


def repeated_stretches(hashes: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Stretches of a text in which all its runs must lie, from the hashes of its words."""
    size = min_words // 2
    if len(hashes) < min_words:
        return []
    at = np.arange(len(hashes) - size + 1)
    pieces = RunHashes(hashes).of(at, at + size)
    order = np.argsort(pieces, kind="stable")
    same = pieces[order[1:]] == pieces[order[:-1]]
    starts, ends = order[:-1][same], order[1:][same] + size
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    if not len(starts):
        return []
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return list(zip(starts[[0, *breaks]].tolist(), ends[[*(breaks - 1), -1]].tolist(), strict=True))


def find_runs(words: list[str], hashes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a text by start, then period: start, length and period in words."""
    runs = []
    for start, end in repeated_stretches(hashes, min_words):
        numbers: dict[str, int] = {}
        part = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        runs += [(start + begin, length, period) for begin, length, period in runs_within(part, min_words)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length and period of each) and ``collapsed``.

    ``collapsed`` is the text without the words that repeat: of every run only the first period stays,
    unless another run drops it. Words are joined by one blank. NULL texts and those without words have
    no runs and an empty collapsed text. Columns of ``docs`` with the names of new ones are replaced.
    """
    ship_package(docs.sparkSession)
    kind = pa.struct([
        ("n_words", pa.int64()), ("collapsed", pa.string()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ])

    @F.arrow_udf("struct<n_words: long, collapsed: string, runs: array<struct<start: long, length: long, period: long>>>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for rows, hashes, bounds in hash_words(batch):
                for i, row in enumerate(range(rows.start, rows.stop)):
                    words = [w for w in SPACE.split(batch[row].as_py() or "") if w]
                    runs = find_runs(words, hashes[bounds[i] : bounds[i + 1]], min_words)
                    if runs:
                        change = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in runs:
                            change[start + period] += 1
                            change[start + length] -= 1
                        kept = " ".join([w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered])
                    else:
                        kept = " ".join(words)
                    named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                    out.append({"n_words": len(words), "collapsed": kept, "runs": named})
            yield pa.array(out, kind)

    new = ("n_words", "runs", "collapsed")
    found = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in new)).alias("row")
    searched = docs.select(found, search(docs[f"`{text_col}`"]).alias("found"))
    return searched.select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in new), *(F.col("found").getField(c).alias(c) for c in new)
    )
