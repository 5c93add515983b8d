"""Hashes of words and of runs of words, computed for many texts at once on Arrow buffers.

A word is a run of bytes other than white space (space and the controls from tab to carriage
return). Runs of bytes or words are hashed as polynomials modulo 2**64, so that prefix sums give
the hash of any run in constant time; the result is mixed before use.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd, so that powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes of text hashed in one go; a longer text is hashed alone.
CHUNK_BYTES = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(17, (size - 1).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of runs within a sequence of unsigned integers."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run from ``starts`` to before ``ends``, its length included."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word hashes of ``texts`` in chunks: rows, hashes, and where each row's words start (and the last end).

    NULL texts have no words. ``lower`` lower-cases A to Z first.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        body = data[offsets[row] : offsets[end]]
        cuts = offsets[row : end + 1] - offsets[row]
        solid = ~BLANK[body]
        # A word begins at a solid byte after a blank one or at the start of a text.
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        heads = cuts[:-1][cuts[:-1] < cuts[1:]]
        begins[heads] = solid[heads]
        finishes = solid.copy()
        finishes[:-1] &= ~solid[1:]
        finishes[heads[1:] - 1] = solid[heads[1:] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        body = LOWER[body] if lower else body
        hashes = RunHashes(body.astype(np.uint64) + np.uint64(1)).of(starts, ends)
        yield slice(row, end), hashes, np.searchsorted(starts, cuts)
        row = end
