"""Periodic stretches of text: a word sequence repeated directly after itself, found while words are appended."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sift.llm.common import annotated
from sift.llm.hashing import Words, mix, word_blocks

#: Words appended at a time, which bounds the comparisons held in memory.
STEP_WORDS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Catches squares (a sequence of words twice in a row) and merges them into runs, while words are appended.

    Every completed block of 2**k words that begins at a multiple of 2**k is a catcher for the
    periods from 2 to below 4 times its length (the one-word blocks also for period 1). The first
    half of a square with such a period always holds a whole block. So each appended word ends a
    suffix that is compared with the blocks two and three lengths back; if one is equal, the stretch
    with that period is followed to the left, and to the right as far as words have come. It stays
    open while every appended word keeps the period. Per word this takes a constant number of
    comparisons for each block length.

    Sequences are compared by names: a sequence's name is a 64-bit hash of the names of its halves.
    """

    def __init__(self, capacity: int, longest: int, least: int) -> None:
        """For at most ``capacity`` words, with runs of ``least`` to ``longest`` words."""
        levels = max(0, (longest // 4).bit_length() - 1) + 1
        self._names = [np.zeros(capacity, np.uint64) for _ in range(levels)]
        self._n, self._least = 0, least
        self._open = np.zeros((3, 0), np.int64)  # start, end so far and period of stretches that reach the last word
        self._runs = [self._open]

    def append(self, words: np.ndarray) -> None:
        """Take up the next words, given by their hashes."""
        old, self._n = self._n, self._n + len(words)
        self._names[0][old : self._n] = words
        for k in range(1, len(self._names)):
            half, low, high = 1 << (k - 1), max(0, old - (1 << k) + 1), self._n - (1 << k) + 1
            if low < high:
                below = self._names[k - 1]
                self._names[k][low:high] = mix(below[low:high] * _ODD + below[low + half : high + half])
        found = [self._open, *(self._catch(k, back, old) for k in range(len(self._names)) for back in ((1, 2, 3) if k == 0 else (2, 3)))]
        self._follow(np.concatenate(found, axis=1))

    def runs(self) -> np.ndarray:
        """Start, length and period of every run so far, by start and then period."""
        start, end, period = np.concatenate([*self._runs, self._settled(self._open)], axis=1)
        order = np.lexsort((period, start))
        return np.stack([start, end - start, period])[:, order]

    def _catch(self, k: int, back: int, old: int) -> np.ndarray:
        """Stretches that the blocks of 2**k words begin, by comparison with each suffix that ends in a new word."""
        size, names = 1 << k, self._names[k]
        copy = np.arange(max(back << k, old - size + 1), self._n - size + 1)
        block = ((copy >> k) - back) << k
        hit = names[block] == names[copy]
        block, copy = block[hit], copy[hit]
        # An equal block before this one has caught the same stretch already.
        fresh = (block < size) | (names[block - size] != names[copy - size])
        block, copy = block[fresh], copy[fresh]
        start, period = block.copy(), copy - block
        for j in reversed(range(k)):
            before = np.maximum(start - (1 << j), 0)
            equal = (start >= 1 << j) & (self._names[j][before] == self._names[j][before + period])
            start[equal] -= 1 << j
        return np.stack([start, copy + size, period])

    def _follow(self, stretches: np.ndarray) -> None:
        """Follow stretches to the right, report those that have ended and keep the others open."""
        start, end, period = stretches
        top = len(self._names) - 1
        moving = np.arange(len(end))
        while len(moving):
            moving = moving[self._continues(top, end[moving], period[moving])]
            end[moving] += 1 << top
        for k in reversed(range(top)):
            end[self._continues(k, end, period)] += 1 << k
        ended = end < self._n
        self._runs.append(self._settled(stretches[:, ended]))
        self._open = stretches[:, ~ended]
        # A square whose start has a square of smaller period is that one's repetition and ends with it.
        square = self._n - self._open[0] >= 2 * self._open[2]
        self._open = np.concatenate([self._open[:, ~square], _smallest_period(self._open[:, square])], axis=1)

    def _continues(self, k: int, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the next 2**k words keep the period."""
        inside = end + (1 << k) <= self._n
        at = np.where(inside, end, period)
        return inside & (self._names[k][at - period] == self._names[k][at])

    def _settled(self, stretches: np.ndarray) -> np.ndarray:
        """Those stretches that are runs, each with its smallest period."""
        length = stretches[1] - stretches[0]
        return _smallest_period(stretches[:, length >= np.maximum(self._least, 2 * stretches[2])])


def _smallest_period(stretches: np.ndarray) -> np.ndarray:
    """Of stretches with equal start and end, the one with the smallest period."""
    stretches = stretches[:, np.lexsort(stretches[::-1])]
    fresh = np.ones(stretches.shape[1], bool)
    fresh[1:] = (stretches[:2, 1:] != stretches[:2, :-1]).any(axis=0)
    return stretches[:, fresh]


def _block_runs(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and (start, length, period) of the runs in all texts of a block."""
    texts = len(words.counts)
    # A word that occurs nowhere else stands between two texts, so that no run crosses it.
    shifted = np.zeros(len(words.hashes) + texts, np.uint64)
    first = words.first[:-1] + np.arange(texts)
    shifted[words.first[1:] + np.arange(texts)] = mix(np.arange(texts, dtype=np.uint64) + _ODD)
    shifted[np.arange(len(words.hashes)) + words.text_of_word()] = words.hashes
    catcher = SquareCatcher(len(shifted), int(words.counts.max(initial=0)), least)
    for at in range(0, len(shifted), STEP_WORDS):
        catcher.append(shifted[at : at + STEP_WORDS])
    runs = catcher.runs()
    text = np.searchsorted(first, runs[0], "right") - 1
    runs[0] -= first[text]
    return text, runs


def _collapse(least: int):
    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, counts, found, kept = batch.column("text"), [], [], []
        for words in word_blocks(texts):
            text, runs = _block_runs(words, least)
            counts.append(np.bincount(text, minlength=len(words.counts)))
            found.append(runs)
            begin, end = (words.first[text] + runs[0] + x for x in (runs[2], runs[1]))
            edges = np.bincount(begin, minlength=len(words.hashes) + 1) - np.bincount(end, minlength=len(words.hashes) + 1)
            keep = np.cumsum(edges)[:-1] == 0
            for i, value in enumerate(texts.slice(words.rows[0], len(words.counts)).cast(pa.large_binary()).to_pylist()):
                kept.append(b" ".join(compress((value or b"").split(), keep[words.first[i] : words.first[i + 1]].tolist())))
        start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array(kept, pa.binary()).cast(pa.string())]

    return add


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find word sequences that repeat directly after themselves, and each text with every such run cut to its first period.

    ``docs`` has text; all its columns stay, but for one named runs or collapsed_text, which is replaced.
    A run is a stretch of at least ``least`` words and two periods that no neighbouring word extends;
    its period is the smallest. Words are whatever stands between ASCII white space, compared exactly.

    Adds runs, an array of (start, length, period) by start and then period, counted in words from 0,
    and collapsed_text, the words outside every run and those of each run's first period, joined by one
    space. NULL, empty and blank texts have no runs and collapse to an empty text. Rows are judged each
    on its own, so repeated rows get equal results.
    """
    return annotated(docs, _collapse(least), "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string")
