"""Hashes of words and word runs, computed for a whole Arrow batch of texts at once.

Texts stay in Arrow's buffers: no Python object is made per word. A run's hash is a polynomial in
the hashes of its words (modulo 2**64), taken from prefix sums, so a run of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once, so that every worker's arrays stay at a few MB.
BLOCK_BYTES = 1 << 18
_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is neither letter nor digit.
_signs = np.ones(256, bool)
_signs[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_byte_values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_folded_values = _byte_values.copy()
_folded_values[65:91] = _byte_values[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64; only those that a common block needs are kept."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        rows = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(max(n, BLOCK_BYTES + 1), b, np.uint64)
            row[0] = 1
            rows.append(np.multiply.accumulate(row))
        have = rows[0], rows[1]
        if n <= BLOCK_BYTES + 1:
            _powers[base] = have
    return have[0][:n], have[1][:n]


def _prefix(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values))[0], out=out[1:])
    return out


@dataclass
class Words:
    """Words of the texts ``rows[0]`` to ``rows[1] - 1`` of a batch."""

    rows: tuple[int, int]
    first: np.ndarray  # index of each text's first word, and at the end the number of words
    hashes: np.ndarray
    prefixes: np.ndarray | None = None  # hash of each word's first bytes

    def __post_init__(self) -> None:
        self._sums = _prefix(self.hashes, _ODD[1])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the words from ``start`` on."""
        inverse = _power(_ODD[1], len(self.hashes) + 1)[1]
        return mix((self._sums[start + length] - self._sums[start]) * inverse[start])

    def starts(self, length: int) -> np.ndarray:
        """Every place where ``length`` words of one text follow one another."""
        at = np.arange(max(0, len(self.hashes) - length + 1))
        text = self.text_of_word()
        return at[text[at] == text[at + length - 1]] if len(at) else at


def word_blocks(texts: pa.Array, fold_case: bool = False, alphanumeric: bool = False, prefix: int = 0) -> Iterator[Words]:
    """Words of the texts, in blocks of about 256 KB; a longer text is a block of its own.

    NULL has no words. ``fold_case`` treats A-Z as a-z. Words end at ASCII white space, or with
    ``alphanumeric`` at any ASCII character that is neither letter nor digit. ``prefix`` also hashes
    each word's first so many bytes.
    """
    between = _signs if alphanumeric else _space
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = _folded_values if fold_case else _byte_values
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        part, begin = data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~between[part]
        fresh, final = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cut = begin[(begin > 0) & (begin < len(part))]
        fresh[cut] = inside[1:-1][cut]
        final[cut - 1] = inside[1:-1][cut - 1]
        start, end = np.flatnonzero(fresh), np.flatnonzero(final) + 1
        sums = _prefix(values[part], _ODD[0])
        scale = _power(_ODD[0], len(part) + 1)[1][start]
        prefixes = mix((sums[np.minimum(start + prefix, end)] - sums[start]) * scale) if prefix else None
        yield Words((row, last), np.searchsorted(start, begin), mix((sums[end] - sums[start]) * scale), prefixes)
        row = last


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return x.view(np.int64)
